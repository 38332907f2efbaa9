"""Byte-level BPE encoding and decoding with a published table of ranks.

Texts are cut into pieces by a split pattern, and each distinct piece of a block
of texts is encoded once.  All merges are replayed over the block's pieces
together: an index from token pair to its places in the pieces gives every merge
its work in rank order, and a merge touches only the neighbours of those places.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.textblocks import text_blocks

# The split pattern that belongs to the rank tables, with \s as Unicode's White_Space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Pieces encoded together, and pieces a task remembers; they bound memory only.
REPLAY_PIECES, KNOWN_PIECES = 50_000, 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def replay_merges(pieces: list[bytes], ranks: dict[bytes, int], tokens: list[bytes]) \
        -> Iterator[np.ndarray]:
    """The token ids of each piece.

    The lowest rank with a place left goes first, and within a piece the leftmost
    place; a merge that opens a lower rank hands over to it at once.
    """
    single = np.array([ranks[bytes([b])] for b in range(256)])
    flat = np.frombuffer(b"".join(pieces), np.uint8)
    token = single[flat].tolist()
    after = list(range(1, len(flat) + 1))
    before = list(range(-1, len(flat) - 1))
    starts = np.cumsum([0, *map(len, pieces)]).tolist()
    for start, end in zip(starts, starts[1:]):
        if end > start:
            before[start] = after[end - 1] = -1
    # The first pairs' ranks, looked up by their two bytes; none spans two pieces.
    pair_ranks = np.full(1 << 16, -1)
    for merged, rank in ranks.items():
        if len(merged) == 2:
            pair_ranks[merged[0] << 8 | merged[1]] = rank
    first = np.full(len(flat), -1)
    first[:-1] = pair_ranks[flat[:-1].astype(int) << 8 | flat[1:]]
    first[np.array([start - 1 for start in starts if start], int)] = -1
    rank_at = first.tolist()
    order = np.argsort(first, kind="stable")
    order = order[np.searchsorted(first[order], 0):]
    found, cuts = np.unique(first[order], return_index=True)
    places: dict[int, list[int]] = defaultdict(list)
    places.update(zip(found.tolist(), (part.tolist() for part in np.split(order, cuts[1:]))))
    queue = list(places)
    heapq.heapify(queue)
    while queue:
        rank = heapq.heappop(queue)
        todo = sorted(places.pop(rank, ()))
        merged = tokens[rank]
        for n, i in enumerate(todo):
            if rank_at[i] != rank:
                continue
            gone, left = after[i], before[i]
            right = after[gone]
            token[i], after[i], rank_at[gone], rank_at[i] = rank, right, -1, -1
            token[gone] = -1
            lower = False
            if right > 0:
                before[right] = i
                new = ranks.get(merged + tokens[token[right]])
                if new is not None:
                    rank_at[i] = new
                    if new not in places:
                        heapq.heappush(queue, new)
                    places[new].append(i)
                    lower = new < rank
            if left >= 0:
                new = ranks.get(tokens[token[left]] + merged)
                rank_at[left] = -1 if new is None else new
                if new is not None:
                    if new not in places:
                        heapq.heappush(queue, new)
                    places[new].append(left)
                    lower = lower or new < rank
            if lower:
                heapq.heappush(queue, rank)
                places[rank] += todo[n + 1:]
                break
    left_over = np.array(token, int)
    ends = np.concatenate([[0], np.cumsum(left_over >= 0)])[starts].tolist()
    ids = left_over[left_over >= 0].astype("<u4")
    for start, end in zip(ends, ends[1:]):
        yield ids[start:end]


class Encoder:
    """Encodes blocks of texts and remembers the pieces it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.tokens = token_table(ranks)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [self.split(text) for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = list(set().union(*cut).difference(self.known))
        for k in range(0, len(new), REPLAY_PIECES):
            part = new[k:k + REPLAY_PIECES]
            ids = replay_merges([p.encode() for p in part], self.ranks, self.tokens)
            self.known.update(zip(part, map(np.ndarray.tobytes, ids)))
        for pieces in cut:
            yield b"".join(map(self.known.__getitem__, pieces))


def token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id."""
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decode(ids: Iterable[bytes], tokens: list[bytes]) -> Iterator[bytes]:
    """The bytes that each text's ids stand for."""
    coded = list(ids)
    found = pa.array(tokens, pa.large_binary()).take(pa.array(np.frombuffer(b"".join(coded), "<u4")))
    lengths = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(), dtype=int)])
    ends = lengths[np.cumsum([0, *(len(one) // 4 for one in coded)])].tolist()
    joined = found.buffers()[2].to_pybytes() if len(found) else b""  # the tokens one after the other
    for start, end in zip(ends, ends[1:]):
        yield joined[start:end]


def _coded(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(ranks.value)
    for batch in batches:
        for row, end, _, _ in text_blocks(batch.column(1), 4 << 20):
            ids = list(encoder.encode(batch.column(1).slice(row, end - row).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array(ids, pa.binary()),
                 pa.array(decode(ids, encoder.tokens), pa.binary())], ["id", "ids", "decoded"])


def encoded_documents(docs: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``ids`` (the text's tokens as
    little-endian unsigned 32-bit integers) and ``decoded``, the bytes that those
    ids stand for.

    A null or empty text has no ids.  ``ranks_file`` defaults to the table
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names; it is read
    once, where the job starts.  Special tokens are ordinary text.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(partial(_coded, ranks=ranks), f"id {kind}, ids binary, decoded binary")
                .withColumnRenamed("id", id_col))
