"""Packing tokenized documents into training sequences of a fixed capacity.

Only the lengths of the pieces matter for how they fit together, so the plan is made on
their histogram, whose size the capacity bounds.  A configuration is a set of lengths that
share one sequence.  How often each is used is a linear program, solved by multiplicative
weights: every length has a price that falls as more of its pieces are covered, a knapsack
over the prices fills the space beside the lengths that are behind with the most valuable
others, and these configurations are taken more often.  The fractions are rounded down, and
best fit places what that leaves.  Each piece then finds its slot by its number among the
pieces of its length.
"""

from __future__ import annotations

import bisect
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedyard.llm.storage import stored
from feedyard.llm.textblocks import text_blocks
from feedyard.operators.ordering import with_position

END = np.zeros(1, "<u4").tobytes()  # the token that closes each document
KNOWN_WORDS, NEW_WORDS = 600_000, 20_000  # remembered and encoded together; they bound memory only
PRICE_ROUNDS, PRICE_FALL, BEHIND = 120, 4.0, 0.3


# -- the plan: which lengths share a sequence ------------------------------------------------

def knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most worth that fits into each space, and the length that it takes first
    (0: leave one place empty).  Of equal choices the longest is taken."""
    lengths = np.flatnonzero(prices)
    longest_first, worths = lengths[::-1], prices[lengths][::-1]
    best, taken = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    for space in range(1, len(prices)):
        best[space] = best[space - 1]
        fit = len(lengths) - int(np.searchsorted(lengths, space, "right"))
        if fit < len(lengths):
            worth = best[space - longest_first[fit:]] + worths[fit:]
            top = int(worth.argmax())
            if worth[top] > best[space] * (1 + 1e-12):
                best[space], taken[space] = worth[top], longest_first[fit + top]
    return best, taken


def configurations(counts: np.ndarray) -> Counter:
    """A fractional use of each configuration that covers no length beyond its ``counts``."""
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    covered = np.where(counts > 0, 0.0, 1.0)
    used: Counter = Counter()
    for _ in range(PRICE_ROUNDS):
        behind = covered[lengths].min(initial=1.0)
        if behind >= 1:
            break
        prices = np.where(covered < 1, np.arange(capacity + 1) * np.exp(PRICE_FALL * (behind - covered)), 0.0)
        taken = knapsack(prices)[1]
        filled = np.maximum.accumulate(np.where(taken > 0, np.arange(capacity + 1), 0))
        lead = lengths[covered[lengths] <= min(behind + BEHIND, 1 - 1e-9)]
        held, space = [lead], filled[capacity - lead]
        while space.any():
            held.append(taken[space])
            space = filled[space - taken[space]]
        rows = np.sort(np.stack(held, axis=1), axis=1)[:, ::-1]
        open_ = counts * (1 - covered)
        times = open_[lead]
        load = np.bincount(rows.ravel(), np.repeat(times, rows.shape[1]), capacity + 1)
        over = np.divide(load, open_, out=np.zeros(capacity + 1), where=open_ > 0)
        times = times / np.maximum(1, over[rows].max(axis=1))  # within what is open of each length
        load = np.bincount(rows.ravel(), np.repeat(times, rows.shape[1]), capacity + 1)
        covered[lengths] += load[lengths] / counts[lengths]
        covered[covered > 1 - 1e-9] = 1
        for row, share in zip(rows, times):
            used[tuple(row[row > 0].tolist())] += share
    return used


def best_fit(counts: np.ndarray) -> Counter:
    """Configurations by best fit, longest pieces first.  Sequences that hold the same
    are filled together, so the work depends on the number of lengths only."""
    capacity = len(counts) - 1
    spaces: list[int] = []
    held: dict[int, list] = {}

    def add(space: int, row: tuple, times: int) -> None:
        if times:
            if space not in held:
                bisect.insort(spaces, space)
            held.setdefault(space, []).append((row, times))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                row, times = held[space].pop()
                if not held[space]:
                    del held[space], spaces[at]
            else:
                space, row, times = capacity, (), left
            each = min(space // length, left)
            full = min(times, left // each)
            add(space - each * length, row + (length,) * each, full)
            left -= full * each
            if row:  # those not begun yet are not kept
                add(space, row, times - full)
    packed: Counter = Counter()
    for rows in held.values():
        for row, times in rows:
            packed[row] += times
    return packed


def packing_plan(counts: np.ndarray) -> list[tuple[tuple, int]]:
    """(lengths, number of sequences) that hold ``counts`` pieces of each length exactly."""
    left, plan = counts.astype(np.int64), Counter()
    for row, share in sorted(configurations(left).items(), key=lambda u: (-u[1], u[0])):
        each = Counter(row)
        times = min(int(share), *(int(left[k]) // n for k, n in each.items()))
        if times:
            plan[row] += times
            for length, n in each.items():
                left[length] -= n * times
    plan.update(best_fit(left))
    return sorted(plan.items())


def slots(plan: Sequence[tuple[tuple, int]]) -> np.ndarray:
    """Columns (length, first piece, sequence, offset): from its first piece on, each piece
    of that length takes the same offset in the next sequence."""
    rows, sequence, placed = [], 0, Counter()
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, placed[length], sequence, offset))
            placed[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4).T


# -- the pieces -----------------------------------------------------------------------------

# Latin letters with the punctuation behind them.  Normalization only lower-cases these words,
# and no token spans the border, so the letters can go straight to the merges.
PLAIN = "^([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?]*)$"
PLAIN_WORDS = re.compile(PLAIN, re.MULTILINE).findall
OTHER_WORDS = re.compile(f"^(?!{PLAIN[1:].replace('(', '(?:')}).+$", re.MULTILINE).findall
# Python also splits at these four control characters, which are no white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]").search
WORDS = re.compile(r"[\S\x1c-\x1f]+").findall
# Merges work on bytes written as characters: printable ones as they are, the others from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = dict(zip((b for b in range(256) if b not in PRINTABLE), range(256, 512)))


class WordEncoder:
    """Encodes texts word by word and remembers the words; no token spans white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.letters: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [text.split() if not SEPARATORS(text) else WORDS(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
            self.letters.clear()
        new = "\n".join(set().union(*cut).difference(self.known))
        plain = PLAIN_WORDS(new)
        self._learn(set(OTHER_WORDS(new)).union(end for _, end in plain).difference(self.known))
        self._merge({stem.lower() for stem, _ in plain}.difference(self.letters))
        known, letters = self.known, self.letters
        for stem, end in plain:
            known[stem + end] = letters[stem.lower()] + known[end]
        for words in cut:
            yield b"".join(map(self.known.__getitem__, words))

    def _merge(self, words: set[str]) -> None:
        merges = self.tokenizer.model.tokenize
        for word in words:
            written = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            self.letters[word] = array("I", [token.id for token in merges(written)]).tobytes()

    def _learn(self, words: set[str]) -> None:
        for part in batched(words, NEW_WORDS):
            coded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, (array("I", c.ids).tobytes() for c in coded)))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)  # one for all tasks of a Python worker


def _pieces(batches: Iterator[pa.RecordBatch], definition, capacity: int):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    encoder = _encoder(definition.value)
    size = 4 * capacity
    for batch in batches:
        for row, end, _, _ in text_blocks(batch.column(1), 2 << 20):
            rows, starts, ids = [], [], []
            for n, coded in enumerate(encoder.encode(batch.column(1).slice(row, end - row).to_pylist())):
                coded += END
                for start in range(0, len(coded), size):
                    rows.append(row + n)
                    starts.append(start // 4)
                    ids.append(coded[start:start + size])
            start = np.array(starts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array((start // capacity).astype(np.int32)),
                 pa.array(start), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, capacity: int = 2048, tokenizer_file: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, piece, start, length, ids) of each row: its token ids and a closing 0,
    cut only where they exceed ``capacity``.

    A null text is empty and has the closing token alone.  ``ids`` are little-endian
    unsigned 32-bit integers.  ``tokenizer_file`` must hold byte-level merges of
    lower-case words and drop white space; it defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names and is read once, where
    the job starts.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(f"`{id_col}`").alias("id"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_pieces, definition=definition, capacity=capacity),
                           f"id {kind}, piece int, start bigint, length bigint, ids binary") \
               .withColumnRenamed("id", id_col)


def _placed(batches: Iterator[pa.RecordBatch], table):
    length, first, sequence, offset = table.value
    keys = (length << 40) + first
    for batch in batches:
        nth = batch.column("nth").to_numpy() - 1
        at = np.searchsorted(keys, (batch.column("length").to_numpy() << 40) + nth, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array(sequence[at] + nth - first[at]), pa.array(offset[at])],
            [*batch.schema.names[1:], "sequence_id", "offset"])


def packed(pieces: DataFrame, capacity: int = 2048, order: Sequence[str] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each lies.

    Every ``length`` must be from 1 to ``capacity``.  Sequences have no gaps and hold at
    most ``capacity`` tokens.  Pieces of one length are placed by ``order``; repeated rows
    have places of their own.  An empty table gives an empty result.  The plan that the
    tasks receive depends on the number of lengths, not on that of the pieces.
    """
    pieces = stored(pieces, "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row.length] = row["count"]
    table = pieces.sparkSession.sparkContext.broadcast(slots(packing_plan(counts)))
    numbered = with_position(pieces, [F.col(c) for c in order], "nth", ["length"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(partial(_placed, table=table),
                               f"{schema}, sequence_id bigint, offset bigint")


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): the token ids of packed pieces, one row per sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))
