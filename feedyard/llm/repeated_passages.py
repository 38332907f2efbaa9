"""Removing passages that repeat across documents, by partitioned suffix trees.

Every run of ``window`` consecutive words starts a suffix.  A suffix is placed by
a variable-length prefix: the words up to and including the run's smallest
hashed gram.  Equal runs share that prefix and so meet in one group, while the
suffixes around one gram travel together as a single stretch of text.  Groups are
sized to fit into memory; each is sorted into its suffix tree, whose internal
nodes at ``window`` words or deeper are the repeats.  A prefix that is too common
for that is extended: of equal stretches only the first is kept, and it is cut into
shorter ones whose runs share more words, at last all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.mixing import word_count
from feedyard.llm.storage import stored
from feedyard.llm.textblocks import BASE, Words, hash_words, mix, text_blocks

GRAM = 8
GROUP_PLACES = 1000  # places of one gram whose suffixes are sorted together
CHUNK_SUFFIXES = 40_000
WIDTHS = (8, 2, 1)  # windows in a stretch each time a common prefix is extended
# A prefix, the document, the first window there and how many follow each other, the
# gram's first word from there, the text.
STRETCH = ["prefix", "id", "mark", "place", "windows", "inside", "text"]
STRETCHES = ("prefix bigint, id bigint, mark bigint, place bigint, windows bigint, inside bigint, "
             "text binary")
SPACE = "\t\n\x0b\x0c\r "


def _powers(count: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, np.uint64(base)))


def sync_runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that share their smallest gram: first window,
    number of windows, hash of the gram and its first word."""
    none = np.empty(0, np.int64)
    gram = min(GRAM, window)
    size = len(words.hashes) - gram + 1
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.flatnonzero(np.arange(len(text)) + window <= words.first[1:][text])
    if not len(starts):
        return none, none, none.astype(np.uint64), none
    grams = mix(sum(words.hashes[j:j + size] * f for j, f in enumerate(_powers(gram, int(BASE)))))
    least, width, span = np.arange(size), 1, window - gram + 1
    while width < span:
        step = min(width, span - width)
        left, right = least[:-step], least[step:]
        least = np.where(grams[right] < grams[left], right, left)
        width += step
    least = least[starts]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(least) != 0) | (np.diff(starts) != 1)
                                         | (np.diff(text[starts]) != 0)]))
    return starts[new], np.diff(np.append(new, len(starts))), grams[least[new]], least[new]


def _grams(batches: Iterator[pa.RecordBatch], window: int):
    for batch in batches:
        for row, end, content, offsets in text_blocks(batch.column(1)):
            words = hash_words(content, offsets)
            first, _, grams, _ = sync_runs(words, window)
            rows = np.searchsorted(words.first, first, "right") - 1 + row
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(grams.view(np.int64))],
                ["id", "gram"])


def _stretches(batches: Iterator[pa.RecordBatch], window: int):
    """The words around each place of a shared gram, joined by single spaces."""
    for batch in batches:
        for row, end, content, offsets in text_blocks(batch.column("text")):
            words = hash_words(content, offsets)
            first, count, grams, least = sync_runs(words, window)
            rows = np.searchsorted(words.first, first, "right") - 1
            shared = batch.column("grams").slice(row, end - row)
            keep = np.zeros(len(first), bool)
            for k in range(end - row):
                of = slice(*np.searchsorted(rows, [k, k + 1]))
                keep[of] = np.isin(grams[of].view(np.int64), shared[k].values.to_numpy())
            first, count, grams, rows = first[keep], count[keep], grams[keep], rows[keep]
            text = [b" ".join(content[a:b].tobytes().split()) for a, b in
                    zip(words.starts[first], words.ends[first + count + window - 2])]
            inside = least[keep] - first
            at = pa.array(rows + row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), batch.column("id").take(at),
                 batch.column("mark").take(at), pa.array(first - words.first[rows]),
                 pa.array(count), pa.array(inside), pa.array(text, pa.binary())], STRETCH)


def _runs(ids, marks, places, rows, later):
    """Spans of neighbouring repeated windows: (id, mark, first window, last window)."""
    rows, places = rows[later], places[later]
    new = np.concatenate([[True], (np.diff(rows) != 0) | (np.diff(places) != 1)])[:len(rows)]
    begin = np.flatnonzero(new)
    final = np.append(begin[1:], len(rows))[:len(begin)] - 1
    at = pa.array(rows[begin])
    return pa.RecordBatch.from_arrays(
        [ids.take(at), marks.take(at), pa.array(places[begin]), pa.array(places[final])],
        ["id", "mark", "low", "high"])


def suffix_nodes(hashes: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The node of each suffix at ``depth`` words, numbered in suffix order.

    The sorted suffixes and the longest common prefixes of neighbours are the
    suffix tree; suffixes stay below one node while they share ``depth`` words.
    """
    suffixes = np.lib.stride_tricks.sliding_window_view(hashes, depth)[starts]
    order = np.argsort(suffixes.view(f"S{8 * depth}").reshape(-1), kind="stable")
    ranked = suffixes[order]
    differ = ranked[1:] != ranked[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    node = np.empty(len(starts), np.int64)
    node[order] = np.concatenate([[0], np.cumsum(common < depth)])
    return node


def _repeats(batches: Iterator[pa.RecordBatch], window: int):
    """Windows that start in a document with a smaller id, from sorted groups."""
    def solved(table: pa.Table):
        table = table.combine_chunks()
        ids, marks = (table.column(c).combine_chunks() for c in ("id", "mark"))
        text = table.column("text").combine_chunks()
        held = []
        for _, _, content, offsets in text_blocks(text, 1 << 40):
            held.append(hash_words(content, offsets))
        words = held[0]
        count = np.diff(words.first) - window + 1
        rows = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
        node = suffix_nodes(words.hashes, words.first[rows] + inner, window)
        owner = ids.to_numpy()[rows]
        least = np.full(node.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, node, owner)
        places = table.column("place").to_numpy()[rows] + inner
        return _runs(ids, marks, places, rows, owner > least[node])

    held: list[pa.RecordBatch] = []
    waiting = 0
    for batch in batches:
        for k in range(0, len(batch), GROUP_PLACES):
            part = batch.slice(k, GROUP_PLACES)
            held.append(part)
            waiting += len(part) * (window - GRAM) // 2
            grams = part.column("prefix").to_numpy()
            new = np.flatnonzero(np.diff(grams))
            if waiting > CHUNK_SUFFIXES and len(new):  # up to where the last group begins
                cut = int(new[-1]) + 1
                yield solved(pa.Table.from_batches([*held[:-1], part.slice(0, cut)]))
                held, waiting = [part.slice(cut)], (len(part) - cut) * (window - GRAM) // 2
    if held:
        yield solved(pa.Table.from_batches(held))


def _narrowed(batches: Iterator[pa.RecordBatch], window: int, width: int):
    """Cut stretches into those of at most ``width`` windows, equally far from the
    gram everywhere, and extend their prefix by the words that these share."""
    powers = _powers(window, int(BASE))
    for batch in batches:
        out = []
        for _, _, content, offsets in text_blocks(batch.column("text"), 1 << 40):
            words = hash_words(content, offsets)
        columns = [batch.column(c).to_pylist() for c in STRETCH[:-1]]
        for k, (prefix, id_, mark, place, windows, inside) in enumerate(zip(*columns)):
            of = slice(*words.first[k:k + 2])
            hashes, starts, ends = (a[of] for a in words[:3])
            for part in range((inside - windows + 1) // width, inside // width + 1):
                most, least = part * width + width - 1, part * width  # words before the gram
                low, high = max(inside - most, 0), min(inside - least, windows - 1)
                same = hashes[inside - least:inside - most + window]
                key = np.array([prefix, part], np.int64).view(np.uint64) * powers[:2]
                key = mix(mix(key.sum(keepdims=True)) + (same * powers[:len(same)]).sum())
                out.append((int(key.view(np.int64)[0]), id_, mark, place + low, high - low + 1,
                            inside - low, content[starts[low]:ends[high + window - 1]].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if n < 6 else pa.binary())
             for n, c in enumerate(list(zip(*out)) or [[]] * 7)], STRETCH)


def _shortened(batches: Iterator[pa.RecordBatch], window: int):
    """Documents without the words of their repeated windows."""
    for batch in batches:
        removed, texts = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = text.as_buffer().to_pybytes().split()
            keep = np.ones(len(words), bool)
            for span in spans.as_py():
                keep[span["low"]:span["high"] + window] = False
            removed.append(len(words) - int(keep.sum()))
            texts.append(b" ".join([words[k] for k in np.flatnonzero(keep)]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("mark"), pa.array(removed, pa.int64()),
             pa.array(texts, pa.string())], ["id", "mark", "n_removed", "kept"])


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """(id, mark, n_removed, kept) of each document (id, mark, text) that loses words.

    A word goes if a run of ``window`` words around it also starts in a document
    with a smaller id; ``kept`` joins the words that stay by single spaces.
    """
    docs = docs.where("id is not null")
    grams = docs.select("id", "text").mapInArrow(partial(_grams, window=window),
                                                 "id bigint, gram bigint")
    shared = grams.groupBy("gram").agg(F.min("id").alias("low"), F.max("id").alias("high")) \
                  .where("low < high").select("gram")
    hits = grams.join(stored(shared, "passage-grams"), "gram").groupBy("id").agg(
        F.collect_set("gram").alias("grams"))
    texts = stored(docs.join(hits, "id"), "passage-texts")
    stretches = stored(texts.mapInArrow(partial(_stretches, window=window), STRETCHES),
                       "passage-stretches")
    spans = "id bigint, mark bigint, low bigint, high bigint"
    found = docs.sparkSession.createDataFrame([], spans)
    for width in (*WIDTHS, None):
        places = stored(stretches.groupBy("prefix").agg(F.count("*").alias("places"))
                        .where("places > 1"), "passage-prefixes")
        small, large = (stretches.join(places.where(c), "prefix").drop("places") for c in
                        (F.col("places") <= GROUP_PLACES, F.col("places") > GROUP_PLACES))
        found = found.union(small.repartition("prefix").sortWithinPartitions("prefix")
                            .mapInArrow(partial(_repeats, window=window), spans))
        # All windows of a stretch repeat if an earlier document has the same stretch.
        first = large.groupBy("prefix", "text").agg(F.min("id").alias("first"))
        large = stored(large.join(first, ["prefix", "text"]), "passage-common")
        found = found.union(large.where("id > first").select(
            "id", "mark", F.col("place").alias("low"), F.expr("place + windows - 1").alias("high")))
        large = large.where("id = first")
        if width is None or large.isEmpty():
            break
        stretches = stored(large.select(STRETCH).mapInArrow(
            partial(_narrowed, window=window, width=width), STRETCHES), "passage-stretches")
    found = found.groupBy("id", "mark").agg(
        F.collect_list(F.struct("low", "high")).alias("spans"))
    return texts.join(found, ["id", "mark"]).select("id", "mark", "text", "spans").mapInArrow(
        partial(_shortened, window=window), "id bigint, mark bigint, n_removed bigint, kept string")


def passage_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 50) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and the
    ``kept_sha256`` of the words that stay, joined by single spaces.

    A null text has no words.  A row without an id loses nothing and takes
    nothing from others.  Rows that repeat an id never shorten each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("mark"),
                       text.alias("text"))
    short = without_repeats(docs, window).select(
        F.col("id").alias("of"), F.col("mark").alias("of_mark"), "n_removed",
        F.sha2("kept", 256).alias("short_sha")).dropDuplicates(["of", "of_mark"])
    spaced = F.regexp_replace(F.btrim("text", F.lit(SPACE)), "[\\x20\\x09-\\x0D]+", " ")
    whole = docs.select("id", "mark", word_count(F.col("text")).alias("n_words"),
                        F.sha2(spaced, 256).alias("sha"))
    return (whole.join(short, (F.col("id") == F.col("of")) & (F.col("mark") == F.col("of_mark")),
                       "left")
                 .select(F.col("id").alias(id_col), "n_words",
                         F.coalesce("n_removed", F.lit(0).cast("bigint")).alias("n_removed"),
                         F.coalesce("short_sha", "sha").alias("kept_sha256")))
