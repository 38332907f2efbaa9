"""Near-duplicate documents by MinHash, banding and connected components.

Two documents are linked when their sets of word shingles overlap by at least
``threshold`` (intersection over union).  Many universal hash functions give
each set a signature of minima; documents that agree on a whole band of minima
become candidates, and links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.components import connected_components
from feedyard.llm.storage import stored
from feedyard.llm.textblocks import hash_words, mix, shingles, text_blocks

# 32 bands of 5 minima miss a pair of similarity 0.8 three times in a million.
BANDS, ROWS = 32, 5
FACTORS, TERMS = np.random.default_rng(11).integers(
    1, 1 << 63, (2, BANDS * ROWS)).astype(np.uint64) * 2 + 1


def shingle_sets(text: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text."""
    for row, end, content, offsets in text_blocks(text):
        values, first = shingles(hash_words(content, offsets, fold_case=True), size)
        for k in range(end - row):
            yield row + k, np.unique(values[first[k]:first[k + 1]])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minima of non-empty sets, one row of 32-bit values for each."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.concatenate(sets) >> np.uint64(32)
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    work = np.empty_like(values)
    for k in range(BANDS * ROWS):
        np.multiply(values, FACTORS[k], out=work)
        np.add(work, TERMS[k], out=work)
        np.right_shift(work, np.uint64(32), out=work)
        out[:, k] = np.minimum.reduceat(work, starts)
    return out


def _described(batches: Iterator[pa.RecordBatch], size: int, signed: bool):
    """Size and 128-bit digest of each document's set, and its signature."""
    for batch in batches:
        held: list = []
        total = 0

        def flushed():
            sets = [s for _, s in held]
            columns = [batch.column(0).take(pa.array([r for r, _ in held], pa.int64())),
                       pa.array([len(s) for s in sets], pa.int64()),
                       pa.array([int(s.sum()) - (1 << 63) for s in sets], pa.int64()),
                       pa.array([int(mix(s + np.uint64(1)).sum()) - (1 << 63) for s in sets],
                                pa.int64())]
            names = ["id", "n", "digest_a", "digest_b"]
            if signed:
                columns.append(pa.array([r.tobytes() for r in signatures(sets)], pa.binary()))
                names.append("signature")
            return pa.RecordBatch.from_arrays(columns, names)

        for row, values in shingle_sets(batch.column(1), size):
            if len(values) or not signed:
                held.append((row, values))
                total += len(values)
            if total > 100_000:
                yield flushed()
                held, total = [], 0
        if held:
            yield flushed()


def _banded(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        minima = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32)
        minima = minima.reshape(-1, BANDS, ROWS).astype(np.uint64)
        keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.ones((len(minima), 1), np.uint64)
        for k in range(ROWS):
            keys = mix(keys * np.uint64(0x100000001B3) + minima[:, :, k])
        ids = np.repeat(batch.column(0).to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.reshape(-1).view(np.int64)), pa.array(ids)], ["bucket", "id"])


def _confirmed(batches: Iterator[pa.RecordBatch], size: int, threshold: float):
    """Candidate pairs whose signatures allow a link and whose sets prove it."""
    # Six standard deviations below the threshold a signature rules a link out.
    share = threshold - 6 * (threshold * (1 - threshold) / (BANDS * ROWS)) ** 0.5
    for batch in batches:
        u, v, sign_u, sign_v, text_u, text_v = batch.columns
        alike = np.array([np.mean(np.frombuffer(a, np.uint32) == np.frombuffer(b, np.uint32))
                          for a, b in zip(sign_u.to_pylist(), sign_v.to_pylist())])
        rows = pa.array(np.flatnonzero(alike >= share))
        links = []
        pairs = zip(shingle_sets(text_u.take(rows), size), shingle_sets(text_v.take(rows), size))
        for (k, a), (_, b) in pairs:
            both = len(np.intersect1d(a, b, assume_unique=True))
            if both >= threshold * (len(a) + len(b) - both) - 1e-9:
                links.append(k)
        rows = rows.take(pa.array(links, pa.int64()))
        yield pa.RecordBatch.from_arrays([u.take(rows), v.take(rows)], ["u", "v"])


def _shingled(batches: Iterator[pa.RecordBatch], size: int):
    for batch in batches:
        for row, values in shingle_sets(batch.column(1), size):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([row] * len(values), pa.int64())),
                 pa.array([len(values)] * len(values), pa.int64()),
                 pa.array(values.view(np.int64))], ["id", "n", "shingle"])


def _rare_overlaps(texts: DataFrame, parts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Every pair of documents in different parts that may still be linked.

    Linked sets share at least ``threshold`` of either set.  So with shingles in
    one order, rarest first, they meet among the first 1 - ``threshold`` of each,
    and what follows the first common shingle must be enough for a link.  Shingles
    of a single document come first and link nothing, which settles documents that
    differ from a common text in their own ways.
    """
    sets = texts.join(parts, "id").select("id", "text").mapInArrow(
        partial(_shingled, size=size), "id bigint, n bigint, shingle bigint")
    often = sets.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    shared = sets.join(often, "shingle").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("shared"))
    single = F.col("n") - F.size("shared")
    left = (F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1 - single).cast("int")
    rare = shared.where(left > 0).select(
        "id", "n", F.size("shared").alias("rest"),
        F.posexplode(F.slice("shared", F.lit(1), F.greatest(left, F.lit(0)))).alias("at", "s"))
    rare = stored(rare.join(parts, "id").select(
        "s.shingle", "id", "part", "n", (F.col("rest") - F.col("at")).alias("rest")), "near-rare")
    other = rare.select("shingle", F.col("id").alias("to"), F.col("part").alias("to_part"),
                        F.col("n").alias("to_n"), F.col("rest").alias("to_rest"))
    enough = (F.least("rest", "to_rest") + 1e-6
              >= (F.col("n") + F.col("to_n")) * (threshold / (1 + threshold)))
    return rare.join(other, "shingle").where((F.col("part") < F.col("to_part")) & enough)


def _links(buckets: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """(node, component) of the documents that share buckets.

    Each round compares the members of a bucket with one hub and leaves out
    what is already connected, so pairs grow with the number of members.  A
    group of near copies becomes one component in the first rounds.  When fewer
    than one pair in a hundred is a link, the last round finds all that is left
    by the rarest shingles of the members that are still apart.
    """
    spark = buckets.sparkSession
    sides = [texts.select(F.col("id").alias(x), F.col("signature").alias(f"signature_{x}"),
                          F.col("text").alias(f"text_{x}")) for x in ("u", "v")]
    links = spark.createDataFrame([], "u bigint, v bigint")
    tried = spark.createDataFrame([], "u bigint, v bigint")
    known = spark.createDataFrame([], "node bigint, component bigint")
    turn, last = 0, False
    while True:
        members = (buckets.join(known, F.col("id") == F.col("node"), "left")
                          .select("bucket", "id", F.coalesce("component", "id").alias("part")))
        split = members.groupBy("bucket").agg(
            F.min("part").alias("low"), F.max("part").alias("high"),
            F.min(F.struct((F.xxhash64("bucket", "id", F.lit(turn)) if turn else F.col("id"))
                           .alias("order"), "id", "part")).alias("hub")).where("low < high")
        if last:
            apart = stored(members.join(split.select("bucket"), "bucket")
                                  .select("id", "part").distinct(), "near-apart")
            pairs = _rare_overlaps(texts, apart, size, threshold)
        else:
            pairs = (members.join(split, "bucket").where("part <> hub.part")
                            .select("id", F.col("hub.id").alias("to")))
        pairs = (pairs.select(F.greatest("id", "to").alias("u"), F.least("id", "to").alias("v"))
                      .distinct().join(tried, ["u", "v"], "left_anti"))
        pairs = stored(pairs, "near-pairs")
        found = stored(
            pairs.join(sides[0], "u").join(sides[1], "v")
                 .select("u", "v", "signature_u", "signature_v", "text_u", "text_v")
                 .mapInArrow(partial(_confirmed, size=size, threshold=threshold),
                             "u bigint, v bigint"), "near-links")
        linked = found.count()
        if linked:
            links = links.union(found)
            known = stored(connected_components(links), "near-components")
        if last:
            return known
        tried = tried.union(pairs)
        turn, last = turn + 1, 100 * linked <= pairs.count()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (distinct runs of
    ``size`` words, A-Z read as a-z), ``component_id`` (the smallest id that
    links reach, its own included) and ``kept`` (whether it is that one).

    A text with fewer words counts as one shingle; one without words, or null,
    has none and is linked with nothing.  Ids are whole numbers.  A row without
    an id is kept and links nothing.  Rows that repeat an id are each judged by
    their own text.  Documents with the same set are compared once, through the
    smallest id, so copies cost nothing but their own row.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    fields = "id bigint, n bigint, digest_a bigint, digest_b bigint"
    sets = stored(docs.mapInArrow(partial(_described, size=size, signed=False), fields),
                  "near-sets")
    distinct = stored(
        docs.where("id is not null")
            .mapInArrow(partial(_described, size=size, signed=True), fields + ", signature binary")
            .groupBy("digest_a", "digest_b").agg(F.min(F.struct("id", "signature")).alias("one"))
            .select("digest_a", "digest_b", "one.id", "one.signature"), "near-signatures")
    bands = distinct.select("id", "signature").mapInArrow(_banded, "bucket bigint, id bigint")
    shared = bands.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")) \
                  .where("low < high").select("bucket")
    buckets = stored(bands.join(shared, "bucket"), "near-buckets")
    ids = buckets.select("id").distinct()
    texts = stored(docs.join(ids, "id").join(distinct.select("id", "signature"), "id"),
                   "near-texts")
    known = _links(buckets, texts, size, threshold)
    first = distinct.select("digest_a", "digest_b", F.col("id").alias("first"))
    component = F.when(F.col("n") > 0, F.coalesce("component", "first", "id")) \
                 .otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return (sets.join(first, ["digest_a", "digest_b"], "left")
                .join(known, F.col("first") == F.col("node"), "left")
                .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                        component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
