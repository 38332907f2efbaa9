"""Document fingerprints: one-permutation MinHash in plain column expressions.

Each run of five words is hashed once.  The hash picks one of 256 bins, and each
bin keeps its smallest value.  An empty bin borrows from the first filled bin on
a probe path of its own (optimal densification).  Of every value four low-order
bits are stored, and the likeness of two fingerprints is corrected for the bits
that agree by chance.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.operators.ordering import with_position

BINS, BITS, SHINGLE = 256, 4, 5
SPACE = "\t\n\x0b\x0c\r "
# Hashes are read as 63-bit numbers: 8 bits of bin above 55 bits of value.
VALUE_BITS = 55
EMPTY = (1 << VALUE_BITS) - 1
FLOORS = [(b << VALUE_BITS) | EMPTY for b in range(BINS)]
# Bin b probes (START[b] + t * STEP[b]) mod 256 for t = 0, 1, ...; odd steps reach every bin.
PATHS = random.Random(7)
START = [PATHS.randrange(BINS) for _ in range(BINS)]
STEP = [PATHS.randrange(1, BINS, 2) for _ in range(BINS)]
BACK = [pow(s, -1, BINS) for s in STEP]
PROBES = 8
NIBBLES = 0x1111111111111111


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(EMPTY)) != F.lit(EMPTY)


def _borrowed(bins: Column, filled: Column, b: Column) -> Column:
    """The value an empty bin takes over: a few probes find one in most texts, and
    a short list of filled bins is searched for the one that its path meets first."""
    start, step, back = (F.get(F.lit(t), b) for t in (START, STEP, BACK))
    probes = [F.get(bins, (start + step * t).bitwiseAND(F.lit(BINS - 1))) for t in range(PROBES)]
    met = F.array_min(F.transform(filled, lambda j: ((j - start) * back).bitwiseAND(F.lit(BINS - 1))))
    far = F.get(bins, (start + step * met).bitwiseAND(F.lit(BINS - 1)))
    return F.coalesce(*[F.when(_filled(p), p) for p in probes], far)


def fingerprint(text: Column) -> Column:
    """16 long integers of packed bins; an empty array for a text without words
    (or null).  A text of fewer than five words counts as one run.  Equal texts
    have equal fingerprints."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE)), "[\\x20\\x09-\\x0D]+")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = _let(hashes, lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - (SHINGLE - 1), F.lit(1))),
        lambda x, i: F.shiftrightunsigned(
            F.xxhash64(x, *[F.get(h, i + k) for k in range(1, SHINGLE)]), 1)))
    bins = _let(F.sort_array(F.concat(runs, F.lit(FLOORS))), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (F.shiftright(x, VALUE_BITS)
                                    != F.shiftright(F.get(s, i - 1), VALUE_BITS))))
    dense = _let(bins, lambda v: _let(
        F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda j: _filled(F.get(v, j))),
        lambda filled: F.transform(v, lambda x, b: F.when(_filled(x), x)
                                   .otherwise(_borrowed(v, filled, b)))))
    per_long = 64 // BITS

    def packed(d: Column) -> Column:
        def word(w: Column) -> Column:
            out = None
            for k in range(per_long):
                bits = F.shiftleft(F.get(d, w * per_long + k).bitwiseAND(F.lit((1 << BITS) - 1)),
                                   BITS * k)
                out = bits if out is None else out.bitwiseOR(bits)
            return out
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // per_long - 1)), word)

    empty = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE)) == ""
    return F.when(empty, F.array().cast("array<bigint>")).otherwise(_let(dense, packed))


def as_text(marks: Column) -> Column:
    """A fingerprint as hexadecimal digits, one per bin."""
    return F.array_join(F.transform(marks, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word runs that two texts have in common, 0 to 1.  Two
    texts without words are alike; one without is unlike any other."""
    def differing(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        any_bit = d
        for k in range(1, BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(d, k))
        return F.bit_count(any_bit.bitwiseAND(F.lit(NIBBLES)))

    differ = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda s, x: s + x)
    chance = 1 / (1 << BITS)
    share = ((1 - differ / F.lit(float(BINS))) - chance) / (1 - chance)
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")) \
            .otherwise(F.greatest(share, F.lit(0.0)))


def with_following(docs: DataFrame, id_col: str, columns: list[str], span: int = 256) -> DataFrame:
    """Add ``next``, the struct of ``columns`` of the following document in
    descending order of a whole-number id; after the last comes the first.

    Rows are dealt out by blocks of ``span`` neighbouring ids, so a task sees a
    bounded stretch of the order, and only the first row of each block is sent
    on to the block before it.  Rows without an id come last; rows that repeat
    an id stand side by side in the order of ``columns``.
    """
    row = F.struct(*columns)
    lowest = F.lit(-(1 << 62))
    rows = docs.withColumn("_block", F.coalesce(F.floor(F.col(id_col) / span), lowest))
    rank = F.struct(F.coalesce(F.col(id_col), lowest).alias("id"), row.alias("row"))
    heads = rows.groupBy("_block").agg(F.max(rank).alias("_head"))
    order = with_position(rows.select("_block").distinct(), [F.col("_block").desc()], "place")
    last = order.agg(F.max("place")).first()[0]
    before = order.withColumnRenamed("_block", "_to")
    target = F.when(F.col("place") == 1, F.lit(last)).otherwise(F.col("place") - 1)
    heads = (heads.join(order, "_block").select(target.alias("place"), "_head")
                  .join(before, "place").select(F.col("_to").alias("_block"), "_head.row"))
    following = Window.partitionBy("_block").orderBy(F.col(id_col).desc_nulls_last(), row.desc())
    return (rows.withColumn("_next", F.lead(row).over(following)).join(heads, "_block", "left")
                .withColumn("next", F.coalesce("_next", "row")).drop("_next", "row", "_block"))


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints follow an edit: each text beside a copy whose last half
    is replaced by the beginning of the following document.

    Returns id, ``n_chars``, ``edited_sha256``, both fingerprints as text,
    ``near_edited`` (likeness of text and edited text) and ``near_next``
    (likeness of the text and the following document).  A null text is empty.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_following(rows.withColumn("marks", fingerprint(F.col("text"))), "id",
                          ["text", "marks"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half),
                      F.substring("next.text", F.lit(1), half))
    rows = rows.select("id", size.cast("bigint").alias("n_chars"), edited.alias("edited"), "marks",
                       likeness(F.col("marks"), F.col("next.marks")).alias("near_next"))
    rows = rows.withColumn("edited_marks", fingerprint(F.col("edited")))
    return rows.select(
        F.col("id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"), "near_next")
