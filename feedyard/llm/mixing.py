"""Mixing sources to target weights by repeating or thinning whole documents.

The words of each source set its repetition rate; a document is then taken
floor(rate) times, and once more with the rate's fraction as probability.  That
draw depends only on a seed and the document's id, so a rerun takes the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.storage import stored, unused_name
from feedyard.operators.ordering import with_position

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """``sources`` with a ``weight`` from ``cycle``, repeated along the sources in
    code point order, a null source last."""
    ranked = with_position(sources, [F.col("source").isNull(), F.col("source")], "place")
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.withColumn("weight", F.get(values, ((F.col("place") - 1) % len(cycle)).cast("int"))) \
                 .drop("place")


def mixing_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add each source's ``target``: its part by ``weight`` of ``share`` times all
    words, but at most ``most`` times its own ``source_size``.  What a source
    can't take is shared by weight among the others until all of it is placed.

    The level (words per unit of weight) rises until it is steady; only that
    number comes to the driver, whatever the number of sources.
    """
    room, even = F.col("source_size") * F.lit(float(most)), F.col("weight")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        full = room <= even * F.lit(level)
        placed, open_weight = sources.agg(F.sum(F.when(full, room).otherwise(0.0)),
                                          F.sum(F.when(full, 0.0).otherwise(even))).first()
        if not open_weight:
            break
        level, before = max(level, (share * total - placed) / open_weight), level
    return sources.withColumn("target", F.least(room, even * F.lit(level)))


def copies(rate: Column, id_: Column, seed: int = 0) -> Column:
    """How often a document with this repetition rate is taken."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mixed_documents(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                    most: float = 2.0, seed: int = 0, id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id``, ``size`` (words), ``source``, ``source_size``, ``target`` and
    ``copies`` of each row of ``docs``.

    A null source is a source of its own.  Texts that are null or have no words
    have size 0; a source of such texts has target 0 and none of its rows is
    taken.  Rows that repeat an id share one draw.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(mixing_targets(stored(cyclic_weights(sources, cycle), "mix-weights"),
                                    share, most), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    to = sources.select(F.col("source").alias("of"), "source_size", "target")
    return (sizes.join(to, F.col("source").eqNullSafe(F.col("of")))
                 .withColumn("copies", copies(rate, F.col("id"), seed)).drop("of"))


def mixture(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
            text_col: str = "text", cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
            most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is taken."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(word_count(F.col(text_col))).alias("source_size"))
    rates = stored(mixing_targets(stored(cyclic_weights(sizes, cycle), "mix-weights"),
                                  share, most), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    of, per_row, copy = (unused_name(docs, name) for name in ("of", "rate", "copy"))
    rates = rates.select(F.col("source").alias(of), rate.alias(per_row))
    taken = F.array_repeat(F.lit(0), copies(F.col(per_row), F.col(id_col), seed))
    return (docs.join(rates, F.col(source_col).eqNullSafe(F.col(of)))
                .withColumn(copy, F.explode(taken)).select(*[F.col(f"`{c}`") for c in docs.columns]))
