"""Exact set-similarity join by prefix filtering.

Pairs of keys whose sets have Jaccard similarity at least ``t`` share at
least ceil(t * |A|) elements, so with every set sorted by a global order
(rarest elements first) two such sets share an element among their first
|A| - ceil(t * |A|) + 1 elements (their prefixes).  Frequent elements sort
last and rarely reach a prefix, so no element's whole posting list is paired
up, and every true pair is still found.

A set travels with each element of its prefix, so the pairs that meet there are
verified on the spot: only sets are shuffled, never pairs.  Sets too large for
that are matched by joins over their elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.operators.lineage import checkpointed
from feedyard.operators.ordering import chunked_scan, with_position

RANK_CHUNK = 1 << 16
# Elements of a set that travels whole, and sets with one element that meet in one task.
WHOLE_SET, CROWD = 256, 1 << 14


def jaccard_pairs(pairs: DataFrame, key: str, element: str, threshold: float,
                  min_shared: int = 1) -> DataFrame:
    """Pairs (a, b) with a < b whose distinct ``element`` sets have Jaccard
    similarity >= ``threshold`` and at least ``min_shared`` shared elements.

    Returns a, b, shared, jaccard.
    """
    sets = checkpointed(pairs.select(F.col(key).alias("k"), F.col(element).alias("e")).distinct())
    # One global element order (rarest first) as distributed positions.
    freq = sets.groupBy("e").agg(F.count(F.lit(1)).alias("df"))
    order = with_position(freq, [F.col("df"), F.col("e")], "g")
    sizes = sets.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    ranked = sets.join(order, "e").join(sizes, "k").select("k", "n", "g", "df")
    whole = _pairs_of_whole_sets(ranked.where(F.col("n") <= WHOLE_SET), threshold, min_shared)
    large = _pairs_by_elements(ranked.where(F.col("n") >= WHOLE_SET * threshold), threshold, min_shared)
    return whole.union(large).select(
        "a", "b", "shared", (F.col("shared").cast("double") / (F.col("na") + F.col("nb") - F.col("shared"))
                             .cast("double")).alias("jaccard"))


def _prefix(share: float, min_shared: int) -> Column:
    """Elements of a set's prefix, if it shares at least ``share`` of its elements."""
    shared = F.ceil(F.col("n") * F.lit(share) - F.lit(1e-9))  # rounding must not raise it
    return (F.col("n") - F.greatest(F.lit(min_shared), shared) + 1).cast("int")


def _similar(shared: Column, threshold: float, min_shared: int) -> Column:
    return (shared >= min_shared) & (shared >= F.lit(threshold) * (F.col("na") + F.col("nb") - shared))


def _pairs_of_whole_sets(ranked: DataFrame, threshold: float, min_shared: int) -> DataFrame:
    bit = F.expr("shiftleft(1L, cast(g % 64 AS int))")
    sets = ranked.groupBy("k", "n").agg(F.sort_array(F.collect_list(F.struct("g", "df"))).alias("s"),
                                        F.bit_xor(bit).alias("bits"))
    met = sets.select("k", "n", "bits", F.col("s.g").alias("s"), F.posexplode(
        F.slice("s", 1, _prefix(threshold, min_shared))).alias("pos", "at"))
    # The smaller set of a pair, side a, shares more of its elements: a shorter prefix will do.
    short = F.col("pos") < _prefix(2 * threshold / (1 + threshold), min_shared)
    # A crowd around one element is dealt to several tasks, each of which sees one side whole.
    tasks = F.ceil(F.col("at.df") / F.lit(CROWD)).cast("int")
    sides = [rows.select(F.col("at.g").alias("g"), task.alias("task"), F.col("k").alias(x),
                         *[F.col(c).alias(c + x) for c in ("n", "bits", "s", "pos")])
             for x, rows, task in (("a", met.where(short), F.pmod(F.xxhash64("k"), tasks).cast("int")),
                                   ("b", met, F.explode(F.sequence(F.lit(0), tasks - 1))))]
    # Each bit that differs stands for an element of one set only, and elements before the
    # first shared one are not shared: two cheap bounds before the sets are compared.
    apart = F.bit_count(F.col("bitsa").bitwiseXOR(F.col("bitsb")))
    most = F.least((F.col("na") + F.col("nb") - apart) / 2, F.col("na") - F.col("posa"),
                   F.col("nb") - F.col("posb"))
    common = F.array_intersect("sa", "sb")
    smaller = (F.col("na") < F.col("nb")) | ((F.col("na") == F.col("nb")) & (F.col("a") < F.col("b")))
    return sides[0].join(sides[1], ["g", "task"]).where(
        smaller & _similar(most, threshold, min_shared)
        & (F.get(common, F.lit(0)) == F.col("g")) & _similar(F.size(common), threshold, min_shared)) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "na", "nb",
                F.size(common).cast("bigint").alias("shared"))


def _pairs_by_elements(ranked: DataFrame, threshold: float, min_shared: int) -> DataFrame:
    # Each element's place within its key's set is a chunked running count, so a key
    # with a huge set is still spread over many tasks.
    placed = chunked_scan(ranked, ["k"], [F.col("g")],
                          F.floor(F.col("g") / F.lit(RANK_CHUNK)).cast("bigint"), F.lit(1),
                          "sum", "pos", inclusive=True)
    prefix = placed.where(F.col("pos") <= _prefix(threshold, min_shared))
    left = prefix.select(F.col("k").alias("a"), "g", F.col("n").alias("na"))
    right = prefix.select(F.col("k").alias("b"), "g", F.col("n").alias("nb"))
    cands = left.join(right, "g").where(
        (F.col("a") < F.col("b")) & (F.greatest("na", "nb") > WHOLE_SET)
        & (F.col("nb") >= F.col("na") * F.lit(threshold))
        & (F.col("na") >= F.col("nb") * F.lit(threshold))).select("a", "b", "na", "nb").distinct()
    a_elems = ranked.select(F.col("k").alias("a"), "g")
    b_elems = ranked.select(F.col("k").alias("b"), "g")
    shared = cands.join(a_elems, "a").join(b_elems, ["b", "g"]) \
        .groupBy("a", "b", "na", "nb").agg(F.count(F.lit(1)).alias("shared"))
    return shared.where(_similar(F.col("shared"), threshold, min_shared))
