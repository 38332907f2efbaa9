"""Ordering operators: top-k reports, global positions and chunked scans.

Running values over an ordered sequence (a prior maximum, a last start)
are usually written as a window over the whole sequence, which puts one
key's entire history into one task.  The chunked scans here bound each
task instead: the sequence is cut into fixed chunks of its order column,
each chunk is scanned on its own, and a small table of per-chunk totals
(one row per chunk) carries the prefix across chunk borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from feedyard.operators.lineage import checkpointed

DEFAULT_CHUNK = 1 << 20


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Planned as TakeOrderedAndProject: each task keeps its own best ``k``, so
    only ``k`` rows per task move; ranking then touches at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with a 1-based rank.

    The row_number filter lets Spark insert a per-task group limit before
    the shuffle, so a group with many rows sends at most ``k`` per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                  group: Sequence[str] = ()) -> DataFrame:
    """Add the 1-based position of each row in a total ``order`` (within each
    ``group`` when given).

    The rows are range-partitioned and sorted by group and order (no single
    task sees them all, even for one huge group), tagged with monotonically
    increasing ids, and fixed with a reliable checkpoint so positions cannot
    shift if a task is retried.  A table with one row per (task, group)
    carries each group's count from earlier tasks; its size is bounded by
    the number of tasks times the number of groups a task holds.
    """
    keys = [F.col(g) for g in group]
    tagged = df.orderBy(*keys, *order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = checkpointed(tagged)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33)) \
                   .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    gcols = list(group) + ["_part"]
    counts = tagged.groupBy(*gcols).agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_part") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))) \
                    .drop("_n")
    joined = tagged.join(offsets, gcols)
    position = F.col("_off") + F.col("_idx") - F.col("_first") + 1
    return joined.select(position.cast("bigint").alias(pos_col), *[F.col(c) for c in df.columns])


def chunked_scan(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                 chunk: Column, value: Column, how: str, out_col: str,
                 inclusive: bool = False) -> DataFrame:
    """Add a running ``how`` ('max', 'min' or 'sum') of ``value`` over the rows
    of the same partition that come before each row in ``order`` (and the
    row itself with ``inclusive``).

    ``chunk`` must not decrease along ``order`` within a partition (a time
    bucket or offset bucket of the leading order column), and ``order``
    must be unique within a partition.  Each window task holds one chunk of
    one partition; a table with one row per chunk carries the prefix across
    chunk borders.  Exact for any data.
    """
    agg = {"max": F.max, "min": F.min, "sum": F.sum}[how]
    staged = df.withColumn("_value", value).withColumn("_chunk", chunk)
    keys = list(partition) + ["_chunk"]
    per_chunk = staged.groupBy(*keys).agg(agg("_value").alias("_ctotal"))
    carried = per_chunk.withColumn(
        "_before", agg("_ctotal").over(
            Window.partitionBy(*partition).orderBy("_chunk")
                  .rowsBetween(Window.unboundedPreceding, -1))).drop("_ctotal")
    frame_end = Window.currentRow if inclusive else -1
    within = agg("_value").over(Window.partitionBy(*keys).orderBy(*order)
                                .rowsBetween(Window.unboundedPreceding, frame_end))
    scanned = staged.withColumn("_within", within).join(carried, keys, "left")
    if how == "max":
        total = F.greatest(F.col("_before"), F.col("_within"))
    elif how == "min":
        total = F.least(F.col("_before"), F.col("_within"))
    else:
        total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))
    return scanned.withColumn(out_col, total).drop("_value", "_chunk", "_before", "_within")


def prior_max(df: DataFrame, partition: Sequence[str], order_col: str, value_col: str,
              out_col: str, inclusive: bool = False, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add the maximum of ``value_col`` over rows of the same partition whose
    integer ``order_col`` is smaller (or also equal, with ``inclusive``).

    ``order_col`` must be unique within a partition (as offsets are); the
    order values are cut into chunks of ``chunk``.
    """
    bucket = F.floor(F.col(order_col) / F.lit(chunk)).cast("bigint")
    return chunked_scan(df, partition, [F.col(order_col)], bucket, F.col(value_col), "max",
                        out_col, inclusive)


def time_bucket(ts: Column, micros: int) -> Column:
    """Bucket number of a timestamp for ``chunked_scan`` (buckets of ``micros``)."""
    return F.floor(F.unix_micros(ts) / F.lit(micros)).cast("bigint")
