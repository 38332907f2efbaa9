"""Gap-based sessions that stay bounded per task for any author.

Time is cut into chunks as long as the gap.  Two posts in one chunk are
less than a gap apart, so a chunk's posts always share a session: each
(author, chunk) is first reduced to one fragment (first, last, count) by a
partial aggregation.  Sessions are then found over fragments, whose number
per author is bounded by the time span divided by the gap, not by how many
posts the author wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, key: str, ts: str, gap_micros: int) -> DataFrame:
    """Sessions per ``key``: a new one starts after more than ``gap_micros``
    of silence (a gap of exactly ``gap_micros`` stays in the session).

    Returns key, session_start, session_end, events.
    """
    micros = F.unix_micros(F.col(ts))
    fragments = events.groupBy(F.col(key).alias("_key"),
                               F.floor(micros / F.lit(gap_micros)).alias("_chunk")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("_key").orderBy("_chunk")
    starts = fragments.withColumn("_prev_last", F.lag("_last").over(order)).withColumn(
        "_starts", F.when(F.col("_prev_last").isNull()
                          | (F.unix_micros("_first") - F.unix_micros("_prev_last")
                             > F.lit(gap_micros)), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_starts").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("_key", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").alias("events")).select(F.col("_key").alias(key), "session_start",
                                           "session_end", "events")
