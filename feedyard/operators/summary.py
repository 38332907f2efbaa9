"""Dashboard summaries: a metric aggregated by a chosen field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def field_summary(df: DataFrame, field: str, metric: str) -> DataFrame:
    """One row per value of ``field``: rows, and count, sum, min, max and mean
    of the non-null ``metric`` values (partial aggregation absorbs hot values)."""
    m = F.col(metric)
    return df.groupBy(field).agg(
        F.count(F.lit(1)).alias("rows"), F.count(m).alias("values"), F.sum(m).alias("sum"),
        F.min(m).alias("min"), F.max(m).alias("max"), F.avg(m.cast("double")).alias("mean"))
