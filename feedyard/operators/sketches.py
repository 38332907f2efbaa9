"""Frequent values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values holding at least ``share`` of all rows, with their counts.

    Counts are combined in each task before the shuffle, so one row per task
    and value moves; the total is the sum of the counts, one number.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("est_number"))
    total = df.count()
    return counts.where(F.col("est_number") >= F.lit(total * share))
