"""Keyed tables kept as plain Parquet changes.

A batch of a stream adds one set of files: the latest row of each key that it
touched, with the number of rows it had.  A replayed batch replaces its own set.  The
table is the latest row of each key over all sets, so batches of any order and size
give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.keyed import latest_by_key


@dataclass(frozen=True)
class MergeTable:
    """A table below ``folder`` with one row per ``key``, the greatest by ``order``."""

    folder: str
    key: str
    order: Sequence[str]

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        latest_by_key(rows, [self.key], self.order, "_rows").write.mode("overwrite") \
            .parquet(f"{self.folder}/changes/batch={batch_id}")

    def read(self, spark: SparkSession, count_col: str) -> DataFrame:
        """The current rows, with the number of input rows of each key."""
        changes = spark.read.parquet(f"{self.folder}/changes").drop("batch")
        kept = [c for c in changes.columns if c not in (self.key, "_rows")]
        latest = F.max_by(F.struct(*kept), F.struct(*self.order)).alias("row")
        return changes.groupBy(self.key).agg(latest, F.sum("_rows").alias(count_col)) \
                      .select(self.key, "row.*", count_col)
