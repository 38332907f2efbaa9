"""Keyed reductions: latest or first row per key, with map-side combining.

``max_by``/``min_by`` over a struct are partial aggregates, so each task
reduces its own copies of a key before the shuffle; a hot key costs one row
per task, not one row per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool,
          count_col: str | None) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    rank = F.struct(*[F.col(c) for c in order])
    chosen = F.max_by(row, rank) if latest else F.min_by(row, rank)
    aggs = [chosen.alias("_row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in rest]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  count_col: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    return _pick(df, keys, order, True, count_col)


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 count_col: str | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    return _pick(df, keys, order, False, count_col)
