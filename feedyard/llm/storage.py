"""Intermediate tables of multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedyard.session import job_folder


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with more underscores if ``df`` has such a column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back from there.

    Later steps read files that every executor reaches, so a lost executor
    costs at most the tasks it was running, never an earlier step.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
