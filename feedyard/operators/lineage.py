"""Cutting lineage with reliable checkpoints."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read back from it.

    The rows are persisted while the checkpoint is written, so they are
    computed once (an unpersisted checkpoint computes them twice: once for
    the action, once for the write).  The result no longer depends on its
    lineage, so a lost executor rereads files instead of recomputing.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
