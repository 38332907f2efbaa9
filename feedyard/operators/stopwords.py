"""Stop-word removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_kept_words(df: DataFrame, words: Column, stop_words: DataFrame, keep: list[str],
                       lang: str = "en") -> DataFrame:
    """One row per element of the ``words`` array that is not a stop word of
    ``lang`` (exact match).

    An anti join for a list of any size, on batches and streams alike; Spark
    broadcasts the list where its measured size allows.
    """
    exploded = df.select(*keep, F.explode(words).alias("word"))
    listed = stop_words.where(F.col("lang") == lang).select(F.col("word").alias("_stop"))
    return exploded.join(listed, F.col("word") == F.col("_stop"), "left_anti")
