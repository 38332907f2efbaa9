"""Backing up topics by day, and restoring any period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.plans.common import topic_source
from feedyard.schemas import TOPIC_ROW, ddl
from feedyard.session import job_folder
from feedyard.sources.topics import TopicSource, stream_topics
from feedyard.streaming.runner import run_available

DAY_MICROS = 86_400_000_000
RESTORED = ["day", "topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / DAY_MICROS).cast("int"))


def back_up(spark: SparkSession, source: TopicSource, folder: str) -> None:
    """Append the messages of all topics that are new since the last call.

    Each day has a folder of its own, which a message joins by its timestamp however late
    it arrives.  Keys and values keep their bytes.  The file sink commits a batch together
    with the stream's progress, so no message is lost or repeated by a restart.
    """
    messages = stream_topics(spark, source, None).withColumn("day", utc_day(F.col("timestamp")))
    run_available(messages.writeStream.format("parquet").partitionBy("day").option("path", f"{folder}/days"),
                  f"{folder}/checkpoints/days")


def restore(spark: SparkSession, folder: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """The messages of the days from ``first`` to ``last``, reading only those days' files."""
    columns = [(f.name, f.dataType.simpleString()) for f in TOPIC_ROW]
    messages = spark.read.schema(ddl([*columns, ("day", "date")])).parquet(f"{folder}/days").select(*RESTORED)
    if first is not None:
        messages = messages.where(F.col("day") >= F.lit(first))
    if last is not None:
        messages = messages.where(F.col("day") <= F.lit(last))
    return messages


def topic_backup(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Back up every topic by day and restore all of it."""
    folder = folder or job_folder(spark, "topic_backup")
    back_up(spark, topic_source(root), folder)
    return restore(spark, folder)
