"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedyard.sources.topics import TopicSource, read_topics
from feedyard.tables import read_table, table_path


def topic_source(root: str) -> TopicSource:
    """The landed topic table, read as an offline topic."""
    return TopicSource(path=table_path(root, "topic_messages"))


def topic_batch(spark: SparkSession, root: str, topics: list[str]) -> DataFrame:
    return read_topics(spark, topic_source(root), topics)


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")
