"""SQL over topics: each topic is a named streaming table, and a query's result stays up
to date as messages arrive."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import regex
from pyspark.sql import DataFrame, SparkSession

from feedyard.functions.hooks import table_function
from feedyard.operators.keyed import latest_by_key
from feedyard.plans.common import topic_source
from feedyard.schemas import (POST_TOPIC, POST_WIRE_FIELDS, PROFILE_TOPIC, PROFILE_WIRE_FIELDS, REPO_TOPIC,
                              REPO_WIRE_FIELDS)
from feedyard.session import job_folder
from feedyard.sources.topics import TopicSource, decode, stream_topics
from feedyard.streaming.runner import run_available

# Table name, topic, declared fields and whether invalid UTF-8 is repaired.
TOPIC_TABLES = [("profiles", PROFILE_TOPIC, PROFILE_WIRE_FIELDS, True),
                ("posts", POST_TOPIC, POST_WIRE_FIELDS, True),
                ("repos", REPO_TOPIC, REPO_WIRE_FIELDS, False)]


def register_topics(spark: SparkSession, source: TopicSource,
                    max_files_per_trigger: int | None = None) -> None:
    """Name the valid messages of each topic as the streaming tables ``profiles``,
    ``posts`` and ``repos``, with their declared columns, partition, offset and timestamp."""
    for table, topic, fields, repair in TOPIC_TABLES:
        stream = stream_topics(spark, source, [topic], max_files_per_trigger=max_files_per_trigger)
        decode(stream, fields, repair=repair).where("not corrupt") \
            .select("partition", "offset", "timestamp", *[name for name, _ in fields]).createOrReplaceTempView(table)


def run_query(spark: SparkSession, query: str, folder: str, keys: Sequence[str] = ()) -> DataFrame:
    """Run SQL over streaming tables on all that has arrived and return the whole result.

    ``keys`` are the columns that tell the rows of a grouped result apart: a later row
    replaces an earlier one.  Without them rows are only ever added.  A later call with the
    same folder continues where this one ended.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/result/batch={batch_id}")

    result = spark.sql(query)
    run_available(result.writeStream.outputMode("update" if keys else "append").foreachBatch(write),
                  f"{folder}/checkpoints/result")
    rows = spark.read.parquet(f"{folder}/result")
    return (latest_by_key(rows, keys, ["batch"]) if keys else rows).select(*result.columns)


def hashtags(text: str | None) -> list[tuple[str]]:
    """The tags of a text in lower case, in any script: '#' and a letter, number or '_',
    then all letters, marks, numbers and '_' that follow."""
    return [(tag.lower(),) for tag in regex.findall(r"#(?=[\p{L}\p{N}_])([\p{L}\p{M}\p{N}_]+)", text or "")]


TAG_REACH = """
SELECT tag, count(*) AS uses, max(followers_count) AS reach
FROM posts, LATERAL hashtags(tweet) GROUP BY tag
"""


def topic_sql(spark: SparkSession, root: str, folder: str | None = None, query: str = TAG_REACH,
              keys: Sequence[str] = ("tag",), source: TopicSource | None = None,
              functions: Mapping[str, tuple[Callable, str]] | None = None) -> DataFrame:
    """Run a user's SQL over the topics, with the user's own table functions.

    ``functions`` maps a name to a Python function and the schema of its rows.  By default
    the query counts the hashtags in the posts' texts, with the largest audience of each.
    """
    for name, (fn, schema) in (functions or {"hashtags": (hashtags, "tag string")}).items():
        spark.udtf.register(name, table_function(fn, schema))
    register_topics(spark, source or topic_source(root))
    return run_query(spark, query, folder or job_folder(spark, "topic_sql"), keys)
