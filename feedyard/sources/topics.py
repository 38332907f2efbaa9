"""Topics: reading, decoding and quarantining messages.

A topic is read either from Kafka or, offline, from a Parquet folder of rows
in Kafka's shape (key, value, topic, partition, offset, timestamp,
timestampType).  Both give the same columns, so every job downstream is the
same.  Streams start from the earliest offset by default; ``latest`` skips
what the topic held when the job first started.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.json import decode_object, json_object, strict_json, utf8_text
from feedyard.schemas import (POST_TOPIC, POST_WIRE_FIELDS, PROFILE_TOPIC, PROFILE_WIRE_FIELDS,
                              TOPIC_ROW)
from feedyard.tables import stream_parquet

TOPIC_COLUMNS = [f.name for f in TOPIC_ROW.fields]


@dataclass
class TopicSource:
    """Where topics live: a Parquet folder (offline) or a Kafka cluster."""

    path: str | None = None
    bootstrap_servers: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.path is None) == (self.bootstrap_servers is None):
            raise ValueError("give exactly one of path or bootstrap_servers")


def _kafka_reader(reader, source: TopicSource, topics: list[str] | None, start: str):
    chosen = ("subscribePattern", ".*") if topics is None else ("subscribe", ",".join(topics))
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", source.bootstrap_servers)
              .option(*chosen)
              .option("startingOffsets", start))
    for key, value in source.kafka_options.items():
        reader = reader.option(key, value)
    return reader.load().select(*TOPIC_COLUMNS)


def read_topics(spark: SparkSession, source: TopicSource, topics: list[str]) -> DataFrame:
    """Batch read of every message of ``topics`` from the earliest offset."""
    if source.bootstrap_servers:
        return _kafka_reader(spark.read, source, topics, "earliest")
    df = spark.read.schema(TOPIC_ROW).parquet(source.path)
    return df.where(F.col("topic").isin(topics))


def _end_offsets(spark: SparkSession, source: TopicSource, topics: list[str],
                 marker: str) -> DataFrame:
    """Per-partition end offsets recorded at the first start under ``marker``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(marker)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(marker + "/_SUCCESS")):
        ends = (read_topics(spark, source, topics)
                .groupBy("topic", "partition").agg(F.max("offset").alias("_end")))
        ends.write.mode("overwrite").parquet(marker)
    return spark.read.parquet(marker)


def stream_topics(spark: SparkSession, source: TopicSource, topics: list[str] | None,
                  start: str = "earliest", marker: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of ``topics``, or of all topics for None.

    ``start`` is 'earliest' or 'latest'.  Offline, 'latest' records each
    partition's end offset under ``marker`` (keep it beside the checkpoint)
    on the first start and passes only messages past it, also after
    restarts.  The recorded table has one row per topic partition.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    if source.bootstrap_servers:
        return _kafka_reader(spark.readStream, source, topics, start)
    stream = stream_parquet(spark, source.path, TOPIC_ROW, max_files_per_trigger)
    if topics is not None:
        stream = stream.where(F.col("topic").isin(topics))
    if start == "latest":
        if marker is None:
            raise ValueError("an offline 'latest' start needs a marker folder")
        ends = _end_offsets(spark, source, topics, marker)
        stream = (stream.join(ends, ["topic", "partition"], "left")
                        .where(F.col("_end").isNull() | (F.col("offset") > F.col("_end")))
                        .select(*TOPIC_COLUMNS))
    return stream


def decode(messages: DataFrame, fields, strict: bool = True, repair: bool = True) -> DataFrame:
    """Typed record columns plus ``corrupt`` for each message.

    The value is read as UTF-8 and must be exactly one strict JSON object.  Invalid
    bytes become U+FFFD or, without ``repair``, make the message corrupt; fields match by exact name and convert
    by ``typed_field`` rules.  Corrupt messages keep all fields null.  The
    message columns topic, partition, offset, timestamp and value stay.
    """
    value = F.col("value")
    text = utf8_text(value) if repair else F.try_validate_utf8(value.cast("string"))
    staged = messages.select("topic", "partition", "offset", "timestamp", "value",
                             json_object(strict_json(text)).alias("_obj"))
    keep = ["topic", "partition", "offset", "timestamp", "value"]
    out = decode_object(staged, "_obj", fields, keep, strict=strict)
    return out.withColumn("corrupt", ~F.col("valid")).drop("valid")


def decode_profiles(messages: DataFrame) -> DataFrame:
    return decode(messages.where(F.col("topic") == PROFILE_TOPIC), PROFILE_WIRE_FIELDS)


def decode_posts(messages: DataFrame) -> DataFrame:
    return decode(messages.where(F.col("topic") == POST_TOPIC), POST_WIRE_FIELDS)


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """The corrupt messages with topic, position and raw value."""
    return decoded.where("corrupt").select("topic", "partition", "offset", "value")
