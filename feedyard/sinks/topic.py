"""Publishing rows to a topic as keyless JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.sources.topics import TopicSource
from feedyard.streaming.runner import run_available


def json_messages(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One JSON object per row with ``fields`` in order, nulls written as null."""
    record = F.struct(*[F.col(f) for f in fields])
    return df.select(F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))


def topic_messages(df: DataFrame, fields: Sequence[str], topic: str) -> DataFrame:
    """The rows of ``df`` as keyless messages of ``topic``, sent now."""
    return json_messages(df, fields).select(F.col("value").cast("binary").alias("value"),
                                            F.lit(topic).alias("topic"), F.current_timestamp().alias("timestamp"))


def publish_stream(df: DataFrame, fields: Sequence[str], source: TopicSource, topic: str,
                   checkpoint: str) -> None:
    """Publish what is new in a stream; a topic folder gets each message exactly once."""
    writer = topic_messages(df, fields, topic).writeStream
    if source.bootstrap_servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", source.bootstrap_servers) \
                       .options(**source.kafka_options)
    else:
        writer = writer.format("parquet").option("path", source.path)
    run_available(writer, checkpoint)


def publish(df: DataFrame, fields: Sequence[str], source: TopicSource, topic: str) -> None:
    """Publish each row of ``df`` as one keyless JSON message.

    Kafka gives the messages their partitions and offsets.  A topic folder has none: the
    messages are appended to it as Parquet files, which file streams pick up.
    """
    messages = topic_messages(df, fields, topic)
    if source.bootstrap_servers:
        writer = messages.write.format("kafka").option("kafka.bootstrap.servers", source.bootstrap_servers)
        writer.options(**source.kafka_options).save()
    else:
        messages.write.mode("append").parquet(source.path)
