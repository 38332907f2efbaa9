"""Streaming jobs over topics and landed posts.

Every job takes a folder that holds its checkpoints and output; calling a
job again with the same folder continues from where it stopped, and the
readers return what the sinks hold.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.json import utf8_text
from feedyard.functions.text import clean_text, words
from feedyard.operators.keyed import first_by_key, latest_by_key
from feedyard.operators.stopwords import explode_kept_words
from feedyard.session import keyed_state
from feedyard.sinks.index import current_documents, index_documents, write_batch
from feedyard.sinks.merge import MergeTable
from feedyard.sources.topics import TopicSource, decode, stream_topics
from feedyard.streaming.runner import run_available
from feedyard.streaming.state import first_landings
from feedyard.tables import stream_parquet


def run_index_stream(spark: SparkSession, source: TopicSource, topic: str, fields,
                     index: str, folder: str) -> None:
    """Copy each decodable message of ``topic`` into ``index`` as its own
    document, id = topic/partition/offset; corrupt messages go to rejects.

    Document ids come from the message position, so a replayed batch
    rewrites the same documents and repeated contents stay separate.
    """
    decoded = decode(stream_topics(spark, source, [topic]), fields)
    names = [name for name, _ in fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        doc_id = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"),
                             F.col("offset").cast("string"))
        write_batch(index_documents(batch.where(~F.col("corrupt")), index, doc_id, names),
                    f"{folder}/index", batch_id)
        batch.where("corrupt").select("topic", "partition", "offset", "value") \
             .write.mode("overwrite").parquet(f"{folder}/rejects/batch={batch_id}")

    run_available(decoded.writeStream.foreachBatch(write), f"{folder}/checkpoints/index")


def read_index(spark: SparkSession, folder: str, fields) -> DataFrame:
    from feedyard.schemas import struct_of
    docs = current_documents(spark, f"{folder}/index", struct_of(fields))
    return docs.withColumnRenamed("_id", "doc_id")


def run_topic_archive(spark: SparkSession, source: TopicSource, topic: str,
                      folder: str) -> None:
    """Append every message of ``topic`` to an archive of JSON lines
    (partition, offset, line = the value as UTF-8 text, '' for null).

    The file sink commits each batch's files in its own log together with
    the checkpoint, so a restart neither skips nor repeats a message.
    """
    msgs = stream_topics(spark, source, [topic])
    lines = msgs.select("partition", "offset",
                        F.coalesce(utf8_text(F.col("value")), F.lit("")).alias("line"))
    run_available(lines.writeStream.format("json").option("path", f"{folder}/archive"),
                  f"{folder}/checkpoints/archive")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("partition int, offset bigint, line string") \
                .json(f"{folder}/archive")


def run_append_stream(stream: DataFrame, folder: str,
                      starting: AbstractContextManager = nullcontext()) -> None:
    """Write an append-only stream to a Parquet folder (exactly once)."""
    run_available(stream.writeStream.format("parquet").option("path", f"{folder}/rows"),
                  f"{folder}/checkpoints/rows", starting)


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/rows")


def run_merge_stream(stream: DataFrame, table: MergeTable) -> None:
    """Merge each micro-batch of ``stream`` into ``table``."""
    run_available(stream.writeStream.foreachBatch(table.absorb), f"{table.folder}/checkpoints")


def run_first_landing_stream(spark: SparkSession, path: str, schema, key: str, order: str,
                             folder: str, max_files_per_trigger: int | None = None) -> None:
    """Pass on the first landing (smallest ``order``) of each ``key``; see ``first_landings``."""
    passed = first_landings(stream_parquet(spark, path, schema, max_files_per_trigger), key, [order])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/out/batch={batch_id}")

    run_available(passed.writeStream.outputMode("update").foreachBatch(write), f"{folder}/checkpoints/first",
                  keyed_state(spark))


def read_first_landings(spark: SparkSession, folder: str, key: str, order: str) -> DataFrame:
    """The landings passed on, corrections in place of what they correct."""
    return first_by_key(spark.read.parquet(f"{folder}/out").drop("batch"), [key], [order])


def run_windowed_words(spark: SparkSession, path: str, schema, stop_words: DataFrame,
                       folder: str, window: str = "1 hour", lateness: str = "2 hours",
                       max_files_per_trigger: int | None = None) -> None:
    """Event-time word counts of landed posts as a stream.

    The watermark trails the newest posting time by ``lateness``; a post that
    arrives behind it is dropped, and so is a later landing of a post that
    counted.  Each batch writes the new counts of the windows it touched, so the
    newest windows show while they are still open.
    """
    posts = (stream_parquet(spark, path, schema, max_files_per_trigger)
             .select("id_str", "created_at", "full_text").withWatermark("created_at", lateness)
             .dropDuplicates(["id_str", "created_at"]))
    kept = explode_kept_words(posts, words(clean_text(F.col("full_text"))), stop_words,
                              ["created_at"])
    counts = kept.groupBy(F.window("created_at", window).alias("w"), "word").agg(
        F.count("*").alias("number"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "word", "number")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/counts/batch={batch_id}")

    run_available(out.writeStream.outputMode("update").foreachBatch(write),
                  f"{folder}/checkpoints/counts")


def read_windowed_words(spark: SparkSession, folder: str) -> DataFrame:
    """The latest count of each window and word."""
    keys = ["window_start", "window_end", "word"]
    return latest_by_key(spark.read.parquet(f"{folder}/counts"), keys, ["batch"]).drop("batch")
