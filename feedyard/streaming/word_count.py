"""Running word counts of a topic's text, upserted into a search index.

The count is an unwindowed streaming aggregation in update mode: keyed state
holds each word's total, every micro-batch emits the words it changed, and
the sink writes them as documents whose id is the word, so the index always
holds the latest total.  Corrupt messages go to a quarantine folder by a
second query over the same topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from feedyard.schemas import struct_of

from feedyard.functions.text import words
from feedyard.operators.stopwords import explode_kept_words
from feedyard.session import keyed_state
from feedyard.sinks.index import current_documents, index_documents, write_batch
from feedyard.sources.topics import TopicSource, decode, quarantine_rows, stream_topics
from feedyard.streaming.runner import run_all_available, run_available
from feedyard.streaming.state import count_changes

COUNT_DOC = struct_of([("word", "string"), ("number", "bigint")])


def counted_words(decoded: DataFrame, text_col: str, clean: Callable[[Column], Column],
                  stop_words: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One row per kept word of the valid messages' text."""
    text = F.when(~F.col("corrupt"), F.col(text_col))
    return explode_kept_words(decoded, words(clean(text)), stop_words, list(extra))


def run_word_count(spark: SparkSession, source: TopicSource, topic: str, fields,
                   text_col: str, clean: Callable[[Column], Column], stop_words: DataFrame,
                   folder: str, index: str, max_files_per_trigger: int | None = None) -> None:
    """Keep running counts of cleaned words that are no stop words; see ``run_counts``."""
    run_counts(spark, source, topic, fields,
               lambda decoded: counted_words(decoded, text_col, clean, stop_words),
               folder, index, max_files_per_trigger)


def run_counts(spark: SparkSession, source: TopicSource, topic: str, fields,
               kept: Callable[[DataFrame], DataFrame], folder: str, index: str,
               max_files_per_trigger: int | None = None) -> None:
    """Count the column ``word`` of the rows that ``kept`` makes of messages.

    Consume ``topic`` and keep running counts in ``folder``/index.

    Layout under ``folder``: ``index`` (documents), ``quarantine`` (corrupt
    messages), ``checkpoints/counts`` and ``checkpoints/quarantine``.
    Calling again with the same folder continues from the checkpoints.
    """
    decoded = decode(stream_topics(spark, source, [topic],
                                   max_files_per_trigger=max_files_per_trigger), fields)
    counts = (kept(decoded).groupBy("word").agg(F.count(F.lit(1)).alias("number")))
    index_dir = f"{folder}/index"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(index_documents(batch, index, F.col("word"), ["word", "number"]),
                    index_dir, batch_id)

    run_all_available([
        (counts.writeStream.outputMode("update").foreachBatch(upsert),
         f"{folder}/checkpoints/counts"),
        (quarantine_rows(decoded).writeStream.format("parquet")
         .option("path", f"{folder}/quarantine"), f"{folder}/checkpoints/quarantine")])


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The index's current (word, number) documents."""
    return current_documents(spark, f"{folder}/index", COUNT_DOC).select("word", "number")


def run_changelog(spark: SparkSession, source: TopicSource, topic: str, fields, text_col: str,
                  clean: Callable[[Column], Column], stop_words: DataFrame, folder: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Write the changes of the running word counts, batch by batch, to ``folder``/changes.

    Calling again with the same folder continues the counts and repeats no change.
    """
    decoded = decode(stream_topics(spark, source, [topic],
                                   max_files_per_trigger=max_files_per_trigger), fields)
    changes = count_changes(counted_words(decoded, text_col, clean, stop_words))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")

    run_available(changes.writeStream.outputMode("update").foreachBatch(write),
                  f"{folder}/checkpoints/changes", keyed_state(spark))


def read_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """All changes: per batch and word '+I' with its first count, or '-U' with the old
    count (``seq`` 1) and '+U' with the new one (``seq`` 2)."""
    schema = "word string, seq int, op string, number bigint, batch bigint"
    return spark.read.schema(schema).parquet(f"{folder}/changes").select(
        "batch", "word", "seq", "op", "number")
