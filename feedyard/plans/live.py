"""Keeping a live search index up to date from the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import clean_text
from feedyard.plans.common import stop_words, topic_source
from feedyard.schemas import POST_TOPIC, POST_WIRE_FIELDS, PROFILE_TOPIC, PROFILE_WIRE_FIELDS
from feedyard.session import job_folder, keyed_state
from feedyard.sinks.live_index import Transport, live_documents, live_writer
from feedyard.sources.topics import TopicSource, decode, stream_topics
from feedyard.streaming.runner import run_all_available
from feedyard.streaming.state import count_changes
from feedyard.streaming.word_count import counted_words


def message_documents(messages: DataFrame, fields, index: str) -> DataFrame:
    """Each decodable message as a document of its own, named by its position."""
    position = F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    return live_documents(decode(messages, fields).where("not corrupt"), index, position, F.lit(1),
                          [name for name, _ in fields])


def word_documents(messages: DataFrame, stops: DataFrame, index: str) -> DataFrame:
    """The running word counts, one document per word.  Counts only rise, so a count is
    its document's version too."""
    words = counted_words(decode(messages, POST_WIRE_FIELDS), "tweet", clean_text, stops)
    return live_documents(count_changes(words, "Append").where("op <> '-U'"), index, F.col("word"),
                          F.col("number"), ["word", "number"])


def live_index_delivery(spark: SparkSession, root: str, send: Transport, folder: str | None = None,
                        source: TopicSource | None = None, pause: float = 1.0) -> None:
    """Send the messages that have arrived to the indexes 'profiles' and 'posts', and the
    counts of the posts' words to 'word-count'.

    ``folder`` keeps the progress: a later call sends what is new.
    """
    folder, source = folder or job_folder(spark, "live_index_delivery"), source or topic_source(root)
    profiles, posts = (stream_topics(spark, source, [topic]) for topic in (PROFILE_TOPIC, POST_TOPIC))
    documents = {"profiles": message_documents(profiles, PROFILE_WIRE_FIELDS, "profiles"),
                 "posts": message_documents(posts, POST_WIRE_FIELDS, "posts"),
                 "words": word_documents(posts, stop_words(spark, root), "word-count")}
    run_all_available([(live_writer(stream, send, pause), f"{folder}/checkpoints/{name}")
                       for name, stream in documents.items()], keyed_state(spark))
