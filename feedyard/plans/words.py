"""Word counts of the post topic (and of profile URLs) for the search index.

The running counts are streaming jobs; reports derived from the counted
words (per language, top words, sketches) are batch plans over the same
decoded messages.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.hooks import filter_with_resource, flat_map_rows, map_column
from feedyard.functions.text import LINK_PATTERN, MENTION_PATTERN, clean_text, legacy_clean_text
from feedyard.operators.ordering import top_k
from feedyard.operators.sketches import heavy_hitters
from feedyard.plans.common import stop_words, topic_batch, topic_source
from feedyard.schemas import POST_TOPIC, POST_WIRE_FIELDS, PROFILE_TOPIC, PROFILE_WIRE_FIELDS
from feedyard.session import job_folder
from feedyard.sources.topics import TopicSource, decode
from feedyard.streaming.word_count import (counted_words, read_changelog, read_counts,
                                           run_changelog, run_counts, run_word_count)


def kept_post_words(spark: SparkSession, root: str, extra: list[str] = ()) -> DataFrame:
    """Batch: one row per kept word of every valid post message."""
    decoded = decode(topic_batch(spark, root, [POST_TOPIC]), POST_WIRE_FIELDS)
    return counted_words(decoded, "tweet", clean_text, stop_words(spark, root), list(extra))


def count_words(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("number"))


def word_count_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the running word count: (word, number)."""
    return count_words(kept_post_words(spark, root))


def word_count(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running counts of cleaned, non-stop words of the post topic.

    Streams the topic from its earliest offset into the 'word-count' index
    (document id = word) and returns the index's current documents.
    """
    folder = folder or job_folder(spark, "word_count")
    run_word_count(spark, topic_source(root), POST_TOPIC, POST_WIRE_FIELDS, "tweet",
                   clean_text, stop_words(spark, root), folder, "word-count")
    return read_counts(spark, folder)


def word_count_legacy(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running counts of profile URLs' words with the original cleaning
    (escapes decoded, two leading and one trailing character cut), kept in
    the 'word-cloud' index."""
    folder = folder or job_folder(spark, "word_count_legacy")
    run_word_count(spark, topic_source(root), PROFILE_TOPIC, PROFILE_WIRE_FIELDS, "HTML_URL",
                   legacy_clean_text, stop_words(spark, root), folder, "word-cloud")
    return read_counts(spark, folder)


def word_count_changelog(spark: SparkSession, root: str, folder: str | None = None,
                         source: TopicSource | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The running word count as a changelog: '+I' for a word's first count, then a '-U'
    (old) and '+U' (new) pair for each later change, per batch."""
    folder = folder or job_folder(spark, "word_count_changelog")
    run_changelog(spark, source or topic_source(root), POST_TOPIC, POST_WIRE_FIELDS, "tweet", clean_text,
                  stop_words(spark, root), folder, max_files_per_trigger)
    return read_changelog(spark, folder)


def plain_words(row: dict) -> list[tuple[str]]:
    """Words of a row's ``text`` in any script: a letter or number with the
    letters, marks and numbers behind it."""
    return [(w,) for w in regex.findall(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*", row["text"] or "")]


def unlinked_lower(text: str | None) -> str | None:
    """Lower case without links and mentions; letters of all scripts stay."""
    if text is None:
        return None
    return re.sub(MENTION_PATTERN, " ", re.sub(LINK_PATTERN, " ", text)).lower()


def custom_word_count(spark: SparkSession, root: str, folder: str | None = None,
                      clean: Callable = unlinked_lower, split: Callable = plain_words,
                      keep: Callable = lambda stop_words, word: word not in stop_words) -> DataFrame:
    """Running counts of the post topic's words with the user's own Python.

    ``clean`` maps each text (None for null), ``split`` gives the words of a row
    with the column ``text``, and ``keep`` decides with the English stop words,
    a list of fixed size, whether a word counts.  The defaults keep words of all
    languages.
    """
    folder = folder or job_folder(spark, "custom_word_count")
    listed = frozenset(r.word for r in stop_words(spark, root).where("lang = 'en'").collect())

    def kept(decoded: DataFrame) -> DataFrame:
        cleaned = decoded.where(~F.col("corrupt")).select(
            map_column(clean, nulls=True)("tweet").alias("text"))
        return flat_map_rows(cleaned, split, "word string").where(
            filter_with_resource(lambda: listed, keep)("word"))

    run_counts(spark, topic_source(root), POST_TOPIC, POST_WIRE_FIELDS, kept, folder, "word-count")
    return read_counts(spark, folder)


def word_count_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Kept words counted per language code as sent (null is a group)."""
    words = kept_post_words(spark, root, ["lang"])
    return words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("number"))


def top_words(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent counted words, ties by word, for a word cloud."""
    ranked = top_k(word_count_batch(spark, root), k, [F.desc("number"), F.asc("word")])
    return ranked.select("rank", "word", "number")


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of kept words and a HyperLogLog++ estimate (about 1%
    standard error) of the distinct ones."""
    words = kept_post_words(spark, root)
    return words.agg(F.count(F.lit(1)).alias("words"),
                     F.approx_count_distinct("word", 0.01).alias("distinct_words"))


def approx_heavy_words(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Words holding at least ``share`` of kept occurrences, with their counts."""
    return heavy_hitters(kept_post_words(spark, root), "word", share)
