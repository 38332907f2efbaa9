"""Streaming jobs with their results read back from the sinks.

Each job function runs its stream over everything the topic (or landed
table) holds, in as many micro-batches as the source gives, and returns
what the sink then holds.  ``folder`` names the job's checkpoints and
output; the default is a new folder below the shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.plans.common import stop_words, topic_source
from feedyard.plans.topics import profile_summary_by_repos as summarize_profiles
from feedyard.plans.topics import repo_owner_enrichment as enrich_repos
from feedyard.schemas import (POST_TOPIC, POST_WIRE_FIELDS, PROFILE_TOPIC, PROFILE_WIRE_FIELDS,
                              PROFILE_WIRE_NAMES, REPO_TOPIC, REPO_WIRE_FIELDS)
from feedyard.session import job_folder
from feedyard.sinks.merge import MergeTable
from feedyard.sources.topics import TopicSource, decode, stream_topics
from feedyard.streaming.jobs import (read_appended, read_archive, read_first_landings,
                                     read_index, read_windowed_words, run_append_stream,
                                     run_first_landing_stream, run_index_stream,
                                     run_merge_stream, run_topic_archive, run_windowed_words)
from feedyard.tables import stream_table, table_path

POST_ORDER = ["fetched_at", "retweet_count", "favorite_count"]


def topic_archive(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive every profile-topic message as one text line; returns the archive."""
    folder = folder or job_folder(spark, "topic_archive")
    run_topic_archive(spark, topic_source(root), PROFILE_TOPIC, folder)
    return read_archive(spark, folder)


def profile_index_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Index each decodable profile message as its own document in 'profiles'."""
    folder = folder or job_folder(spark, "profile_index_stream")
    run_index_stream(spark, topic_source(root), PROFILE_TOPIC, PROFILE_WIRE_FIELDS, "profiles",
                     folder)
    return read_index(spark, folder, PROFILE_WIRE_FIELDS)


def post_index_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Index each decodable post message as its own document in 'posts'."""
    folder = folder or job_folder(spark, "post_index_stream")
    run_index_stream(spark, topic_source(root), POST_TOPIC, POST_WIRE_FIELDS, "posts", folder)
    return read_index(spark, folder, POST_WIRE_FIELDS)


def repo_stream_rows(stream: DataFrame) -> DataFrame:
    """Valid repository messages as inserts of a typed append-only table."""
    decoded = decode(stream, REPO_WIRE_FIELDS, repair=False)
    return decoded.where(~F.col("corrupt")).select(
        F.lit("+I").alias("op"), "partition", "offset", "id", "name", "owner", "url",
        "description")


def repo_topic_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The repository topic as a typed append-only table, every row an insert."""
    folder = folder or job_folder(spark, "repo_topic_stream")
    run_append_stream(repo_stream_rows(stream_topics(spark, topic_source(root), [REPO_TOPIC])),
                      folder)
    return read_appended(spark, folder)


def merge_profiles(spark: SparkSession, source: TopicSource, folder: str) -> DataFrame:
    """Merge a profile topic into the profile table in ``folder``: the latest
    message of an ID wins."""
    stream = decode(stream_topics(spark, source, [PROFILE_TOPIC]), PROFILE_WIRE_FIELDS)
    valid = stream.where(~F.col("corrupt") & F.col("ID").isNotNull()).select(
        *PROFILE_WIRE_NAMES, F.col("timestamp").alias("updated_at"), "partition", "offset")
    table = MergeTable(folder, "ID", ["updated_at", "partition", "offset"])
    run_merge_stream(valid, table)
    return table.read(spark, "messages").drop("partition", "offset")


def profile_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge the profile topic into a profile table keyed by ID."""
    return merge_profiles(spark, topic_source(root), folder or job_folder(spark, "profile_upsert"))


def repo_owner_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Repository-topic rows enriched with their owner's latest profile."""
    return enrich_repos(repo_topic_stream(spark, root), profile_upsert(spark, root))


def profile_summary_by_repos(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard figures of the merged profile table by repository-count band."""
    return summarize_profiles(profile_upsert(spark, root))


def merge_posts(landings: DataFrame, folder: str) -> DataFrame:
    """Merge a file stream of landings into the post table in ``folder``: the
    latest landing of a post wins."""
    landed = landings.select(
        "id_str", "created_at", "full_text", "lang", "retweet_count", "favorite_count",
        F.col("user.id").alias("user_id"), "fetched_at")
    table = MergeTable(folder, "id_str", POST_ORDER)
    run_merge_stream(landed, table)
    return table.read(landings.sparkSession, "landings")


def post_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge post landings into a table of current posts keyed by id_str."""
    return merge_posts(stream_table(spark, root, "raw_posts"),
                       folder or job_folder(spark, "post_upsert"))


def post_stream_dedup(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Post landings as a stream, passing on only each post's first landing."""
    folder = folder or job_folder(spark, "post_stream_dedup")
    path = table_path(root, "raw_posts")
    schema = spark.read.parquet(path).schema
    run_first_landing_stream(spark, path, schema, "id_str", "fetched_at", folder)
    return read_first_landings(spark, folder, "id_str", "fetched_at").select(*schema.names)


def trending_words_windowed(spark: SparkSession, root: str,
                            folder: str | None = None) -> DataFrame:
    """Hourly event-time word counts of landed posts, late posts dropped and
    repeated landings counted once."""
    folder = folder or job_folder(spark, "trending_words_windowed")
    path = table_path(root, "raw_posts")
    run_windowed_words(spark, path, spark.read.parquet(path).schema, stop_words(spark, root),
                       folder)
    return read_windowed_words(spark, folder)
