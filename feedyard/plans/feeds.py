"""Feeds that publish flat JSON records to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.lineage import checkpointed
from feedyard.plans.landing import (accepted_lookups, enriched_repositories, listing_items,
                                    lookup_rejects, profile_responses, repo_listings)
from feedyard.plans.posts import FEED_COLUMNS, music_posts, raw_posts
from feedyard.schemas import POST_TOPIC, PROFILE_TOPIC, PROFILE_WIRE_NAMES
from feedyard.session import job_folder, keyed_state
from feedyard.sinks.topic import publish, publish_stream
from feedyard.sources.topics import TopicSource
from feedyard.streaming.jobs import read_appended, run_append_stream
from feedyard.streaming.state import first_landings, met_owners
from feedyard.tables import stream_parquet, stream_table


def profile_feed(spark: SparkSession, root: str, folder: str | None = None,
                 target: TopicSource | None = None) -> DataFrame:
    """Owner profiles of landed repositories, published to the profile topic.

    Each repository whose owner's chosen lookup is accepted gives one row;
    the rows (without repo_id) are published as keyless JSON messages and
    the keys whose chosen lookup failed are written to a rejects table.
    """
    folder = folder or job_folder(spark, "profile_feed")
    listings, responses = repo_listings(spark, root), profile_responses(spark, root)
    # The listing bodies feed the rows, the rejects and the publishing; a
    # checkpoint parses them once.
    items = checkpointed(listing_items(listings))
    rows = enriched_repositories(listings, responses, items)
    publish(rows, PROFILE_WIRE_NAMES, target or TopicSource(path=f"{folder}/topic"), PROFILE_TOPIC)
    lookup_rejects(listings, responses, items).write.mode("overwrite").parquet(f"{folder}/rejects")
    return rows


def failed_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Owner keys whose latest profile lookup failed, with status and time."""
    return lookup_rejects(repo_listings(spark, root), profile_responses(spark, root))


def post_feed(spark: SparkSession, root: str, folder: str | None = None,
              target: TopicSource | None = None) -> DataFrame:
    """English posts about music, flattened and published to the post topic."""
    folder = folder or job_folder(spark, "post_feed")
    rows = music_posts(raw_posts(spark, root))
    publish(rows, FEED_COLUMNS, target or TopicSource(path=f"{folder}/topic"), POST_TOPIC)
    return rows


def live_profile_feed(spark: SparkSession, root: str, folder: str | None = None,
                      target: TopicSource | None = None, listings: DataFrame | None = None,
                      responses: DataFrame | None = None) -> DataFrame:
    """Publish each repository's owner profile once, as soon as both have landed.

    ``listings`` and ``responses`` are streams of the landed tables (by default those below
    ``root``).  Listed repositories whose owner is still unknown wait across restarts.
    """
    folder = folder or job_folder(spark, "live_profile_feed")
    listings = listings if listings is not None else stream_table(spark, root, "repo_listings")
    responses = responses if responses is not None else stream_table(spark, root, "profile_responses")
    items = listing_items(listings, ["seq", "fetched_at"]).where("repo_id IS NOT NULL AND owner_key IS NOT NULL")
    repositories = first_landings(items.select("repo_id", "owner_key", "fetched_at", "seq", "pos"),
                                  "repo_id", ["fetched_at", "seq", "pos"], "Append")
    profiles = accepted_lookups(responses).select(
        "login", F.unix_micros("fetched_at").alias("at"), "seq", "profile")
    met = met_owners(repositories.withColumn("at", F.unix_micros("fetched_at")), profiles)
    run_append_stream(met.select("repo_id", F.timestamp_micros("listed").alias("listed_at"),
                                 F.timestamp_micros("published").alias("published_at"),
                                 *PROFILE_WIRE_NAMES), folder, keyed_state(spark))
    rows = read_appended(spark, folder)
    publish_stream(stream_parquet(spark, f"{folder}/rows", rows.schema), PROFILE_WIRE_NAMES,
                   target or TopicSource(path=f"{folder}/topic"), PROFILE_TOPIC, f"{folder}/checkpoints/topic")
    return rows
