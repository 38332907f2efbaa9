"""Jobs over landed API responses: repository listings and profile lookups.

The feed that once called the API once per repository is a join here:
listing items are joined to the chosen lookup of their owner's key, one
lookup row per key, so the join is many-to-one and a hot owner is split by
adaptive skew handling instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.json import json_object, path_value, strict_json
from feedyard.operators.keyed import latest_by_key
from feedyard.operators.ordering import chunked_scan, time_bucket, top_k
from feedyard.schemas import PROFILE_API_NAMES, PROFILE_WIRE_FIELDS
from feedyard.tables import read_table


HOUR_MICROS = 3_600_000_000


def repo_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_listings")


def profile_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_responses")


def owner_key(url) -> "F.Column":
    """Text after the last '/' of an owner URL ('' after a trailing slash)."""
    return F.substring_index(url, "/", -1)


def listing_items(listings: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per object item of each successful listing response, with the
    columns ``keep`` of the response.

    Bodies must be exactly one JSON array; failed statuses, null, empty,
    cut-off and non-array bodies give no rows.
    """
    ok = listings.where(F.col("status") == 200)
    arrays = ok.select(*keep, F.try_variant_get(strict_json(F.col("body")), "$",
                                                "array<variant>").alias("_items"))
    items = arrays.select(*keep, F.posexplode("_items").alias("pos", "_item")) \
                  .where(json_object(F.col("_item")).isNotNull())
    owner_url = path_value(F.col("_item"), "$.owner.url", "string")
    return items.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        path_value(F.col("_item"), "$.id", "bigint").alias("repo_id"),
        path_value(F.col("_item"), "$.name", "string").alias("name"),
        path_value(F.col("_item"), "$.full_name", "string").alias("full_name"),
        path_value(F.col("_item"), "$.owner.login", "string").alias("owner_login"),
        owner_url.alias("owner_url"),
        owner_key(owner_url).alias("owner_key"),
        path_value(F.col("_item"), "$.description", "string").alias("description"),
        path_value(F.col("_item"), "$.fork", "boolean").alias("fork"))


def chosen_lookups(responses: DataFrame) -> DataFrame:
    """Per requested login (exact): its latest lookup (fetched_at, then seq),
    with ``accepted`` = status 200 and a JSON object body with a field."""
    chosen = latest_by_key(responses.select("login", "fetched_at", "seq", "status", "body"),
                           ["login"], ["fetched_at", "seq"])
    parsed = chosen.withColumn("_body", strict_json(F.col("body")))
    return parsed.withColumn("accepted", (F.col("status") == 200) & F.coalesce(
        F.size(json_object(F.col("_body"))) >= 1, F.lit(False)))


def profile_fields(parsed_body) -> list:
    """The eight profile columns (wire names) from a lookup body."""
    return [path_value(parsed_body, f"$.{api}", kind).alias(wire)
            for api, (wire, kind) in zip(PROFILE_API_NAMES, PROFILE_WIRE_FIELDS)]


def accepted_lookups(responses: DataFrame) -> DataFrame:
    """Every accepted lookup: login, fetched_at, seq and ``profile``, its eight fields."""
    parsed = responses.where("status = 200").select("login", "fetched_at", "seq",
                                                    strict_json(F.col("body")).alias("_body"))
    return parsed.where(F.size(json_object(F.col("_body"))) >= 1).select(
        "login", "fetched_at", "seq", F.struct(*profile_fields(F.col("_body"))).alias("profile"))


def enriched_repositories(listings: DataFrame, responses: DataFrame,
                          items: DataFrame | None = None) -> DataFrame:
    """One owner-profile row per repository whose owner lookup is accepted.

    ``items`` may pass already parsed listing items.
    """
    items = (items if items is not None else listing_items(listings)) \
        .where(F.col("owner_key").isNotNull())
    repos = latest_by_key(items.select("repo_id", "seq", "pos", "owner_key"), ["repo_id"],
                          ["seq", "pos"])
    # The eight fields are read once per lookup; no response body is joined.
    accepted = chosen_lookups(responses).where("accepted").select(
        F.col("login").alias("_key"), *profile_fields(F.col("_body")))
    joined = repos.join(accepted, F.col("owner_key") == F.col("_key"))
    return joined.select("repo_id", *[name for name, _ in PROFILE_WIRE_FIELDS])


def lookup_rejects(listings: DataFrame, responses: DataFrame,
                   items: DataFrame | None = None) -> DataFrame:
    """Login, status and time of each owner key whose chosen lookup failed."""
    keys = (items if items is not None else listing_items(listings)) \
        .where(F.col("owner_key").isNotNull()) \
        .select(F.col("owner_key").alias("login")).distinct()
    failed = chosen_lookups(responses).where(F.col("status") != 200)
    return keys.join(failed, "login").select("login", "status", "fetched_at")


def owners_without_profile(spark: SparkSession, root: str) -> DataFrame:
    """Owner keys the feed cannot enrich, with the reason and repository count."""
    items = listing_items(repo_listings(spark, root)).where(F.col("owner_key").isNotNull())
    keys = items.groupBy(F.col("owner_key").alias("login")).agg(
        F.count_distinct("repo_id").alias("repos"))
    chosen = chosen_lookups(profile_responses(spark, root)).select("login", "status", "accepted")
    joined = keys.join(chosen, "login", "left")
    reason = (F.when(F.col("status").isNull(), "no_response")
              .when(F.col("status") != 200, "failed")
              .when(~F.col("accepted"), "empty"))
    return joined.select("login", reason.alias("reason"), "repos").where(
        F.col("reason").isNotNull())


def lookup_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long each owner key waited from its first listing to the first lookup
    that followed, whatever that lookup's status."""
    listings = repo_listings(spark, root)
    listed = listing_items(listings).where(F.col("owner_key").isNotNull()) \
        .select("seq", "owner_key").distinct().join(listings.select("seq", "fetched_at"), "seq") \
        .groupBy(F.col("owner_key").alias("login")).agg(F.min("fetched_at").alias("first_listed_at"))
    lookups = profile_responses(spark, root).select("login", "fetched_at")
    following = F.when(F.col("fetched_at") >= F.col("first_listed_at"), F.col("fetched_at"))
    met = listed.join(lookups, "login", "left").groupBy("login", "first_listed_at").agg(
        F.min(following).alias("first_lookup_at"))
    wait = (F.unix_micros("first_lookup_at") - F.unix_micros("first_listed_at")) / 1_000_000
    return met.withColumn("wait_seconds", F.floor(wait).cast("bigint"))


def repos_per_owner(spark: SparkSession, root: str) -> DataFrame:
    """Distinct repositories, forks and listing pages per owner login."""
    items = listing_items(repo_listings(spark, root)).where(F.col("owner_login").isNotNull())
    return items.groupBy("owner_login").agg(
        F.count_distinct("repo_id").alias("repos"),
        F.count_distinct(F.when(F.col("fork"), F.col("repo_id"))).alias("forks"),
        F.count_distinct("seq").alias("pages"))


def top_owners(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` owners with the most distinct repositories."""
    ranked = top_k(repos_per_owner(spark, root), k, [F.desc("repos"), F.asc("owner_login")])
    return ranked.select("rank", "owner_login", "repos")


def refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Successful lookups whose follower count differs from the previous
    successful lookup of the same login."""
    responses = profile_responses(spark, root).where(F.col("status") == 200)
    parsed = responses.select("login", "seq", "fetched_at",
                              strict_json(F.col("body")).alias("_body"))
    with_followers = parsed.where(json_object(F.col("_body")).isNotNull()).select(
        "login", "seq", "fetched_at",
        path_value(F.col("_body"), "$.followers", "bigint").alias("followers")
    ).where(F.col("followers").isNotNull())
    # The previous lookup is the largest (fetched_at, seq, followers) before
    # this one: a chunked scan over hourly buckets, so a login looked up very
    # often is spread over many tasks.
    with_prev = chunked_scan(with_followers, ["login"], [F.col("fetched_at"), F.col("seq")],
                             time_bucket(F.col("fetched_at"), HOUR_MICROS),
                             F.struct("fetched_at", "seq", "followers"), "max", "_prev")
    with_prev = with_prev.withColumn("previous_followers", F.col("_prev.followers"))
    changed = with_prev.where(F.col("previous_followers").isNotNull()
                              & (F.col("followers") != F.col("previous_followers")))
    return changed.select("login", "seq", "fetched_at", "previous_followers", "followers",
                          (F.col("followers") - F.col("previous_followers")).alias("change"))


def response_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses per endpoint and HTTP status, with null and empty bodies."""
    def tagged(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "status", "body", "fetched_at")
    both = tagged(repo_listings(spark, root), "repo_listings").unionByName(
        tagged(profile_responses(spark, root), "profile_responses"))
    return both.groupBy("source", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("body").isNull(), 1)).alias("null_bodies"),
        F.count(F.when(F.col("body").isin("", "[]", "{}"), 1)).alias("empty_bodies"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))



def listing_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Repository items of the landed listing responses."""
    return listing_items(repo_listings(spark, root))


# -- reference SQL (DuckDB) over the landed tables, used as test oracles ---------------------

RESPONSE_STATUS_SUMMARY_SQL = """
WITH r AS (
  SELECT 'repo_listings' AS source, status, body, fetched_at FROM repo_listings
  UNION ALL
  SELECT 'profile_responses' AS source, status, body, fetched_at FROM profile_responses)
SELECT source, status, count(*) AS responses, count(*) FILTER (WHERE body IS NULL) AS null_bodies,
       count(*) FILTER (WHERE body IN ('', '[]', '{}')) AS empty_bodies,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM r GROUP BY source, status
"""
