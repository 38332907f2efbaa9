"""Jobs over topic messages: replay, decoding, health reports and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.json import strict_json, utf8_text
from feedyard.operators.keyed import first_by_key, latest_by_key
from feedyard.operators.ordering import chunked_scan, prior_max, time_bucket
from feedyard.plans.common import topic_batch
from feedyard.schemas import (POST_TOPIC, POST_WIRE_FIELDS, POST_WIRE_NAMES, PROFILE_TOPIC,
                              PROFILE_WIRE_FIELDS, PROFILE_WIRE_NAMES, REPO_TOPIC, REPO_WIRE_FIELDS)
from feedyard.session import job_folder
from feedyard.sources.topics import decode, decode_posts, decode_profiles, quarantine_rows
from feedyard.tables import read_table
from feedyard.operators.lineage import checkpointed

ALL_TOPICS = [PROFILE_TOPIC, POST_TOPIC, REPO_TOPIC]
HOUR_MICROS = 3_600_000_000
PROFILE_FIELDS_AFTER_ID = PROFILE_WIRE_NAMES[1:]


def all_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message of every topic in the landed topic table."""
    return read_table(spark, root, "topic_messages")


def topic_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every message from the earliest offset with its text and schemaless
    JSON value (null unless the whole text is one strict JSON value)."""
    msgs = all_messages(spark, root)
    text = utf8_text(F.col("value"))
    staged = msgs.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                         text.alias("text"))
    return staged.withColumn("parsed", strict_json(F.col("text")))


def _quarantined(decoded: DataFrame, folder: str) -> DataFrame:
    quarantine_rows(decoded).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return decoded


def decode_profile_messages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Profile-topic messages as typed profile columns with a corrupt flag; the
    corrupt ones are also written, as received, to a quarantine table."""
    decoded = _quarantined(decode_profiles(topic_batch(spark, root, [PROFILE_TOPIC])),
                           folder or job_folder(spark, "decode_profile_messages"))
    return decoded.select("partition", "offset", *PROFILE_WIRE_NAMES, "corrupt")


def decode_post_messages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Post-topic messages as the seven declared post columns with a corrupt
    flag; the corrupt ones are also written, as received, to a quarantine table."""
    decoded = _quarantined(decode_posts(topic_batch(spark, root, [POST_TOPIC])),
                           folder or job_folder(spark, "decode_post_messages"))
    return decoded.select("partition", "offset", *POST_WIRE_NAMES, "corrupt")


def corrupt_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: messages, corrupt ones by the topic's rule, empty and
    non-UTF-8 values.  A topic without declared fields only needs a JSON object."""
    msgs = all_messages(spark, root)
    declared = {PROFILE_TOPIC: PROFILE_WIRE_FIELDS, POST_TOPIC: POST_WIRE_FIELDS,
                REPO_TOPIC: REPO_WIRE_FIELDS}
    parts = [decode(msgs.where(F.col("topic") == t), fields, repair=t != REPO_TOPIC)
             for t, fields in declared.items()]
    parts.append(decode(msgs.where(~F.col("topic").isin(ALL_TOPICS)), []))
    flags = [part.select("topic", "value", "corrupt") for part in parts]
    empty = F.col("value").isNull() | (F.length("value") == 0)
    valid = F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(True))
    return reduce(DataFrame.unionByName, flags).groupBy("topic").agg(
        F.count("*").alias("messages"), F.count_if("corrupt").alias("corrupt"),
        F.count_if(empty).alias("empty"), F.count_if(~empty & ~valid).alias("invalid_utf8"))


def topic_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Offsets, gaps and times per topic partition."""
    msgs = all_messages(spark, root)
    out = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"))
    return out.select("topic", "partition", "messages", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
                      .alias("missing"), "first_ts", "last_ts", "null_keys")


def out_of_order_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages older than some message at a smaller offset of their partition."""
    msgs = all_messages(spark, root).select("topic", "partition", "offset", "timestamp")
    scanned = prior_max(msgs, ["topic", "partition"], "offset", "timestamp", "prior_max")
    late = scanned.where(F.col("timestamp") < F.col("prior_max"))
    behind = (F.unix_micros("prior_max") - F.unix_micros("timestamp")).cast("double") / 1e6
    return late.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                       behind.alias("behind_seconds"))


def repeated_messages(spark: SparkSession, root: str) -> DataFrame:
    """Producer re-sends: runs of consecutive offsets with byte-identical values.

    A message continues a run when the message at the previous offset of its
    partition has the same value (an equi-join on the position); each
    message then finds its run's first offset by a chunked prior-maximum
    scan, so no task holds a whole partition.
    """
    # A digest and the length stand for the value, so no message body is shuffled.
    value = F.struct(F.sha2("value", 256), F.length("value").alias("bytes"))
    msgs = all_messages(spark, root).select("topic", "partition", "offset",
                                            F.when(F.col("value").isNotNull(), value).alias("value"))
    prev = msgs.select("topic", "partition", (F.col("offset") + 1).alias("offset"),
                       F.col("value").alias("_prev"), F.lit(True).alias("_has_prev"))
    linked = msgs.join(prev, ["topic", "partition", "offset"], "left")
    continues = F.coalesce(F.col("_has_prev") & F.col("value").eqNullSafe(F.col("_prev")),
                           F.lit(False))
    starts = linked.withColumn("_start", F.when(~continues, F.col("offset")))
    runs = prior_max(starts, ["topic", "partition"], "offset", "_start", "first_offset",
                     inclusive=True)
    grouped = runs.groupBy("topic", "partition", "first_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("value.bytes").alias("bytes"))
    return grouped.where(F.col("copies") >= 2).select(
        "topic", "partition", "first_offset", "copies", F.col("bytes").cast("int"))


def valid_profiles(spark: SparkSession, root: str) -> DataFrame:
    decoded = decode_profiles(topic_batch(spark, root, [PROFILE_TOPIC]))
    return decoded.where(~F.col("corrupt")).select(
        "partition", "offset", F.col("timestamp").alias("ts"), *PROFILE_WIRE_NAMES)


def dedup_profile_messages(spark: SparkSession, root: str) -> DataFrame:
    """First-arriving message of each distinct profile record (nulls equal)."""
    first = first_by_key(valid_profiles(spark, root), PROFILE_WIRE_NAMES,
                         ["ts", "partition", "offset"])
    return first.select("partition", "offset", "ts", *PROFILE_WIRE_NAMES)


def profile_upsert_batch(profiles: DataFrame) -> DataFrame:
    """Latest message per ID (by timestamp, partition, offset) and message counts."""
    keyed = profiles.where(F.col("ID").isNotNull())
    latest = latest_by_key(keyed, ["ID"], ["ts", "partition", "offset"], "messages")
    return latest.select(*PROFILE_WIRE_NAMES, F.col("ts").alias("updated_at"), "messages")


def profile_history(spark: SparkSession, root: str, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Versions of each profile: periods in which its seven other fields held.

    Consecutive messages of an ID with equal fields (nulls equal) form one
    version; a value that returns later starts a new one.  The previous
    message and the version number are chunked scans over hourly buckets,
    so a profile with a huge share of the messages is spread over many
    tasks; a version ends where the next one (an equi-join on the number)
    starts.
    """
    # The decoded messages feed three scans; a checkpoint decodes them once
    # and keeps the plans above it small.
    profiles = checkpointed(valid_profiles(spark, root).where(F.col("ID").isNotNull()))
    fields = F.struct(*[F.col(c) for c in PROFILE_FIELDS_AFTER_ID])
    order = [F.col("ts"), F.col("partition"), F.col("offset")]
    bucket = time_bucket(F.col("ts"), bucket_micros)
    staged = profiles.withColumn("_fields", fields)
    with_prev = chunked_scan(staged, ["ID"], order, bucket,
                             F.struct("ts", "partition", "offset", "_fields"), "max", "_prev")
    flagged = with_prev.withColumn("_new", F.when(
        F.col("_prev").isNull() | ~F.col("_prev._fields").eqNullSafe(F.col("_fields")), 1)
        .otherwise(0))
    versioned = chunked_scan(flagged, ["ID"], order, bucket, F.col("_new"), "sum", "version",
                             inclusive=True)
    grouped = versioned.groupBy("ID", "version").agg(
        F.min_by(F.col("_fields"), F.struct("ts", "partition", "offset")).alias("_fields"),
        F.min("ts").alias("valid_from"), F.count(F.lit(1)).alias("messages"))
    nexts = grouped.select("ID", (F.col("version") - 1).alias("version"),
                           F.col("valid_from").alias("valid_to"))
    joined = grouped.join(nexts, ["ID", "version"], "left")
    return joined.select("ID", F.col("version").cast("int").alias("version"),
                         *[F.col(f"_fields.{c}").alias(c) for c in PROFILE_FIELDS_AFTER_ID],
                         "valid_from", "valid_to", "messages")


def profile_summary_by_repos(profiles: DataFrame) -> DataFrame:
    """Profiles and followers by size band of Public_Repos."""
    repos = F.col("Public_Repos")
    bucket = (F.when(repos.isNull(), "unknown").when(repos == 0, "0")
              .when(repos < 10, "1-9").when(repos < 100, "10-99").otherwise("100+"))
    return profiles.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("profiles"),
        F.coalesce(F.sum("Followers"), F.lit(0)).cast("bigint").alias("followers_sum"),
        F.avg(F.col("Followers").cast("double")).alias("followers_avg"),
        F.max("Followers").alias("followers_max"))


def repo_owner_enrichment(repos: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each repository row with its owner's latest profile (left join on login).

    The profile side is first reduced to one row per Login, so the join is
    many-to-one; a hot owner is split by adaptive skew handling.
    """
    owners = profiles.where(F.col("Login").isNotNull()).select(
        F.col("Login").alias("_login"), "updated_at", F.col("ID").alias("owner_id"),
        F.col("Name").alias("owner_name"), F.col("Followers").alias("owner_followers"))
    by_login = latest_by_key(owners, ["_login"], ["updated_at", "owner_id"])
    joined = repos.join(by_login, repos["owner"] == by_login["_login"], "left")
    return joined.select("partition", "offset", "id", "name", "owner", "owner_id",
                         "owner_name", "owner_followers")


# -- reference SQL (DuckDB) over the landed tables, used as test oracles ---------------------

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys
FROM topic_messages GROUP BY topic, "partition"
"""

OUT_OF_ORDER_MESSAGES_SQL = """
WITH s AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM topic_messages)
SELECT topic, "partition", "offset", "timestamp" AS ts,
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS behind_seconds
FROM s WHERE "timestamp" < prior_max
"""

REPEATED_MESSAGES_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", "value",
         lag("offset") OVER w AS prev_offset, lag("value") OVER w AS prev_value
  FROM topic_messages WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")),
f AS (
  SELECT *, CASE WHEN prev_offset = "offset" - 1 AND prev_value IS NOT DISTINCT FROM "value"
                 THEN 0 ELSE 1 END AS starts
  FROM m),
g AS (
  SELECT *, sum(starts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM f)
SELECT topic, "partition", min("offset") AS first_offset, count(*) AS copies,
       CAST(octet_length(any_value("value")) AS INTEGER) AS bytes
FROM g GROUP BY topic, "partition", run HAVING count(*) >= 2
"""
