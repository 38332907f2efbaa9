"""Profiles over time and across stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.json import integer_text
from feedyard.plans.landing import accepted_lookups, profile_responses
from feedyard.plans.posts import utc_date
from feedyard.plans.streams import profile_upsert
from feedyard.plans.topics import valid_profiles
from feedyard.plans.warehouse import archive_to_warehouse, cells_to_profiles
from feedyard.schemas import PROFILE_API_NAMES, PROFILE_WIRE_FIELDS, PROFILE_WIRE_NAMES, WAREHOUSE_NAMES
from feedyard.tables import read_table

FIELDS = PROFILE_API_NAMES[1:]
# The bit of each source of profiles; of equal times the greater one counts.
TOPIC, LOOKUP, STORE = 4, 2, 1


def daily_follower_series(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's followers day by day, the last known count carried over
    days without a message up to the last day of the topic.

    Messages are reduced to one row per profile and day before anything is
    ordered, so a profile with many messages costs its days only.
    """
    known = valid_profiles(spark, root).where("ID IS NOT NULL AND Followers IS NOT NULL")
    days = known.groupBy("ID", utc_date(F.col("ts")).alias("day")).agg(
        F.max_by("Followers", F.struct("ts", "partition", "offset")).alias("followers"),
        F.count("*").alias("messages"))
    end = known.agg(F.max(utc_date(F.col("ts")))).first()[0]
    history = Window.partitionBy("ID").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(history), 1), F.lit(end).cast("date"))
    spans = days.select("*", until.alias("until"), F.lag("followers").over(history).alias("before"))
    filled = spans.select("ID", "followers", "before", "messages",
                          F.posexplode(F.sequence("day", "until")).alias("carried", "day"))
    moved = F.col("followers").cast("bigint") - F.col("before")
    return filled.select("ID", "day", "followers",
                         F.when(F.col("carried") == 0, moved).otherwise(0).alias("change"),
                         F.when(F.col("carried") == 0, F.col("messages")).otherwise(0)
                         .alias("messages"))


def _store_state(store: DataFrame, topic: DataFrame, name: str) -> DataFrame:
    """Per id of a store: whether one of its records equals the topic's profile."""
    ours = store.select("id", F.struct(*WAREHOUSE_NAMES[1:]).alias("record"))
    same = F.coalesce(F.col("record").eqNullSafe(F.col("profile")), F.lit(False))
    return ours.join(topic, "id", "left").groupBy("id").agg(F.max(same).alias(name))


def store_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whether the warehouse and the wide-column store hold each profile's latest
    state: 'current', 'stale', 'missing', or 'extra' where the topic lacks it."""
    latest = profile_upsert(spark, root).toDF(*WAREHOUSE_NAMES, "updated_at", "messages")
    cells = cells_to_profiles(spark, root).where("id IS NOT NULL").drop("row_key").select(
        "id", "login", "name", "html_url", "public_repos", "public_gists",
        F.col("followers").alias("num_followers"), F.col("following").alias("num_following"))
    profile = F.struct(*WAREHOUSE_NAMES[1:]).alias("profile")
    topic = latest.select("id", profile)
    # The wide-column store holds a null name as an empty one.
    unnamed = [df.withColumn("name", F.coalesce("name", F.lit(""))) for df in (cells, latest)]
    stores = [_store_state(archive_to_warehouse(spark, root).where("id IS NOT NULL"), topic,
                           "warehouse"),
              _store_state(unnamed[0], unnamed[1].select("id", profile), "cells")]
    known = topic.select("id", F.lit(True).alias("in_topic"))
    both = reduce(lambda a, b: a.join(b, "id", "full"), [known, *stores])

    def state(same: str):
        return (F.when(F.col(same).isNull(), "missing").when(F.col("in_topic").isNull(), "extra")
                .when(F.col(same), "current").otherwise("stale").alias(f"{same}_state"))
    return both.select("id", F.coalesce("in_topic", F.lit(False)).alias("in_topic"),
                       state("warehouse"), state("cells"))


def _sightings(df: DataFrame, source: int, values: list[Column], seen_at: Column, *order: Column) -> DataFrame:
    place = F.struct(seen_at.alias("at"), F.lit(source).alias("source"),
                     *[c.cast("bigint").alias(f"o{k}") for k, c in enumerate(order)])
    return df.select(*[v.alias(n) for v, n in zip(values, PROFILE_API_NAMES)], place.alias("place"))


def unified_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One current profile per account, each field from the source that saw it last.

    Sources are the profile topic, the successful lookups and the wide-column store, whose
    cells each have a time of their own.  ``seen_at`` is the latest time of any field, and
    ``sources`` counts those that know one.
    """
    topic = valid_profiles(spark, root)
    lookups = accepted_lookups(profile_responses(spark, root))
    cells = read_table(spark, root, "cell_puts").where("family = 'info'").groupBy("row_key", "qualifier").agg(
        F.max_by(F.struct("value", "written_at", "seq"), "seq").alias("last"))
    value = F.when(F.col("last.value") != "", F.col("last.value"))
    typed = [F.when(F.col("qualifier") == name, value if kind == "string" else integer_text(value, kind))
             for name, (_, kind) in zip(FIELDS, PROFILE_WIRE_FIELDS[1:])]
    seen = _sightings(topic, TOPIC, [F.col(n) for n in PROFILE_WIRE_NAMES], F.col("ts"), F.col("partition"),
                      F.col("offset"))
    seen = seen.union(_sightings(lookups, LOOKUP, [F.col(f"profile.{n}") for n in PROFILE_WIRE_NAMES],
                                 F.col("fetched_at"), F.col("seq"), F.lit(0)))
    seen = seen.union(_sightings(cells, STORE, [integer_text(F.col("row_key"), "bigint"), *typed],
                                 F.col("last.written_at"), F.col("last.seq"), F.lit(0)))
    known = F.when(F.coalesce(*[F.col(f).cast("string") for f in FIELDS]).isNotNull(), F.col("place"))
    return seen.where("id is not null").groupBy("id").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("place"))).alias(f) for f in FIELDS],
        F.max(known.getField("at")).alias("seen_at"),
        F.bit_count(F.bit_or(known.getField("source"))).cast("int").alias("sources")).where("seen_at is not null")
