"""The posts' audience over any range of days, from one stored summary a day.

A summary holds mergeable sketches: a HyperLogLog of the authors and a quantile sketch of
their follower counts.  A range of days merges its summaries and reads no post again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.keyed import latest_by_key
from feedyard.plans.backup import utc_day
from feedyard.plans.posts import current_posts, only_fields
from feedyard.session import job_folder
from feedyard.streaming.runner import run_available
from feedyard.tables import read_table, stream_table

DAY = timedelta(days=1)
AUTHOR_BITS = 14  # standard error below 1%
RANK_K = 1000  # rank error about 0.3%
QUANTILES = {"followers_p50": 0.5, "followers_p90": 0.9, "followers_p99": 0.99}
FIELDS = ["created_at", "user.id", "user.followers_count"]


def daily_summaries(posts: DataFrame) -> DataFrame:
    """(day, posts, authors, followers) of current posts, the last two as sketches."""
    return posts.groupBy(utc_day(F.col("created_at")).alias("day")).agg(
        F.count("*").alias("posts"), F.hll_sketch_agg("user.id", AUTHOR_BITS).alias("authors"),
        F.kll_sketch_agg_bigint("user.followers_count", RANK_K).alias("followers"))


def renew_summaries(spark: SparkSession, root: str, folder: str) -> None:
    """Store a new summary of each day whose posts have landed since the last call.

    Other days keep theirs.  All landings of a post have the same time of posting.
    """
    def renew(landings: DataFrame, batch_id: int) -> None:
        days = landings.select(utc_day(F.col("created_at")).alias("day")).distinct()
        low, high = landings.agg(F.min("created_at"), F.max("created_at")).first()
        if low is None:
            return
        near = F.col("created_at").between(low - DAY, high + DAY)  # skips files and row groups
        raw = only_fields(read_table(spark, root, "raw_posts").where(near), FIELDS)
        changed = raw.join(days, utc_day(F.col("created_at")) == F.col("day"), "left_semi")
        daily_summaries(current_posts(changed)).write.mode("overwrite") \
            .parquet(f"{folder}/summaries/batch={batch_id}")

    run_available(stream_table(spark, root, "raw_posts").select("created_at").writeStream.foreachBatch(renew),
                  f"{folder}/checkpoints/summaries")


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The newest summary of each day."""
    return latest_by_key(spark.read.parquet(f"{folder}/summaries"), ["day"], ["batch"]).drop("batch")


def audience(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Posts, estimated authors and follower quantiles of each range (first, last) of days.

    A range without posts gives no row; quantiles are null where no count is known.
    """
    days = ranges.select("first", "last", F.explode(F.sequence("first", "last")).alias("day"))
    merged = days.join(summaries, "day").groupBy("first", "last").agg(
        F.sum("posts").alias("posts"), F.hll_union_agg("authors").alias("authors"),
        F.kll_merge_agg_bigint("followers").alias("followers"))
    known = F.kll_sketch_get_n_bigint("followers") > 0
    return merged.select(
        "first", "last", "posts", F.hll_sketch_estimate("authors").alias("authors_est"),
        *[F.when(known, F.kll_sketch_get_quantile_bigint("followers", F.lit(q))).alias(name)
          for name, q in QUANTILES.items()])


def rolling_audience(spark: SparkSession, root: str, folder: str | None = None, days: int = 7) -> DataFrame:
    """The audience of each day with posts together with the days before it."""
    folder = folder or job_folder(spark, "rolling_audience")
    renew_summaries(spark, root, folder)
    summaries = stored_summaries(spark, folder)
    ranges = summaries.select(F.date_sub("day", days - 1).alias("first"), F.col("day").alias("last"))
    return audience(summaries, ranges).drop("first").withColumnRenamed("last", "day")
