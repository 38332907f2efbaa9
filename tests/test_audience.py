"""The audience of rolling weeks against exact figures, and which summaries are renewed."""

import math
from datetime import timedelta

from pyspark.sql import functions as F

from feedyard.plans.audience import renew_summaries, rolling_audience, stored_summaries
from feedyard.tables import read_table
from tests import brute
from tests.conftest import data_dir


def current(rows):
    posts = {}
    for r in rows:
        place = (r["fetched_at"], r["retweet_count"], r["favorite_count"])
        if r["id_str"] not in posts or place > posts[r["id_str"]][0]:
            posts[r["id_str"]] = (place, r)
    return [r for _, r in posts.values()]


def test_weeks_within_the_stated_errors(spark, folder):
    root = data_dir("sf0.1")
    posts = {}
    for r in current(brute.table(root, "raw_posts")):
        posts.setdefault(r["created_at"].date(), []).append(r["user"] or {})
    rows = {r.day: r for r in rolling_audience(spark, root, folder).collect()}
    assert set(rows) == set(posts)
    for day, row in rows.items():
        week = [user for n in range(7) for user in posts.get(day - timedelta(days=n), [])]
        authors = {u["id"] for u in week if u.get("id") is not None}
        assert row.posts == len(week)
        assert abs(row.authors_est - len(authors)) <= 0.05 * len(authors)
        counts = sorted(u["followers_count"] for u in week if u.get("followers_count") is not None)
        for q, value in ((0.5, row.followers_p50), (0.9, row.followers_p90), (0.99, row.followers_p99)):
            low, high = (math.ceil(q * len(counts)) + side * 0.01 * len(counts) for side in (-1, 1))
            ranks = [k + 1 for k, count in enumerate(counts) if count == value]
            assert ranks and ranks[0] <= high and ranks[-1] >= low


def test_only_changed_days_are_renewed(spark, folder):
    raw = read_table(spark, data_dir("sf0.001"), "raw_posts")
    raw.where("created_at < '2026-05-20'").write.parquet(f"{folder}/raw_posts.parquet")
    renew_summaries(spark, folder, f"{folder}/job")
    raw.where("created_at >= '2026-05-20' OR to_date(created_at) = '2026-05-05'") \
       .write.mode("append").parquet(f"{folder}/raw_posts.parquet")
    renew_summaries(spark, folder, f"{folder}/job")
    renewed = spark.read.parquet(f"{folder}/job/summaries").where("batch = 1")
    days = {str(r.day) for r in renewed.collect()}
    assert "2026-05-05" in days and all(day == "2026-05-05" or day >= "2026-05-20" for day in days)
    posts = raw.groupBy(F.to_date("created_at").alias("day")).agg(F.count_distinct("id_str").alias("n"))
    assert {(r.day, r.posts) for r in stored_summaries(spark, f"{folder}/job").collect()} == \
        {tuple(r) for r in posts.collect()}


def test_a_day_without_authors(spark, folder):
    raw = read_table(spark, data_dir("sf0.001"), "raw_posts").limit(5)
    raw.withColumn("user", F.lit(None).cast(raw.schema["user"].dataType)).write.parquet(f"{folder}/raw_posts.parquet")
    rows = rolling_audience(spark, folder, f"{folder}/job").collect()
    assert rows and {(r.authors_est, r.followers_p50, r.followers_p99) for r in rows} == {(0, None, None)}
