"""Backing up by day over several batches, and restoring parts of it."""

from datetime import date

from pyspark.sql import functions as F

from feedyard.plans.backup import RESTORED, back_up, restore, utc_day
from feedyard.sources.topics import TopicSource
from feedyard.tables import read_table
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.select(RESTORED).collect()), key=str)


def test_periods_add_up_to_all_messages(spark, folder):
    messages = read_table(spark, data_dir("sf0.01"), "topic_messages")
    extra = messages.limit(3).selectExpr("cast('' as binary) as key", "cast(null as binary) as value", "'new topic' as topic",
                                         "partition", "offset", "timestamp", "timestampType")
    for part in (messages.where("partition > 2"), extra, messages.where("partition <= 2"), extra.limit(0)):
        part.write.mode("append").parquet(f"{folder}/topic")
        back_up(spark, TopicSource(path=f"{folder}/topic"), f"{folder}/backup")
    whole = messages.unionByName(extra).withColumn("day", utc_day(F.col("timestamp")))
    assert rows(restore(spark, f"{folder}/backup")) == rows(whole)
    early = restore(spark, f"{folder}/backup", last=date(2026, 5, 12))
    late = restore(spark, f"{folder}/backup", first=date(2026, 5, 13))
    assert early.count() > 0 < late.count()
    assert sorted(rows(early) + rows(late), key=str) == rows(whole)


def test_a_restore_reads_only_its_days(spark, folder):
    messages = read_table(spark, data_dir("sf0.001"), "topic_messages")
    messages.write.parquet(f"{folder}/topic")
    back_up(spark, TopicSource(path=f"{folder}/topic"), f"{folder}/backup")
    one = restore(spark, f"{folder}/backup", date(2026, 5, 10), date(2026, 5, 10))
    plan = one._jdf.queryExecution().executedPlan()
    one.collect()
    scan = one._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "day#" in scan.toString().split("PartitionFilters: [")[1].split("]")[0]
    assert scan.metrics().get("numPartitions").get().value() == 1, plan
