"""Word pairs of made-up posts."""

import re

from feedyard.plans.posts import word_bigrams
from feedyard.tables import read_table
from tests.conftest import data_dir


def test_pairs_are_reduced_once_whatever_their_post(spark, folder):
    row = read_table(spark, data_dir("sf0.001"), "raw_posts").limit(1).collect()[0].asDict()
    texts = {"1": "b a b a b", "2": "a b", "3": "a", "4": "", "5": None}
    rows = [{**row, "id_str": post, "full_text": text} for post, text in texts.items()]
    schema = read_table(spark, data_dir("sf0.001"), "raw_posts").schema
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/raw_posts.parquet")
    pairs = word_bigrams(spark, folder)
    assert sorted(map(tuple, pairs.collect())) == [("a", "b", 3, 2), ("b", "a", 2, 1)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("Aggregate ", plan)) == 2  # current posts, then pairs
