"""The who-mentions-whom graph of post authors and what it shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.graph import connected_components, pagerank
from feedyard.operators.similarity import jaccard_pairs
from feedyard.plans.posts import _current


def mention_edges(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mention edges between authors: mentions and distinct posts."""
    posts = _current(spark, root, "user.id", "entities.user_mentions").where(
        F.col("user.id").isNotNull() & F.col("entities").isNotNull())
    mentions = posts.select("id_str", F.col("user.id").alias("src"),
                            F.explode(F.col("entities.user_mentions")).alias("m"))
    edges = mentions.where(F.col("m.id").isNotNull()).select(
        "id_str", "src", F.col("m.id").alias("dst"))
    per_post = edges.groupBy("src", "dst", "id_str").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("src", "dst").agg(F.sum("n").alias("mentions"),
                                              F.count(F.lit(1)).alias("posts"))


def mention_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of authors over the mention graph weighted by mentions."""
    return pagerank(mention_edges(spark, root), "src", "dst", "mentions")


def mention_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected communities of the mention graph, edges taken as undirected."""
    return connected_components(mention_edges(spark, root), "src", "dst")


def mention_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    """Share of each author's mention edges that are returned."""
    edges = mention_edges(spark, root).where("src <> dst").select("src", "dst")
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back"))
    return edges.join(back, ["src", "dst"], "left").groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("edges"), F.count("back").alias("returned"),
        (F.count("back") / F.count("*")).alias("share"))


def similar_authors(spark: SparkSession, root: str, threshold: float = 0.5,
                    min_shared: int = 2) -> DataFrame:
    """Author pairs whose lower-cased hashtag sets overlap strongly."""
    posts = _current(spark, root, "user.id", "entities.hashtags").where(
        F.col("user.id").isNotNull())
    tags = posts.select(F.col("user.id").alias("author"),
                        F.explode(F.col("entities.hashtags")).alias("h")) \
                .select("author", F.lower(F.col("h.text")).alias("tag")) \
                .where(F.col("tag").isNotNull())
    return jaccard_pairs(tags, "author", "tag", threshold, min_shared)


# -- reference SQL (DuckDB) over the landed tables, used as a test oracle --------------------

MENTION_EDGES_SQL = """
WITH cur AS (
  SELECT * FROM raw_posts
  QUALIFY row_number() OVER (PARTITION BY id_str
                             ORDER BY fetched_at DESC, retweet_count DESC, favorite_count DESC) = 1),
m AS (SELECT id_str, "user".id AS src, unnest(entities.user_mentions).id AS dst
      FROM cur WHERE "user".id IS NOT NULL AND entities IS NOT NULL)
SELECT src, dst, count(*) AS mentions, count(DISTINCT id_str) AS posts
FROM m WHERE dst IS NOT NULL GROUP BY src, dst
"""

MENTION_RECIPROCITY_SQL = f"""
WITH e AS (SELECT src, dst FROM ({MENTION_EDGES_SQL}) WHERE src <> dst)
SELECT a.src AS id, count(*) AS edges, count(b.src) AS returned, count(b.src) / count(*) AS share
FROM e a LEFT JOIN e b ON a.src = b.dst AND a.dst = b.src GROUP BY a.src
"""
