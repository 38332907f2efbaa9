"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.storage import stored


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where("v > u").join(least, "u")
                .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(least, "u").where("v <> m")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.union(least)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node on an edge (u, v) of whole numbers; a
    component is named by its smallest node.

    A hub's neighbours are never gathered: each step is a minimum per node,
    combined before the shuffle, and a join that Spark splits where a node
    has very many edges.  Edges end as one star per component.  Loops and
    repeated edges have no effect; an empty table gives an empty result.
    """
    edges = stored(edges.where("u <> v")
                   .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "component-edges")
    state, before = _state(edges), None
    while state != before and state[0]:
        edges = stored(small_star(large_star(edges).distinct()).distinct(), "component-edges")
        state, before = _state(edges), state
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                 .union(edges.select("v", "v").distinct()))
