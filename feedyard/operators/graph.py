"""Iterative graph algorithms as DataFrame loops.

Each step is a join of the edge list with the per-node state and an
aggregation by node; only one number per block of steps comes back to the
driver.  State is written out with a reliable checkpoint, which keeps the plan
short and lets a lost executor read it again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _best_mix(products: np.ndarray) -> np.ndarray:
    """Weights, 1 in sum, that make the mix of some changes smallest, from the
    products of each two changes."""
    scale = np.sqrt(np.maximum(np.diag(products), 1e-300))
    weights = np.linalg.lstsq(products / np.outer(scale, scale), 1 / scale, rcond=1e-14)[0] / scale
    return weights / weights.sum()


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
             damping: float = 0.85, tol: float = 1e-9, block: int = 10) -> DataFrame:
    """PageRank over a weighted directed edge list; returns (id, rank).

    r(v) = (1-d)/N + d * (sum over u->v of r(u) w(u,v) / W(u) + D/N), where
    W(u) is u's total out-weight and D the rank held by nodes without
    out-edges.  Ranks sum to 1.

    What those nodes give back is the same for every node, so it only scales
    the ranks: the loop leaves it out, and the ranks are divided by their sum
    at the end.  After each ``block`` of steps the ranks start again from the mix of
    the last ones whose change would be smallest, which takes far fewer steps than
    going on alone.  The loop ends when the summed change of a step, as a share of all
    ranks, falls below ``tol``.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                     F.col(weight).cast("double").alias("w"))
    total = e.groupBy("src").agg(F.sum("w").alias("total"))
    nodes = e.select(F.col("src").alias("id")).union(e.select("dst")).distinct()
    # Each node also has a row of its own, which carries its former ranks along: a step
    # then reads the ranks once, and the plan of a block grows with its steps only.
    links = e.join(total, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("p"),
                                        F.lit(False).alias("own")) \
             .union(nodes.select("id", "id", F.lit(0.0), F.lit(True))).checkpoint()
    state = links.where("own").select(F.col("src").alias("id"), F.lit(1.0).alias("r0"))
    steps = [F.col(f"r{k + 1}") - F.col(f"r{k}") for k in range(block)]
    pairs = [(i, j) for i in range(block) for j in range(i + 1)]
    change = None
    while change is None or change >= tol:
        for k in range(block):
            ranks = [f"r{j}" for j in range(k + 1)]
            given = F.sum(F.col("p") * F.col(ranks[-1]))
            state = state.join(links, F.col("id") == F.col("src")).groupBy("dst").agg(
                *[F.max(F.when(F.col("own"), F.col(r))).alias(r) for r in ranks],
                (1 - damping + damping * given).alias(f"r{k + 1}")).withColumnRenamed("dst", "id")
        state = state.checkpoint()
        change, *sums = state.agg(F.sum(F.abs(steps[-1])) / F.sum(f"r{block}"),
                                  *[F.sum(steps[i] * steps[j]) for i, j in pairs]).first()
        if change is None or change < tol:
            break
        products = np.zeros((block, block))
        for (i, j), value in zip(pairs, sums):
            products[i, j] = products[j, i] = value
        mixed = sum(float(w) * F.col(f"r{k + 1}") for k, w in enumerate(_best_mix(products)))
        state = state.select("id", mixed.alias("r0"))
    whole = state.agg(F.sum(f"r{block}")).first()[0]
    return state.select("id", (F.col(f"r{block}") / F.lit(whole)).alias("rank"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected connected components; returns (id, component, size) where
    component is the smallest id in the node's component.

    Min-label propagation with pointer jumping: every node repeatedly takes
    the smallest label among itself and its neighbours, then its label's
    label, until no label changes.  Labels only ever shrink and always name
    a node of the same component, so they end at the component minimum.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    nodes = e.select(F.col("a").alias("id")).union(e.select("b")).distinct()
    # Every node also offers its label to itself, so one aggregation gives
    # the minimum over the node and its neighbours and reads the labels once.
    offers = e.union(e.select("b", "a")).union(nodes.select("id", "id")).distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    changed = labels.count()
    while changed:
        offered = offers.join(labels.select(F.col("id").alias("a"), "label"), "a") \
            .groupBy(F.col("b").alias("id")).agg(F.min("label").alias("label"))
        # Pointer jumping halves the distance to the component minimum on long
        # chains.  Labels that many nodes share are looked up once each.
        hops = offered.join(offered.select("label").distinct().withColumnRenamed("label", "id"), "id") \
                      .select(F.col("id").alias("label"), F.col("label").alias("hop"))
        jumped = offered.join(hops, "label").select("id", F.least("label", "hop").alias("label"))
        new = jumped.join(labels.withColumnRenamed("label", "before"), "id").checkpoint()
        changed = new.where("label <> before").count()
        labels = new.select("id", "label")
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")
