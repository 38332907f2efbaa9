"""Centroid clustering of whole-number vectors by a tournament of bisectors.

Between two centroids runs a bisector: the plane of points equally far from both.
Its normal and threshold are whole numbers, computed once a round for each pair.  A
vector meets the centroids in turn, and the sign of one linear test against each
bisector sends the farther one out.  Zero means equally far, and the smaller number
stays.  A distance is only measured to the last one standing.  All numbers are whole,
so results don't depend on the order or the partitions of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.storage import stored

LIMIT = 1 << 26  # components below it keep squared distances within 64 bits
BLOCK = 4096  # vectors tested together


class Bisectors(NamedTuple):
    centroids: np.ndarray  # one row per centroid
    normals: np.ndarray  # [a, b]: points from centroid a to centroid b
    thresholds: np.ndarray  # a vector whose product with the normal is larger is nearer to b


def bisectors(centroids: np.ndarray) -> Bisectors:
    squares = (centroids ** 2).sum(axis=1)
    return Bisectors(centroids, 2 * (centroids[None, :] - centroids[:, None]),
                     squares[None, :] - squares[:, None])


def winners(vectors: np.ndarray, planes: Bisectors) -> np.ndarray:
    """The number of the nearest centroid to each vector, the smallest of equals."""
    best = np.zeros(len(vectors), np.int64)
    for challenger in range(1, len(planes.centroids)):
        side = np.einsum("ij,ij->i", vectors, planes.normals[best, challenger])
        best[side > planes.thresholds[best, challenger]] = challenger
    return best


def _blocks(batches: Iterator[pa.RecordBatch], size: int):
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch], planes: Bisectors):
    """Number and sum of the vectors that each centroid wins in this task."""
    sums = np.zeros_like(planes.centroids)
    counts = np.zeros(len(sums), np.int64)
    for _, vectors in _blocks(batches, sums.shape[1]):
        best = winners(vectors, planes)
        np.add.at(sums, best, vectors)
        counts += np.bincount(best, minlength=len(counts))
    won = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(won), pa.array(counts[won]), pa.array(list(sums[won]), pa.list_(pa.int64()))],
        ["cluster", "count", "sums"])


def _assigned(batches: Iterator[pa.RecordBatch], planes: Bisectors):
    for part, vectors in _blocks(batches, planes.centroids.shape[1]):
        best = winners(vectors, planes)
        distance = ((vectors - planes.centroids[best]) ** 2).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)],
            ["id", "cluster", "distance"])


def whole_vector(vector: Column, scale: float) -> Column:
    """Each component as floor(scale * component)."""
    def whole(x: Column) -> Column:
        y = F.floor(F.lit(float(scale)) * x.cast("double"))
        return F.when(F.abs(y) < LIMIT, y).otherwise(
            F.raise_error(F.lit(f"scaled components must lie within {LIMIT}"))).cast("int")
    return F.transform(vector, whole)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the floor of the mean of the vectors that they win.

    Each task sends one row per centroid, and one per component reaches the driver.
    """
    parts = vectors.mapInArrow(partial(_sums, planes=bisectors(centroids)),
                               "cluster bigint, count bigint, sums array<bigint>")
    means = parts.select("cluster", "count", F.posexplode("sums").alias("place", "sum")) \
                 .groupBy("cluster", "place").agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"))
    new = centroids.copy()
    for row in means.collect():
        new[row.cluster, row.place] = row.sum // row["count"]
    return new


def clustered(vectors: DataFrame, clusters: int, rounds: int, size: int, scale: float = 256.0,
              seed: int = 0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and
    ``centroid`` of each vector with exactly ``size`` components.

    Vectors that are null, have another length or hold a null, NaN or infinite
    component have no place and are left out.  The first centroids are the vectors
    with the smallest digests of ``seed`` and id (a missing id comes last); with fewer
    vectors than ``clusters`` each starts one.  Each round assigns all vectors and moves
    the centroids; one that wins nothing stays.  Repeated rows count each time.  An
    empty table gives an empty result.  A component that exceeds 2^26 once scaled stops
    the job with an error, as 64 bits could not hold its distances.
    """
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.where((F.size(vector) == size) & finite)
    kept = stored(kept.select(F.col(f"`{id_col}`").alias("id"),
                              whole_vector(vector, scale).alias("vector")), "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(F.asc_nulls_last(draw), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds):
        centroids = moved(kept, centroids)
    kind = kept.schema["id"].dataType.simpleString()
    found = stored(kept.mapInArrow(partial(_assigned, planes=bisectors(centroids)),
                                   f"id {kind}, cluster int, distance bigint"), "vector-clusters")
    inertia = {r.cluster: r.inertia for r in
               found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    table = vectors.sparkSession.createDataFrame(
        [(k, inertia[k], total, centroids[k].tolist()) for k in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(table), "cluster").select(  # one row per centroid
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
