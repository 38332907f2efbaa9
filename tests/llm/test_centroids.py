import hashlib
import math
import random

import pytest

from feedyard.llm.centroids import clustered

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, centroid int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "own", 7) for k, v in vectors], SCHEMA)


def nearest(vector, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), k) for k, c in enumerate(centroids))


def by_plain_python(vectors, clusters, rounds, size, seed):
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v in vectors
            if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(
        kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:clusters]]
    for _ in range(rounds):
        won = [[v for _, v in kept if nearest(v, centroids)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c
                     for vs, c in zip(won, centroids)]
    rows = [(k, *reversed(nearest(v, centroids))) for k, v in kept]
    return sorted((k, c, d, sum(r[2] for r in rows if r[1] == c), sum(r[2] for r in rows),
                   centroids[c]) for k, c, d in rows)


def rows_of(df):
    return sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, list(r.centroid))
                  for r in df.collect())


@pytest.mark.parametrize("spread", [1.0, 0.01])  # the small spread makes many ties
def test_equals_measuring_all_distances(spark, spread):
    rng = random.Random(3)
    vectors = [(k, [float(spread * rng.choice([-1, 0, 0.5, 1]) + k % 3) for _ in range(6)])
               for k in range(300)]
    vectors += [(500, vectors[0][1]), (501, vectors[0][1])]
    got = rows_of(clustered(table(spark, vectors), 9, 3, 6, seed=2))
    assert got == by_plain_python(vectors, 9, 3, 6, 2)


def test_odd_vectors_are_left_out(spark):
    odd = [(1, None), (2, []), (3, [1.0]), (4, [1.0, None]), (5, [1.0, math.nan]),
           (6, [math.inf, 0.0]), (7, [1.0, 2.0]), (8, [1.0, 2.0]), (9, [0.0, 0.0, 0.0])]
    got = rows_of(clustered(table(spark, odd), 5, 2, 2))
    assert [r[:3] for r in got] == [(7, 0, 0), (8, 0, 0)]
    assert clustered(table(spark, odd[:3]), 5, 2, 2).count() == 0


def test_components_beyond_the_range_stop_the_job(spark):
    with pytest.raises(Exception, match="scaled components"):
        clustered(table(spark, [(1, [1e9])]), 2, 1, 1).count()
