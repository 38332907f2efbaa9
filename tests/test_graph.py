"""Graph jobs against direct computations on small graphs built here."""

import itertools

import numpy as np

from feedyard.operators import similarity
from feedyard.operators.graph import connected_components, pagerank
from feedyard.operators.similarity import jaccard_pairs
from feedyard.plans import graph
from tests import brute
from tests.conftest import data_dir

EDGES = [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 3, 2), (4, 1, 1), (4, 5, 2), (6, 7, 1), (8, 8, 1)]


def _power_iteration(edges, d=0.85):
    ids = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = {}
    for s, _, w in edges:
        out[s] = out.get(s, 0) + w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        c = np.zeros(n)
        for s, t, w in edges:
            c[ix[t]] += r[ix[s]] * w / out[s]
        dangling = sum(r[ix[v]] for v in ids if v not in out)
        r = (1 - d) / n + d * (c + dangling / n)
    return dict(zip(ids, r))


def test_pagerank_fixed_point(spark):
    df = spark.createDataFrame(EDGES, "src bigint, dst bigint, w bigint")
    got = {r["id"]: r["rank"] for r in pagerank(df, tol=1e-12).collect()}
    expected = _power_iteration(EDGES)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_connected_components(spark):
    df = spark.createDataFrame(EDGES, "src bigint, dst bigint, w bigint")
    got = {r["id"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5), 6: (6, 2), 7: (6, 2),
                   8: (8, 1)}


def test_jaccard_pairs_brute_force(spark):
    sets = {1: "abcd", 2: "abce", 3: "ab", 4: "xyz", 5: "xyzw", 6: "a", 7: "abcdefgh"}
    rows = [(k, e) for k, s in sets.items() for e in s]
    df = spark.createDataFrame(rows, "k bigint, e string")
    got = {(r["a"], r["b"]): (r["shared"], r["jaccard"])
           for r in jaccard_pairs(df, "k", "e", 0.5, 2).collect()}
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = set(sets[a]), set(sets[b])
        shared = len(sa & sb)
        if shared >= 2 and shared / len(sa | sb) >= 0.5:
            expected[(a, b)] = (shared, shared / len(sa | sb))
    assert got == expected


def test_similar_authors_on_posts(spark):
    root = data_dir("odd")
    current = {}
    for r in brute.table(root, "raw_posts"):
        key = (r["fetched_at"], r["retweet_count"], r["favorite_count"])
        if r["id_str"] not in current or key > current[r["id_str"]][0]:
            current[r["id_str"]] = (key, r)
    tags = {}
    for _, r in current.values():
        user = r["user"]
        if not user or user["id"] is None:
            continue
        entities = r["entities"] or {}
        for h in entities.get("hashtags") or []:
            if h["text"] is not None:
                tags.setdefault(user["id"], set()).add(h["text"].lower())
    expected = {}
    for a, b in itertools.combinations(sorted(tags), 2):
        shared = len(tags[a] & tags[b])
        union = len(tags[a] | tags[b])
        if shared >= 2 and shared * 2 >= union:
            expected[(a, b)] = shared
    got = {(r["a"], r["b"]): r["shared"] for r in graph.similar_authors(spark, root).collect()}
    assert got == expected


def test_components_on_long_chains(spark):
    edges = [(i, i + 1) for i in range(199)] + [(1000 + i, 1001 + i) for i in range(99)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["id"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    assert got == {**{i: (0, 200) for i in range(200)},
                   **{1000 + i: (1000, 100) for i in range(100)}}


def test_similar_sets_of_all_sizes_and_crowds(spark, monkeypatch):
    """Small limits, so that a few sets are too large to travel whole and crowds are dealt out."""
    monkeypatch.setattr(similarity, "WHOLE_SET", 6)
    monkeypatch.setattr(similarity, "CROWD", 4)
    rng = np.random.default_rng(5)
    sets = {k: {int(e) for e in rng.integers(0, 9, rng.integers(1, 14))} for k in range(60)}
    df = spark.createDataFrame([(k, e) for k, s in sets.items() for e in s], "k bigint, e int")
    for threshold, least in ((0.5, 2), (0.7, 1)):
        found = [(r.a, r.b, r.shared) for r in jaccard_pairs(df, "k", "e", threshold, least).collect()]
        expected = [(a, b, len(sets[a] & sets[b])) for a, b in itertools.combinations(sets, 2)
                    if len(sets[a] & sets[b]) >= max(least, threshold * len(sets[a] | sets[b]))]
        assert sorted(found) == sorted(expected)
