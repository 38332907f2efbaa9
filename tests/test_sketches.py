"""Approximate jobs stay within their stated error of the exact answers."""

import math

import pytest

from feedyard.plans import posts, words
from tests import brute
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_word_sketches(spark, dataset):
    root = data_dir(dataset)
    exact = brute.word_counts(root, "social.posts", brute.POST, "tweet", brute.clean)
    total = sum(exact.values())
    row = words.approx_distinct_words(spark, root).first()
    assert row["words"] == total
    assert abs(row["distinct_words"] - len(exact)) <= 0.05 * len(exact)
    heavy = {r["word"]: r["est_number"] for r in words.approx_heavy_words(spark, root).collect()}
    for word, count in exact.items():
        if count >= 0.01 * total:
            assert word in heavy
        if count < 0.009 * total:
            assert word not in heavy
    for word, est in heavy.items():
        assert abs(est - exact[word]) <= 0.001 * total


def _current(root):
    best = {}
    for r in brute.table(root, "raw_posts"):
        key = (r["fetched_at"], r["retweet_count"], r["favorite_count"])
        if r["id_str"] not in best or key > best[r["id_str"]][0]:
            best[r["id_str"]] = (key, r)
    return [r for _, r in best.values()]


@pytest.mark.parametrize("dataset", DATASETS)
def test_follower_quantiles_and_daily_authors(spark, dataset):
    root = data_dir(dataset)
    current = _current(root)
    groups = {}
    for r in current:
        if r["lang"] is not None and r["user"] and r["user"]["followers_count"] is not None:
            groups.setdefault(r["lang"], []).append(r["user"]["followers_count"])
    got = {r["lang"]: r for r in posts.follower_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for lang, values in groups.items():
        values.sort()
        n = len(values)
        assert got[lang]["posts"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[lang][col]]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9
    days = {}
    for r in current:
        day = r["created_at"].date()
        entry = days.setdefault(day, [0, set()])
        entry[0] += 1
        if r["user"] and r["user"]["id"] is not None:
            entry[1].add(r["user"]["id"])
    got_days = {r["day"]: (r["posts"], r["authors_est"])
                for r in posts.approx_daily_authors(spark, root).collect()}
    assert set(got_days) == set(days)
    for day, (count, authors) in days.items():
        assert got_days[day][0] == count
        assert abs(got_days[day][1] - len(authors)) <= 0.05 * len(authors)
