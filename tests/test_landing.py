"""Landed listings and lookups against plain-Python rules."""

import pytest

from feedyard.plans import feeds, landing
from tests import brute
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]
API = ["id", "login", "name", "html_url", "public_repos", "public_gists", "followers",
       "following"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_listing_items(spark, dataset):
    root = data_dir(dataset)
    expected = {(r["seq"], r["pos"]): r for r in brute.listing_items(root)}
    got = {(r["seq"], r["pos"]): r.asDict() for r in landing.listing_items_job(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_profile_feed_and_lookups(spark, dataset, folder):
    root = data_dir(dataset)
    items = [i for i in brute.listing_items(root) if i["owner_key"] is not None]
    latest = {}
    for i in items:
        if i["repo_id"] not in latest or i["seq"] > latest[i["repo_id"]]["seq"]:
            latest[i["repo_id"]] = i
    chosen = brute.chosen_lookups(root)
    expected = {}
    for repo_id, item in latest.items():
        look = chosen.get(item["owner_key"])
        if look and look["accepted"]:
            body = look["parsed"]
            kinds = ["bigint", "string", "string", "string", "int", "int", "int", "int"]
            expected[repo_id] = tuple(brute.lenient(body.get(a), k) for a, k in zip(API, kinds))
    got = {r["repo_id"]: tuple(r)[1:] for r in feeds.profile_feed(spark, root, folder).collect()}
    assert got == expected
    published = spark.read.parquet(f"{folder}/topic").count()
    assert published == len(expected)

    keys = {i["owner_key"] for i in items}
    failed = {k: (chosen[k]["status"], chosen[k]["fetched_at"].replace(tzinfo=None))
              for k in keys if k in chosen and chosen[k]["status"] != 200}
    got_failed = {r["login"]: (r["status"], r["fetched_at"])
                  for r in feeds.failed_lookups(spark, root).collect()}
    assert got_failed == failed

    repos = {}
    for i in items:
        repos.setdefault(i["owner_key"], set()).add(i["repo_id"])
    without = {}
    for k, ids in repos.items():
        look = chosen.get(k)
        reason = ("no_response" if look is None else "failed" if look["status"] != 200
                  else None if look["accepted"] else "empty")
        if reason:
            without[k] = (reason, len({i for i in ids if i is not None}))
    got_without = {r["login"]: (r["reason"], r["repos"])
                   for r in landing.owners_without_profile(spark, root).collect()}
    assert got_without == without


@pytest.mark.parametrize("dataset", DATASETS)
def test_repos_per_owner(spark, dataset):
    root = data_dir(dataset)
    per = {}
    for i in brute.listing_items(root):
        if i["owner_login"] is None:
            continue
        rec = per.setdefault(i["owner_login"], (set(), set(), set()))
        if i["repo_id"] is not None:
            rec[0].add(i["repo_id"])
            if i["fork"] is True:
                rec[1].add(i["repo_id"])
        rec[2].add(i["seq"])
    expected = {k: (len(a), len(b), len(c)) for k, (a, b, c) in per.items()}
    got = {r["owner_login"]: (r["repos"], r["forks"], r["pages"])
           for r in landing.repos_per_owner(spark, root).collect()}
    assert got == expected
    top = landing.top_owners(spark, root).collect()
    ranked = sorted(expected.items(), key=lambda kv: (-kv[1][0], kv[0]))[:20]
    assert [(r["rank"], r["owner_login"], r["repos"]) for r in top] == [
        (n + 1, k, v[0]) for n, (k, v) in enumerate(ranked)]


@pytest.mark.parametrize("dataset", DATASETS)
def test_refetch_changes(spark, dataset):
    root = data_dir(dataset)
    per_login = {}
    for r in brute.table(root, "profile_responses"):
        if r["status"] != 200:
            continue
        try:
            body = brute.strict_json(r["body"])
        except brute.Bad:
            continue
        if not isinstance(body, dict):
            continue
        followers = brute.lenient(body.get("followers"), "bigint")
        if followers is None:
            continue
        per_login.setdefault(r["login"], []).append((r["fetched_at"], r["seq"], followers))
    expected = {}
    for login, rows in per_login.items():
        rows.sort()
        for prev, cur in zip(rows, rows[1:]):
            if prev[2] != cur[2]:
                expected[cur[1]] = (login, prev[2], cur[2], cur[2] - prev[2])
    got = {r["seq"]: (r["login"], r["previous_followers"], r["followers"], r["change"])
           for r in landing.refetch_changes(spark, root).collect()}
    assert got == expected
