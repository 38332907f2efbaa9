"""The live profile feed, fed in pieces with restarts, against a plain-Python version."""

import json

from feedyard.plans.feeds import live_profile_feed
from feedyard.schemas import PROFILE_API_NAMES
from feedyard.tables import read_table
from tests import brute
from tests.conftest import data_dir


def by_plain_python(root):
    fetched = {r["seq"]: r["fetched_at"] for r in brute.table(root, "repo_listings")}
    first = {}
    for item in brute.listing_items(root):
        place = (fetched[item["seq"]], item["seq"], item["pos"])
        if item["repo_id"] is not None and item["owner_key"] is not None:
            if item["repo_id"] not in first or place < first[item["repo_id"]][0]:
                first[item["repo_id"]] = (place, item["owner_key"])
    profiles = {}
    for r in brute.table(root, "profile_responses"):
        try:
            body = brute.strict_json(r["body"])
        except brute.Bad:
            continue
        if r["status"] == 200 and isinstance(body, dict) and body:
            fields = tuple(brute.lenient(body.get(api), kind)
                           for api, (_, kind) in zip(PROFILE_API_NAMES, brute.PROFILE))
            profiles.setdefault(r["login"], []).append((r["fetched_at"], r["seq"], fields))
    rows = {}
    for repo, ((at, _, _), owner) in first.items():
        known = sorted(profiles.get(owner, []))
        before = [p for p in known if p[0] <= at]
        chosen = before[-1] if before else known[0] if known else None
        if chosen:
            rows[repo] = (at, max(at, chosen[0]), *chosen[2])
    return rows


def test_feed_in_pieces_equals_plain_python(spark, folder):
    root = data_dir("sf0.001")
    times = ["fetched_at < '2026-05-08'", "fetched_at >= '2026-05-08' AND fetched_at < '2026-05-17'",
             "fetched_at >= '2026-05-17'", "false"]
    names = ["repo_listings", "profile_responses"]
    schemas = {name: read_table(spark, root, name).schema for name in names}
    for time in times:
        for name in names:
            read_table(spark, root, name).where(time).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        streams = [spark.readStream.schema(schemas[name]).parquet(f"{folder}/{name}") for name in names]
        rows = live_profile_feed(spark, root, f"{folder}/job", None, *streams)
    found = [(r.repo_id, (r.listed_at, r.published_at, *tuple(r)[3:])) for r in rows.collect()]
    expected = by_plain_python(root)
    assert len(found) == len(expected) > 50
    plain = {k: tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in row)
             for k, row in expected.items()}
    assert dict(found) == plain
    sent = [json.loads(bytes(r.value)) for r in spark.read.parquet(f"{folder}/job/topic").collect()]
    assert sorted(m["ID"] for m in sent) == sorted(row[2] for row in expected.values())
