"""Profiles over time and across stores, lookups and custom word counts, against
plain-Python versions of their rules."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
import regex

from feedyard.functions.text import LINK_PATTERN, MENTION_PATTERN
from feedyard.plans import landing, profiles, streams, warehouse, words
from tests import brute
from tests.conftest import data_dir


def _profiles(root):
    for m in brute.table(root, "topic_messages"):
        if m["topic"] == "gh.profiles":
            record, corrupt = brute.decode(m["value"], brute.PROFILE)
            if not corrupt and record["ID"] is not None:
                yield (m["timestamp"].replace(tzinfo=None), m["partition"], m["offset"]), record


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_daily_follower_series(spark, dataset):
    root = data_dir(dataset)
    days = defaultdict(dict)
    for at, record in sorted(_profiles(root), key=lambda x: x[0]):
        if record["Followers"] is not None:
            day = days[record["ID"]].setdefault(at[0].date(), [0, 0])
            day[0], day[1] = record["Followers"], day[1] + 1
    end = max(max(d) for d in days.values())
    expected = {}
    for id_, seen in days.items():
        day, last = min(seen), None
        while day <= end:
            followers, messages = seen.get(day, (last, 0))
            expected[id_, day] = (followers, None if last is None else followers - last, messages)
            day, last = day + timedelta(days=1), followers
    got = {(r.ID, r.day): (r.followers, r.change, r.messages)
           for r in profiles.daily_follower_series(spark, root).collect()}
    assert got == expected


def test_store_reconciliation(spark):
    root = data_dir("sf0.001")
    topic = {r.ID: tuple(r)[1:8] for r in streams.profile_upsert(spark, root).collect()}
    stores = [defaultdict(list), defaultdict(list)]
    for r in warehouse.archive_to_warehouse(spark, root).collect():
        stores[0][r.id].append(tuple(r)[1:])
    for r in warehouse.cells_to_profiles(spark, root).where("id is not null").collect():
        stores[1][r.id].append(tuple(r)[2:])

    def state(id_, records, unnamed):
        if not records:
            return "missing"
        if id_ not in topic:
            return "extra"
        plain = (lambda t: (t[0], t[1] or "", *t[2:])) if unnamed else tuple
        return "current" if plain(topic[id_]) in map(plain, records) else "stale"
    expected = {k: (k in topic, state(k, stores[0].get(k), False), state(k, stores[1].get(k), True))
                for k in topic.keys() | stores[0].keys() | stores[1].keys()}
    got = {r.id: tuple(r)[1:] for r in profiles.store_reconciliation(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_custom_word_count(spark, dataset, folder):
    root = data_dir(dataset)
    stops, expected = brute.stop_list(root), Counter()
    for m in brute.table(root, "topic_messages"):
        if m["topic"] == "social.posts":
            record, corrupt = brute.decode(m["value"], brute.POST)
            if not corrupt and record["tweet"]:
                text = regex.sub(MENTION_PATTERN, " ", regex.sub(LINK_PATTERN, " ", record["tweet"]))
                expected.update(w for w in regex.findall(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*", text.lower())
                                if w not in stops)
    for _ in range(2):  # a second run finds nothing new
        got = words.custom_word_count(spark, root, folder)
        assert {r.word: r.number for r in got.collect()} == expected


def test_lookup_latency(spark):
    root = data_dir("sf0.001")
    landed = {r["seq"]: r["fetched_at"] for r in brute.table(root, "repo_listings")}
    first = {}
    for r in landing.listing_items_job(spark, root).where("owner_key is not null").collect():
        first[r.owner_key] = min(first.get(r.owner_key, landed[r.seq]), landed[r.seq])
    lookups = defaultdict(list)
    for r in brute.table(root, "profile_responses"):
        lookups[r["login"]].append(r["fetched_at"])
    expected = {}
    for key, at in first.items():
        later = [t for t in lookups[key] if t >= at]
        expected[key] = int((min(later) - at).total_seconds()) if later else None
    got = {r.login: r.wait_seconds for r in landing.lookup_latency(spark, root).collect()}
    assert got == expected


def test_text_files_load_once(spark, folder):
    """Made-up archive and export files; loading them again changes nothing."""
    record = "{'ID': 1, 'Login': 'a', 'Name': None, 'HTML_URL': 'u', 'Public_Repos': 2, " \
             "'Public_Gists': 3, 'Followers': 4, 'Following': 5}"
    for kind, lines in (("archives", [record, record, "junk"]),
                        ("exports", ["1,a,\\N,u,2,3,4,5\r", "1,a,,u,2,3,4,5", "1,2", ""])):
        spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{folder}/{kind}")
    for _ in range(2):
        rows = warehouse.text_files_to_warehouse(spark, f"{folder}/archives", f"{folder}/exports",
                                                 f"{folder}/job", table="text_files")
        assert {tuple(r) for r in rows.collect()} == {(1, "a", None, "u", 2, 3, 4, 5, 2, 1),
                                                      (1, "a", "", "u", 2, 3, 4, 5, 0, 1)}
        assert spark.table("warehouse.text_files").count() == 2
    assert {r.line for r in spark.read.parquet(f"{folder}/job/quarantine").collect()} == {"junk", "1,2"}
