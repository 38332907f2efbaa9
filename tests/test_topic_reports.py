"""Reports over the repository and profile topics, and the word ranking, against plain Python."""

from feedyard.plans import streams, words
from tests import brute
from tests.conftest import data_dir

ROOT = "odd"


def repositories(root):
    """Valid repository records by (partition, offset); the text must be valid UTF-8."""
    found = {}
    for m in brute.table(root, "topic_messages"):
        try:
            (m["value"] or b"").decode("utf-8")
        except UnicodeDecodeError:
            continue
        record, corrupt = brute.decode(m["value"], brute.REPO)
        if m["topic"] == "gh.repos" and not corrupt:
            found[m["partition"], m["offset"]] = record
    return found


def current_profiles(root):
    """The latest valid message of each ID: (time, record)."""
    latest = {}
    for m in brute.table(root, "topic_messages"):
        record, corrupt = brute.decode(m["value"], brute.PROFILE)
        if m["topic"] == "gh.profiles" and not corrupt and record["ID"] is not None:
            place = (m["timestamp"], m["partition"], m["offset"])
            if record["ID"] not in latest or place > latest[record["ID"]][0]:
                latest[record["ID"]] = (place, record)
    return [(place[0], record) for place, record in latest.values()]


def test_top_words(spark):
    root = data_dir(ROOT)
    counts = brute.word_counts(root, "social.posts", brute.POST, "tweet", brute.clean)
    expected = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:50]
    got = sorted(words.top_words(spark, root).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.word, r.number) for r in got] == [(k + 1, *c) for k, c in enumerate(expected)]


def test_repository_stream_and_its_owners(spark):
    root = data_dir(ROOT)
    expected = repositories(root)
    rows = streams.repo_topic_stream(spark, root).collect()
    assert {(r.partition, r.offset): r.asDict() for r in rows} == {
        key: {"op": "+I", "partition": key[0], "offset": key[1], **record} for key, record in expected.items()}
    owners = {}
    for time, record in current_profiles(root):
        if record["Login"] is not None:
            owners.setdefault(record["Login"], []).append((time, record["ID"], record))
    enriched = {}
    for key, repo in expected.items():
        owner = max(owners.get(repo["owner"], [(None, None, {})]), key=lambda o: o[:2])[2]
        enriched[key] = (repo["id"], repo["name"], repo["owner"], owner.get("ID"), owner.get("Name"),
                         owner.get("Followers"))
    got = streams.repo_owner_enrichment(spark, root).collect()
    assert {(r.partition, r.offset): tuple(r)[2:] for r in got} == enriched
    assert len(got) == len(enriched) and any(row[3] for row in enriched.values())


def test_profile_summary(spark):
    root = data_dir(ROOT)
    bands = {}
    for _, record in current_profiles(root):
        n = record["Public_Repos"]
        band = "unknown" if n is None else "0" if n == 0 else "1-9" if n < 10 else "10-99" if n < 100 else "100+"
        bands.setdefault(band, []).append(record["Followers"])
    expected = {}
    for band, followers in bands.items():
        known = [f for f in followers if f is not None]
        expected[band] = (len(followers), sum(known), sum(known) / len(known) if known else None,
                          max(known, default=None))
    got = {r.bucket: tuple(r)[1:] for r in streams.profile_summary_by_repos(spark, root).collect()}
    assert got == expected
