import hashlib
import random

from pyspark.sql import functions as F

from feedyard.llm import fixity
from feedyard.llm.fixity import audit, warc_record

SCHEMA = "file string, offset bigint, content binary"


def archive(files=4, records=60):
    rng = random.Random(1)
    rows = []
    for f in range(files):
        offset = 0
        for _ in range(records):
            content = rng.randbytes(rng.randint(0, 900))
            rows.append((f"f{f}", offset, content))
            offset += len(content) + 1
    return rows


def findings(df):
    return {(r.file, r.offset, r.finding) for r in df.collect()}


def test_every_damaged_record_is_found_and_no_other(spark, monkeypatch):
    monkeypatch.setattr(fixity, "LEAF_BYTES", 512)
    monkeypatch.setattr(fixity, "FANOUT", 4)
    ours, rng = archive(), random.Random(2)
    theirs, expected = [], set()
    for file, offset, content in ours:
        fate = rng.random()
        if fate < 0.03:
            expected.add((file, offset, "missing"))
        elif fate < 0.06:
            theirs.append((file, offset, content + b"x"))
            expected.add((file, offset, "altered"))
        else:
            theirs.append((file, offset, content))
    theirs.append(("f9", 0, b"new"))
    expected.add(("f9", 0, "added"))
    rng.shuffle(theirs)
    a, b = spark.createDataFrame(ours, SCHEMA), spark.createDataFrame(theirs, SCHEMA)
    assert findings(audit(a, b)) == expected
    assert findings(audit(a, a)) == set()


def test_missing_values_repeats_and_empty_replicas(spark):
    rows = [(None, None, None), ("a", 0, b"1"), ("a", 0, b"1"), ("a", 5, None)]
    a = spark.createDataFrame(rows, SCHEMA)
    assert findings(audit(a, a.repartition(3))) == set()
    assert findings(audit(a, a.limit(0))) == {("", None, "missing"), ("a", 0, "missing"),
                                              ("a", 5, "missing")}
    once = spark.createDataFrame(rows[:2] + rows[3:], SCHEMA)
    assert findings(audit(a, once)) == {("a", 0, "altered")}


def test_a_record_states_its_length(spark):
    page = spark.createDataFrame([("http://a.example/", "<p>é</p>")], "uri string, html string")
    raw = page.select(warc_record("response", F.col("uri"), F.lit("2026-01-01T00:00:00Z"),
                                  F.col("html"))).first()[0]
    head, _, block = bytes(raw).partition(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.0\r\nWARC-Type: response\r\n")
    assert b"Content-Length: 9" in head and block == "<p>é</p>\r\n\r\n".encode()
    assert hashlib.sha256("http://a.example/ <p>é</p>".encode()).hexdigest().encode() in head
