"""Values at the edge of what counts as one number, one JSON value or one literal.
All lines and messages here are made up for the tests."""

import glob

import pytest
from pyspark.sql import functions as F

from feedyard.functions.delimited import number_ok, typed_columns
from feedyard.functions.json import INTEGER_TEXT, strict_json
from feedyard.functions.literals import parse_profile_line
from feedyard.functions.text import legacy_clean_text
from feedyard.plans import topics, warehouse
from feedyard.schemas import PROFILE_SPACED_NAMES, TOPIC_ROW, WAREHOUSE_COLUMNS, WAREHOUSE_NAMES, ddl
from feedyard.sinks.topic import publish
from feedyard.sinks.warehouse import read_csv, write_csv
from feedyard.sources.topics import TopicSource, decode, stream_topics
from feedyard.streaming.jobs import run_append_stream


def test_a_line_end_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("12\n",), ("4\r",), (" 5",)], "x string")
    assert [r[0] for r in df.select(F.col("x").rlike(INTEGER_TEXT)).collect()] == \
        [True, True, False, False, False]
    assert [r[0] for r in df.select(number_ok(F.col("x"), "int")).collect()] == \
        [True, True, False, False, False]
    fields = F.array(*[F.col("x")] * 8)
    assert [r.id for r in df.select(*typed_columns(fields)).collect()] == [12, -3, None, None, None]


@pytest.mark.parametrize("text,value", [
    ('{"a":1,"a":2}', '{"a":2}'), ("98765432109876543210987654321098765432", "same"),
    ("[98765432109876543210987654321098765432]", "same"), ("1,2", None), ("1],[2", None),
    ("{} {}", None), ("1]", None), ("", None), (None, None), ("null", "null")])
def test_exactly_one_json_value(spark, text, value):
    df = spark.createDataFrame([(text,)], "x string")
    got = df.select(F.to_json(strict_json(F.col("x")))).first()[0]
    assert got == (text if value == "same" else value)


WIRE = "{'ID': 1, 'Login': 'a', 'Name': %s, 'HTML_URL': 'u', 'Public_Repos': 2, " \
       "'Public_Gists': 3, 'Followers': 4, 'Following': 5}"


@pytest.mark.parametrize("line,name", [
    (WIRE % "'x'", "x"), ("  " + WIRE % "None" + " ", None), (WIRE % "'😀'", "😀"),
    (WIRE % r"'caf\xe9 \' \t'", "café ' \t"), (WIRE % r"'\ud83d'", Ellipsis),
    (WIRE % "'x'" + " # comment", Ellipsis), (WIRE % "'x'" + " {}", Ellipsis),
    ((WIRE % '"x"').replace("'", '"'), "x"), (WIRE % "1.5", Ellipsis), ("{", Ellipsis)])
def test_archive_lines(spark, line, name):
    expected = None if name is Ellipsis else (1, "a", name, "u", 2, 3, 4, 5)
    assert parse_profile_line(line) == expected
    lines = spark.createDataFrame([(line,)], "line string")
    row = warehouse.parsed_lines(lines).first()
    assert (row.accepted, row.name) == (expected is not None, expected and expected[2])


def test_half_a_surrogate_pair_does_not_stop_the_legacy_cleaning(spark):
    df = spark.createDataFrame([("xxab\\ud83d cdx",)], "x string")
    assert df.select(legacy_clean_text(F.col("x"))).first()[0] == "ab cd"


def test_corrupt_messages_are_quarantined_as_received(spark, folder):
    rows = [(None, b'{"ID":"7\\n"}', "gh.profiles", 0, 0), (None, b'{"ID":7}', "gh.profiles", 0, 1),
            (None, None, "gh.profiles", 1, 0), (None, b"\xff", "gh.profiles", 1, 1)]
    now = spark.sql("select timestamp'2026-05-01 00:00:00'").first()[0]
    messages = spark.createDataFrame([(*r, now, 0) for r in rows], TOPIC_ROW)
    messages.write.parquet(f"{folder}/topic_messages.parquet")
    decoded = topics.decode_profile_messages(spark, folder, f"{folder}/job")
    assert {(r.partition, r.offset, r.corrupt) for r in decoded.collect()} == \
        {(0, 0, True), (0, 1, False), (1, 0, True), (1, 1, True)}
    kept = spark.read.parquet(f"{folder}/job/quarantine").collect()
    assert {(r.topic, r.partition, r.offset, r.value and bytes(r.value)) for r in kept} == \
        {(t, p, o, v) for _, v, t, p, o in rows if o != 1 or p != 0}


def test_csv_files_hold_exactly_the_formatted_lines(spark, folder):
    names = [None, "a,b", 'q"u', "line\nfeed", "c\rr", " pad ", "#x", "\\b", '\\"b', "t\tab", "\r\n", "é'"]
    df = spark.createDataFrame([(k, "l", n, "u", 1, 2, 3, 4) for k, n in enumerate(names)],
                               ddl(WAREHOUSE_COLUMNS)).coalesce(1)
    write_csv(df, PROFILE_SPACED_NAMES, f"{folder}/csv")
    with open(glob.glob(f"{folder}/csv/*.csv")[0], encoding="utf-8", newline="") as file:
        text = file.read()
    lines = [r.line for r in warehouse.profile_csv_lines(df).collect()]
    assert text == "\n".join([",".join(PROFILE_SPACED_NAMES), *lines, ""])
    assert lines[1:4] == ['1,l,"a,b",u,1,2,3,4', '2,l,"q""u",u,1,2,3,4', '3,l,"line\nfeed",u,1,2,3,4']
    back = read_csv(spark, f"{folder}/csv", PROFILE_SPACED_NAMES).toDF(*WAREHOUSE_NAMES)
    assert [r.line for r in warehouse.profile_csv_lines(back).collect()] == lines


def test_published_messages_can_be_streamed_again(spark, folder):
    rows = spark.createDataFrame([("é", 1), (None, 2)], "a string, b int")
    source = TopicSource(path=f"{folder}/topic")
    for _ in range(2):
        publish(rows, ["a", "b"], source, "t")
    run_append_stream(stream_topics(spark, source, ["t"]), f"{folder}/job")
    sent = spark.read.parquet(f"{folder}/job/rows").collect()
    assert sorted(bytes(r.value).decode() for r in sent) == ['{"a":"é","b":1}'] * 2 + ['{"a":null,"b":2}'] * 2
    assert {r.key for r in sent} == {None}


def test_large_ids_survive_beside_rejected_lines(spark):
    line = ("{'ID': %d, 'Login': 'a', 'Name': None, 'HTML URL': 'u', 'Public Repos': 1, "
            "'Public Gists': 2, 'Followers': 3, 'Following': 4}")
    ids = [2 ** 63 - 1, 9007199254740993, -(2 ** 63)]
    lines = spark.createDataFrame([(line % i,) for i in ids] + [("junk",), (None,), (line % 2 ** 63,)], "line string")
    rows = warehouse.parsed_lines(lines.coalesce(1)).where("accepted").collect()
    assert sorted(r.id for r in rows) == sorted(ids)


def test_only_some_topics_repair_invalid_bytes(spark):
    rows = [(b'{"name": "a\xff"}', 0), (b'{"name": "b"}', 1)]
    messages = spark.createDataFrame(rows, "value binary, offset bigint").selectExpr(
        "*", "'t' as topic", "0 as partition", "current_timestamp() as timestamp")
    found = {r.offset: (r.name, r.corrupt) for r in decode(messages, [("name", "string")]).collect()}
    assert found == {0: ("a\ufffd", False), 1: ("b", False)}
    found = decode(messages, [("name", "string")], repair=False).collect()
    assert {r.offset: (r.name, r.corrupt) for r in found} == {0: (None, True), 1: ("b", False)}


def test_the_legacy_cut_counts_halves_of_characters(spark):
    df = spark.createDataFrame([("\\ud83d\\ude00abcdef",)], "x string")  # as written, with backslashes
    assert df.select(legacy_clean_text(F.col("x"))).first()[0] == "abcde"
