"""Recovered profile messages against a plain-Python reading.  All messages in
``MADE_UP`` are invented for the tests."""

import ast
import json

from feedyard.plans.recovery import profile_message_recovery
from feedyard.schemas import PROFILE_NAMINGS, PROFILE_WIRE_FIELDS, PROFILE_WIRE_NAMES, TOPIC_ROW
from feedyard.sources.topics import TopicSource, decode_profiles, read_topics
from tests import brute
from tests.conftest import data_dir

VALUES = [7, "l", None, "u", 1, 2, "3", 4]


def written(style, values=VALUES, **more):
    return dict(zip(PROFILE_NAMINGS[style], values), **more)


MADE_UP = {
    json.dumps(written("spaced")): None,  # the typed reader finds its first three fields
    json.dumps(written("spaced", ID=None, Login=None, id=8)): None,
    json.dumps(written("api", extra=[1])): "api",
    " " + str(written("wire")) + " ": "wire",
    str(written("spaced", id=5)): "spaced",
    json.dumps({**written("spaced"), "Login": 5}): None,
    str({**written("api"), **written("spaced")}): "spaced",
    str(written("wire", [2 ** 63 - 1, "é\xa0'", "None", "", 0, 0, -1, 0])): "wire",
    json.dumps(written("api", [None, *VALUES[1:]])): None,
    json.dumps(written("api", ["x", *VALUES[1:]])): None,
    str(written("wire", [7, 8, *VALUES[2:]])): None,
    str(written("wire", [7, "\ud800", *VALUES[2:]])): None,
    str(written("wire", [2 ** 63, *VALUES[1:]])): None,
    str(written("api", [True, *VALUES[1:]])): None,
    json.dumps(dict(list(written("api").items())[:7])): None,
    "{'ID': 1": None, "[1]": None, "{}": None, "": None, "__import__('os')": None,
    json.dumps(written("wire")): None,  # the typed reader has it already
}


def by_plain_python(value):
    """(style, fields) of a message that the typed reader loses, or None."""
    fields, corrupt = brute.decode(value, PROFILE_WIRE_FIELDS)
    if value is None or not corrupt and any(v is not None for v in fields.values()):
        return None
    text = value.decode("utf-8", "replace").strip(" ")
    try:
        record = json.loads(text)
    except ValueError:
        try:
            record = ast.literal_eval(text)
        except (ValueError, SyntaxError, TypeError):
            return None
    if not isinstance(record, dict):
        return None
    for style in ("wire", "spaced", "api"):
        names = PROFILE_NAMINGS[style]
        if set(names) <= set(record):
            renamed = {wire: record[name] for wire, name in zip(PROFILE_WIRE_NAMES, names)}
            fields, corrupt = brute.decode(json.dumps(renamed).encode(), PROFILE_WIRE_FIELDS)
            return None if corrupt or fields["ID"] is None else (style, tuple(fields.values()))
    return None


def topic(spark, root, messages):
    rows = [(None, m, "gh.profiles", 0, k, None, 0) for k, m in enumerate(messages)]
    spark.createDataFrame(rows, TOPIC_ROW).write.parquet(f"{root}/topic_messages.parquet")


def test_each_style_and_hopeless_messages(spark, folder):
    texts = [t.encode("utf-8", "replace") for t in MADE_UP]
    topic(spark, folder, [*texts, None])
    got = {r.offset: r.style for r in profile_message_recovery(spark, folder, f"{folder}/job").collect()}
    assert got == {k: style for k, style in enumerate(MADE_UP.values()) if style}


def test_given_messages_equal_plain_python(spark, folder):
    root = data_dir("sf0.01")
    messages = [m for m in brute.table(root, "topic_messages") if m["topic"] == "gh.profiles"]
    expected = {(m["partition"], m["offset"]): found for m in messages
                if (found := by_plain_python(m["value"]))}
    rows = profile_message_recovery(spark, root, f"{folder}/job")
    assert {(r.partition, r.offset): (r.style, tuple(r)[3:]) for r in rows.collect()} == expected
    assert {style for style, _ in expected.values()} >= {"api"} and len(expected) > 10
    again = decode_profiles(read_topics(spark, TopicSource(path=f"{folder}/job/topic"), ["gh.profiles"]))
    assert sorted(tuple(r) for r in again.where("not corrupt").selectExpr("ID", "Login").collect()) == \
        sorted(fields[:2] for _, fields in expected.values())
    held = spark.read.parquet(f"{folder}/job/quarantine")
    assert held.join(rows, ["partition", "offset"]).count() == 0 < held.count()
