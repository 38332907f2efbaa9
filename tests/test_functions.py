"""Column functions on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from feedyard.functions.json import strict_json, utf8_text
from feedyard.functions.literals import parse_profile_line
from feedyard.functions.text import (clean_text, legacy_clean_text, mentions_music,
                                     strip_punctuation, whitespace_tokens)

CLEAN_CASES = [
    ("RT @kai_9: Tonight!! www.x.org/a café 2026", "user tonight url caf 2 26"),
    ("https://github.com/alice", "url"),
    ("RT @bob: Love this music https://t.co/x1 2020!", "user love this music url 2 2"),
    ("b'Hello World'", "b hello world"),
    ("xxSTART PARTY 100x", "xxsta pay 1 x"),
    ("éabc!", "abc"),
    ("xxhttp://a.b/àb cx", "xxurl cx"),
    ("xxmail a@b.org nowx", "xxmail auser nowx"),
    ("tab\there　ideographic nbsp", "tab hereideographicnbsp"),
    ("", ""),
    (None, None),
]


def _one(spark, value, expr, kind="string"):
    df = spark.createDataFrame([(value,)], f"x {kind}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("text,expected", CLEAN_CASES)
def test_clean_text(spark, text, expected):
    assert _one(spark, text, clean_text) == expected


@pytest.mark.parametrize("text,expected", [
    ("https://github.com/alice", "tps github com alic"),
    ("https://code.example.test/ab12", "tps code example test ab1"),
    ("xxcaf\\xe9 noirx", "caf noir"),
    ("xxbad \\x4 escapex", "bad x4 escape"),
    ("abc", ""),
])
def test_legacy_clean_text(spark, text, expected):
    assert _one(spark, text, legacy_clean_text) == expected


def test_tokens_and_punctuation(spark):
    text = "  RT\t@bob: hi　there!! (x) \x1c end  "
    tokens = _one(spark, text, whitespace_tokens)
    assert tokens == ["RT", "@bob:", "hi", "there!!", "(x)", "end"]
    assert _one(spark, "a-b_c¿d!", strip_punctuation) == "abc¿d"
    assert _one(spark, "   ", whitespace_tokens) == []


@pytest.mark.parametrize("text,hit", [
    ("#music", True), ("(music)", True), ("Music's", True), ("MUSIC", True),
    ("musical", False), ("émusic", False), ("music_x", False), ("a music2", False),
    (None, False),
])
def test_music_word(spark, text, hit):
    assert _one(spark, text, mentions_music) is hit


@pytest.mark.parametrize("text,valid", [
    ('{"a":1}', True), ("{'a':1}", False), ("null", True), ("[]", True), ('"s"', True),
    ('{"a":1} x', False), ("1]", False), ("1,0],[0", False), ('{"a":1},{"b":2}', False),
    ('{"a":NaN}', False), ("", False), ("  12  ", True), ('{"a":01}', False), (None, False),
])
def test_strict_json(spark, text, valid):
    df = spark.createDataFrame([(text,)], "x string")
    got = df.select(strict_json(F.col("x")).isNotNull().alias("ok")).first()["ok"]
    assert got is valid


def test_utf8_repair(spark):
    # Deliberately invalid UTF-8 byte sequences, made up for this test.
    samples = [b"ab\xffcd", b"\xe2\x82", b"\xf0\x9f\x8e\xb5", b"caf\xe9", b"\xed\xa0\x80", b""]
    df = spark.createDataFrame([(bytearray(b),) for b in samples], "v binary")
    got = [r["t"] for r in df.select(utf8_text(F.col("v")).alias("t")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in samples]


@pytest.mark.parametrize("line,expected", [
    ("{'ID': 7, 'Login': 'alice', 'Name': None, 'HTML URL': 'https://e.test/alice', "
     "'Public Repos': 3, 'Public Gists': 0, 'Followers': 12, 'Following': 1}",
     (7, "alice", None, "https://e.test/alice", 3, 0, 12, 1)),
    ("{'ID': 8, 'Login': 'b', 'Name': \"O'Neil\", 'HTML URL': 'u', 'Public Repos': 0, "
     "'Public Gists': 0, 'Followers': 0, 'Following': 0}", (8, "b", "O'Neil", "u", 0, 0, 0, 0)),
    ("{'ID': 9, 'Login': 'c', 'Name': 'x: None, y', 'HTML URL': 'u', 'Public Repos': 1, "
     "'Public Gists': 2, 'Followers': 3, 'Following': 4}", (9, "c", "x: None, y", "u", 1, 2, 3, 4)),
    ("{'ID': 10, 'Login': 'd', 'Name': 'a\\'b\"c\\xa0\\t', 'HTML URL': 'u', 'Public Repos': 1, "
     "'Public Gists': 2, 'Followers': 3, 'Following': 4}",
     (10, "d", "a'b\"c\xa0\t", "u", 1, 2, 3, 4)),
    ('{"ID": 11, "Login": "e", "Name": null, "HTML_URL": "u", "Public_Repos": 1, '
     '"Public_Gists": 2, "Followers": 3, "Following": 4}', (11, "e", None, "u", 1, 2, 3, 4)),
    ("  {'ID': 12, 'Login': 'f', 'Name': 'None', 'HTML_URL': 'u', 'Public_Repos': 1, "
     "'Public_Gists': 2, 'Followers': 3, 'Following': 4}  ", (12, "f", "None", "u", 1, 2, 3, 4)),
    ("{'ID': 13, 'Login': 'g', 'Name': 'n', 'HTML URL': 'u', 'Public Repos': True, "
     "'Public Gists': 2, 'Followers': 3, 'Following': 4}", None),
    ("{'ID': 14, 'Login': 'h', 'Name': 'n', 'HTML URL': 'u', 'Public Repos': 1, "
     "'Public Gists': 2, 'Followers': 3000000000, 'Following': 4}", None),
    ("{'ID': 15, 'Login': 'i', 'Name': 'n', 'HTML_URL': 'u', 'Public Repos': 1, "
     "'Public Gists': 2, 'Followers': 3, 'Following': 4}", None),
    ("{'ID': 16, 'Login': 'j', 'Name': 'n', 'HTML URL': 'u', 'Public Repos': 1, "
     "'Public Gists': 2, 'Followers': 3, 'Following': 4", None),
    ("", None),
    ("not a record", None),
])
def test_profile_line_parser(line, expected):
    assert parse_profile_line(line) == expected
