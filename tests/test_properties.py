"""Property tests: publishing then decoding round-trips, counts add up,
deduplication is idempotent.  Each example builds its own small rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard.operators.keyed import first_by_key
from feedyard.schemas import PROFILE_WIRE_FIELDS, PROFILE_WIRE_NAMES
from feedyard.sinks.topic import json_messages
from feedyard.sources.topics import decode

INT32 = st.integers(-(2 ** 31), 2 ** 31 - 1)
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
PROFILE = st.tuples(st.integers(-(2 ** 63), 2 ** 63 - 1), TEXT, st.none() | TEXT, TEXT,
                    INT32, INT32, INT32, st.none() | INT32)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(PROFILE, min_size=1, max_size=20))
def test_publish_then_decode_round_trips(spark, records):
    df = spark.createDataFrame(records, ", ".join(f"`{n}` {k}" for n, k in PROFILE_WIRE_FIELDS))
    messages = json_messages(df, PROFILE_WIRE_NAMES).select(
        F.col("value").cast("binary").alias("value"), F.lit("gh.profiles").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"))
    decoded = decode(messages, PROFILE_WIRE_FIELDS)
    assert decoded.where("corrupt").count() == 0
    back = sorted(map(tuple, decoded.select(*PROFILE_WIRE_NAMES).collect()), key=repr)
    assert back == sorted(map(tuple, records), key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(0, 9)),
                min_size=1, max_size=40))
def test_first_by_key_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k int, ts int, v int")
    once = first_by_key(df, ["k"], ["ts", "v"])
    twice = first_by_key(once, ["k"], ["ts", "v"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    expected = {}
    for k, ts, v in rows:
        if k not in expected or (ts, v) < expected[k]:
            expected[k] = (ts, v)
    assert {r["k"]: (r["ts"], r["v"]) for r in once.collect()} == expected


@SETTINGS
@given(st.lists(st.text(alphabet="ab RT@0w.:/é", max_size=30), min_size=1, max_size=15))
def test_word_counts_sum_to_kept_words(spark, texts):
    from feedyard.streaming.word_count import counted_words
    from feedyard.functions.text import clean_text
    df = spark.createDataFrame([(t, False) for t in texts], "tweet string, corrupt boolean")
    stops = spark.createDataFrame([("a", "en"), ("url", "en")], "word string, lang string")
    kept = counted_words(df, "tweet", clean_text, stops)
    counts = kept.groupBy("word").count()
    assert counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0] == kept.count()
    assert kept.where(F.col("word").isin("a", "url") | ~F.col("word").rlike("^[a-z1-9]+$")) \
               .count() == 0
