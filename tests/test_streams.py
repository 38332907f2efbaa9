"""Streaming jobs: results equal the batch result across several
micro-batches and restarts, and rerunning without new input changes nothing."""

from pyspark.sql import functions as F

from feedyard.functions.text import clean_text
from feedyard.plans import streams, topics, words
from feedyard.plans.posts import post_upsert_batch
from feedyard.schemas import POST_TOPIC, POST_WIRE_FIELDS, PROFILE_TOPIC, PROFILE_WIRE_FIELDS
from feedyard.sinks.merge import MergeTable
from feedyard.sources.topics import TopicSource, decode, stream_topics
from feedyard.streaming import jobs
from feedyard.streaming.word_count import read_counts, run_word_count
from feedyard.tables import read_table, table_path
from tests.conftest import data_dir

ROOT = "sf0.01"


def _landings(spark, root, name, pieces):
    """The table cut into pieces (each a list of predicates), in landing order."""
    df = read_table(spark, root, name)
    return [df.where(p) for p in pieces]


TOPIC_PIECES = ["partition <= 1", "partition BETWEEN 2 AND 3", "partition >= 4"]


def _run_in_pieces(spark, root, folder, run, name="topic_messages", pieces=TOPIC_PIECES):
    path = f"{folder}/input"
    for piece in _landings(spark, root, name, pieces):
        piece.write.mode("append").parquet(path)
        run(path)
    run(path)  # a restart with nothing new
    return path


def test_word_count_across_restarts(spark, folder):
    root = data_dir(ROOT)
    stops = read_table(spark, root, "stop_words")
    _run_in_pieces(spark, root, folder, lambda path: run_word_count(
        spark, TopicSource(path=path), POST_TOPIC, POST_WIRE_FIELDS, "tweet", clean_text, stops,
        f"{folder}/job", "word-count"))
    got = {r["word"]: r["number"] for r in read_counts(spark, f"{folder}/job").collect()}
    expected = {r["word"]: r["number"] for r in words.word_count_batch(spark, root).collect()}
    assert got == expected


def test_changelog_across_restarts(spark, folder):
    """Each change starts from the count that the one before it left, over all batches."""
    root = data_dir(ROOT)
    path = _run_in_pieces(spark, root, folder, lambda path: words.word_count_changelog(
        spark, root, f"{folder}/job", TopicSource(path=path)))
    changes = words.word_count_changelog(spark, root, f"{folder}/job", TopicSource(path=path))
    history = {}
    for r in sorted(changes.collect(), key=lambda r: (r.batch, r.seq)):
        history.setdefault(r.word, []).append((r.op, r.number))
    for steps in history.values():
        assert [op for op, _ in steps] == ["+I"] + ["-U", "+U"] * (len(steps) // 2)
        assert all(old == before for (_, before), (_, old) in zip(steps[::2], steps[1::2]))
        assert all(new > old for (_, old), (_, new) in zip(steps[1::2], steps[2::2]))
    assert any(len(steps) > 1 for steps in history.values())
    expected = {r["word"]: r["number"] for r in words.word_count_batch(spark, root).collect()}
    assert {word: steps[-1][1] for word, steps in history.items()} == expected


def test_index_and_archive_streams_across_restarts(spark, folder):
    root = data_dir(ROOT)

    def run(path):
        source = TopicSource(path=path)
        jobs.run_index_stream(spark, source, PROFILE_TOPIC, PROFILE_WIRE_FIELDS, "profiles",
                              f"{folder}/index")
        jobs.run_topic_archive(spark, source, PROFILE_TOPIC, f"{folder}/archive")

    _run_in_pieces(spark, root, folder, run)
    decoded = topics.decode_profile_messages(spark, root)
    expected_ids = {f"gh.profiles/{r['partition']}/{r['offset']}"
                    for r in decoded.where("NOT corrupt").collect()}
    docs = jobs.read_index(spark, f"{folder}/index", PROFILE_WIRE_FIELDS)
    assert docs.count() == len(expected_ids)
    assert {r["doc_id"] for r in docs.collect()} == expected_ids
    archive = jobs.read_archive(spark, f"{folder}/archive")
    messages = read_table(spark, root, "topic_messages").where(f"topic = '{PROFILE_TOPIC}'")
    assert archive.count() == messages.count()
    assert archive.select("partition", "offset").distinct().count() == messages.count()


def test_profile_upsert_merges_like_one_batch(spark, folder):
    root = data_dir(ROOT)

    path = _run_in_pieces(spark, root, folder, lambda path: streams.merge_profiles(
        spark, TopicSource(path=path), f"{folder}/job"))
    merged = streams.merge_profiles(spark, TopicSource(path=path), f"{folder}/job")
    got = {r["ID"]: (r["Followers"], r["messages"]) for r in merged.collect()}
    once = topics.profile_upsert_batch(topics.valid_profiles(spark, root))
    assert got == {r["ID"]: (r["Followers"], r["messages"]) for r in once.collect()}


POST_PIECES = ["fetched_at >= TIMESTAMP'2026-05-15'", "fetched_at < TIMESTAMP'2026-05-15'"]


def test_post_upsert_and_first_landing_in_any_order(spark, folder):
    root = data_dir(ROOT)
    schema = read_table(spark, root, "raw_posts").schema

    def run(path):
        streams.merge_posts(spark.readStream.schema(schema).parquet(path), f"{folder}/upsert")
        jobs.run_first_landing_stream(spark, path, schema, "id_str", "fetched_at",
                                      f"{folder}/first")

    path = _run_in_pieces(spark, root, folder, run, "raw_posts", POST_PIECES)
    merged = streams.merge_posts(spark.readStream.schema(schema).parquet(path), f"{folder}/upsert")
    expected = post_upsert_batch(read_table(spark, root, "raw_posts"))
    assert sorted(map(tuple, merged.select(*expected.columns).collect())) == \
        sorted(map(tuple, expected.collect()))
    first = jobs.read_first_landings(spark, f"{folder}/first", "id_str", "fetched_at")
    raw = read_table(spark, root, "raw_posts")
    mins = raw.groupBy("id_str").agg(F.min("fetched_at").alias("fetched_at"))
    assert {(r["id_str"], r["fetched_at"]) for r in first.collect()} == \
        {(r["id_str"], r["fetched_at"]) for r in mins.collect()}


def test_later_landings_never_reach_the_sink(spark, folder):
    """Landings in order over several batches: the sink holds each post once."""
    root = data_dir(ROOT)
    raw = read_table(spark, root, "raw_posts")
    pieces = ["fetched_at < TIMESTAMP'2026-05-10'", "fetched_at >= TIMESTAMP'2026-05-20'",
              "fetched_at >= TIMESTAMP'2026-05-10' AND fetched_at < TIMESTAMP'2026-05-20'"]
    ordered = [pieces[0], pieces[2], pieces[1]]
    _run_in_pieces(spark, root, folder, lambda path: jobs.run_first_landing_stream(
        spark, path, raw.schema, "id_str", "fetched_at", f"{folder}/job"), "raw_posts", ordered)
    sink = spark.read.parquet(f"{folder}/job/out")
    assert sink.count() == sink.select("id_str").distinct().count() == \
        raw.select("id_str").distinct().count()


def test_merging_in_any_order_and_again(spark, folder):
    rows = spark.createDataFrame([("a", 1, 0), ("a", 2, 0), ("b", 1, 1), ("a", 0, 2)], "k string, seq int, n int")
    table = MergeTable(folder, "k", ["seq"])
    for batch in (1, 2, 0, 2, 1):  # two batches are replayed
        table.absorb(rows.where(F.col("n") == batch).drop("n"), batch)
    assert {tuple(r) for r in table.read(spark, "rows").select("k", "seq", "rows").collect()} == \
        {("a", 2, 3), ("b", 1, 1)}


def test_windowed_words_over_several_batches(spark, folder):
    """Made-up posts: a repeated landing, one behind the watermark, open windows."""
    from datetime import datetime
    schema = "id_str string, created_at timestamp, full_text string"
    stops = spark.createDataFrame([("the", "en")], "word string, lang string")
    batches = [[("1", datetime(2026, 5, 1, 9, 10), "The apple"),
                ("2", datetime(2026, 5, 1, 9, 20), "apple pie")],
               [("1", datetime(2026, 5, 1, 9, 10), "The apple"),
                ("3", datetime(2026, 5, 1, 15, 0), "pie")],
               [("4", datetime(2026, 5, 1, 9, 30), "apple")]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        jobs.run_windowed_words(spark, f"{folder}/in", spark.read.parquet(f"{folder}/in").schema,
                                stops, f"{folder}/job")
    got = {(r.window_start.hour, r.word, r.number)
           for r in jobs.read_windowed_words(spark, f"{folder}/job").collect()}
    assert got == {(9, "apple", 2), (9, "pie", 1), (15, "pie", 1)}


def test_latest_start_skips_existing_messages(spark, folder):
    root = data_dir(ROOT)
    path = f"{folder}/topic"
    old, new = _landings(spark, root, "topic_messages",
                         ["partition <= 2", "partition > 2"])
    old.write.parquet(path)
    stream = stream_topics(spark, TopicSource(path=path), [PROFILE_TOPIC], start="latest",
                           marker=f"{folder}/marker")
    jobs.run_append_stream(stream, f"{folder}/job")
    new.write.mode("append").parquet(path)
    stream = stream_topics(spark, TopicSource(path=path), [PROFILE_TOPIC], start="latest",
                           marker=f"{folder}/marker")
    jobs.run_append_stream(stream, f"{folder}/job")
    got = jobs.read_appended(spark, f"{folder}/job")
    assert got.count() == new.where(f"topic = '{PROFILE_TOPIC}'").count()


def test_stream_source_reads_a_single_table_file(spark):
    root = data_dir(ROOT)
    assert table_path(root, "topic_messages").endswith(".parquet")


def test_sql_over_a_streaming_view(spark, folder):
    root = data_dir(ROOT)
    decoded = decode(stream_topics(spark, TopicSource(path=table_path(root, "topic_messages")),
                                   [PROFILE_TOPIC]), PROFILE_WIRE_FIELDS)
    decoded.createOrReplaceTempView("profile_stream")
    selected = spark.sql("SELECT partition, offset, Login FROM profile_stream WHERE NOT corrupt")
    jobs.run_append_stream(selected, f"{folder}/job")
    expected = topics.decode_profile_messages(spark, root).where("NOT corrupt").count()
    assert jobs.read_appended(spark, f"{folder}/job").count() == expected
