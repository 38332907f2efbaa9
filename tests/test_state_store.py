"""Jobs with keyed state run in a session that has Spark's default state store."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event, Thread

import pytest
from pyspark.sql.streaming import StreamingQuery

from feedyard.plans.feeds import live_profile_feed
from feedyard.plans.live import live_index_delivery
from feedyard.plans.posts import raw_posts
from feedyard.plans.streams import post_stream_dedup
from feedyard.plans.words import word_count_batch, word_count_changelog
from feedyard.session import RECOMMENDED_CONF, STATE_STORE, keyed_state
from tests.conftest import data_dir
from tests.test_live_index import held, stand_in

DEFAULT = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


@pytest.fixture
def plain(spark):
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DEFAULT)
    yield spark
    assert spark.conf.get(STATE_STORE) == DEFAULT  # the session's own choice stays
    spark.conf.set(STATE_STORE, before)


@pytest.fixture
def shared(plain, monkeypatch):
    """The same session, whose own choice also holds for other jobs while one runs."""
    wait = StreamingQuery.awaitTermination

    def awaited(query):
        assert plain.conf.get(STATE_STORE) == DEFAULT
        return wait(query)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", awaited)
    return plain


def test_jobs_side_by_side_start_with_keyed_state(plain):
    inside, left, found = Event(), Event(), []

    def other():
        with keyed_state(plain):
            inside.set()
            left.wait(10)
            found.append(plain.conf.get(STATE_STORE))

    job = Thread(target=other)
    with keyed_state(plain):
        job.start()
        inside.wait(1)
    left.set()
    job.join()
    assert found == [RECOMMENDED_CONF[STATE_STORE]]


def test_live_index_delivery(shared, folder):
    with ThreadPoolExecutor() as pool:  # as beside other jobs
        pool.submit(live_index_delivery, shared, data_dir("sf0.001"), stand_in(f"{folder}/index"),
                    f"{folder}/job").result()
    assert {index for index, _ in held(f"{folder}/index")[0]} == {"profiles", "posts", "word-count"}


def test_live_profile_feed(shared, folder):
    rows = live_profile_feed(shared, data_dir("sf0.001"), folder)
    assert rows.count() == rows.select("repo_id").distinct().count() > 50


def test_post_stream_dedup(shared, folder):
    root = data_dir("sf0.001")
    rows = post_stream_dedup(shared, root, folder)
    assert rows.count() == raw_posts(shared, root).select("id_str").distinct().count()


def test_word_count_changelog(shared, folder):
    root = data_dir("sf0.001")
    changes = word_count_changelog(shared, root, folder)
    assert sorted(changes.select("word", "number").collect()) == sorted(word_count_batch(shared, root).collect())
