"""Delivery to a live index through a stand-in: a folder that keeps each request as a file
and answers as an index would.  It is a test double, no server."""

import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import Row

from feedyard.plans import topics, words
from feedyard.plans.live import live_index_delivery
from feedyard.sinks.live_index import deliver
from feedyard.sources.topics import TopicSource
from feedyard.tables import read_table
from tests.conftest import data_dir


def stand_in(folder, busy=0):
    """Keeps requests; the first ``busy`` answers to each task refuse every second document."""
    os.makedirs(folder, exist_ok=True)
    answers = Counter()

    def send(path, body):
        lines = body.splitlines()
        states = [429 if answers[path] < busy and k % 2 else 201 for k in range(len(lines) // 2)]
        answers[path] += 1
        with open(f"{folder}/{uuid.uuid4().hex}", "w", encoding="utf-8") as file:
            taken = [lines[2 * k:2 * k + 2] for k, state in enumerate(states) if state == 201]
            file.write("\n".join([path, *sum(taken, [])]))
        return {"items": [{"index": {"status": state}} for state in states]}
    return send


def held(folder):
    """Each index's documents, the highest version of each; and the refreshed indexes."""
    found, refreshed = {}, set()
    for name in os.listdir(folder):
        with open(f"{folder}/{name}", encoding="utf-8") as file:
            path, *lines = file.read().split("\n")
        refreshed |= {path.split("/")[0]} if path.endswith("/_refresh") else set()
        for action, source in zip(lines[::2], lines[1::2]):
            action = json.loads(action)["index"]
            key = (action["_index"], action["_id"])
            if action["version"] >= found.get(key, (0,))[0]:
                found[key] = (action["version"], json.loads(source))
    return {key: source for key, (_, source) in found.items()}, refreshed


def test_topics_reach_the_index_over_two_runs(spark, folder):
    root, path = data_dir("sf0.01"), f"{folder}/topic"
    messages = read_table(spark, root, "topic_messages")
    for part in ("partition <= 1", "partition > 1"):
        messages.where(part).write.mode("append").parquet(path)
        live_index_delivery(spark, root, stand_in(f"{folder}/index", busy=1), f"{folder}/job",
                            TopicSource(path=path), pause=0.01)
    documents, refreshed = held(f"{folder}/index")
    assert refreshed == {"profiles", "posts", "word-count"}
    counts = {doc["word"]: doc["number"] for (index, _), doc in documents.items() if index == "word-count"}
    assert counts == {r.word: r.number for r in words.word_count_batch(spark, root).collect()}
    profiles = {r: doc for (index, r), doc in documents.items() if index == "profiles"}
    expected = topics.decode_profile_messages(spark, root).where("not corrupt").collect()
    assert {k: doc["Login"] for k, doc in profiles.items()} == \
        {f"gh.profiles/{r.partition}/{r.offset}": r.Login for r in expected}
    before = len(os.listdir(f"{folder}/index"))
    live_index_delivery(spark, root, stand_in(f"{folder}/index"), f"{folder}/job", TopicSource(path=path))
    assert len(os.listdir(f"{folder}/index")) == before  # nothing new, nothing sent


DOCUMENTS = [Row(index_name="i", id=str(k), version=1, source="{}") for k in range(4)]


def answers(*states):
    """A transport that gives these answers in turn and notes the ids it was sent."""
    sent, states = [], list(states)

    def send(path, body):
        ids = [json.loads(line)["index"]["_id"] for line in body.splitlines()[::2]]
        sent.append("".join(ids))
        now = states.pop(0)
        if now is None:
            raise ConnectionError
        return {"items": [{"index": {"status": s}} for s in now]}
    return send, sent


def test_only_what_the_index_could_not_take_is_sent_again():
    send, sent = answers(None, [201, 429, 409, 503], [503, 200], [201])
    deliver(DOCUMENTS, send, pause=0)
    assert sent == ["0123", "0123", "13", "1"]


def test_a_refused_document_and_an_index_that_stays_busy_fail():
    with pytest.raises(ValueError, match="refused 1 documents"):
        deliver(DOCUMENTS, answers([201, 400, 201, 201])[0], pause=0)
    with pytest.raises(TimeoutError):
        deliver(DOCUMENTS, answers(*[None] * 3)[0], attempts=3, pause=0)
