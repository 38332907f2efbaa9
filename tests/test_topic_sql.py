"""SQL over streaming topics, over several batches and restarts."""

import unicodedata
from collections import Counter

from feedyard.plans.topic_sql import hashtags, topic_sql
from feedyard.plans.words import plain_words
from feedyard.sources.topics import TopicSource
from feedyard.tables import read_table
from tests import brute
from tests.conftest import data_dir


def tags(text):
    """One character at a time; letters L, marks M, numbers N and '_'."""
    found, k = [], 0
    while k < len(text):
        kinds = [unicodedata.category(c)[0] if c != "_" else "L" for c in text[k + 1:k + 2]]
        if text[k] == "#" and kinds and kinds[0] in "LN":
            end = k + 1
            while end < len(text) and (text[end] == "_" or unicodedata.category(text[end])[0] in "LMN"):
                end += 1
            found.append(text[k + 1:end].lower())
            k = end
        else:
            k += 1
    return found


def posts(root):
    for m in brute.table(root, "topic_messages"):
        record, corrupt = brute.decode(m["value"], brute.POST)
        if m["topic"] == "social.posts" and not corrupt:
            yield record


def in_two_batches(spark, root, folder, **query):
    messages = read_table(spark, root, "topic_messages")
    for part in ("partition <= 1", "partition > 1", "false"):
        messages.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        rows = topic_sql(spark, root, f"{folder}/job", source=TopicSource(path=f"{folder}/topic"), **query)
    return rows


def test_tags_with_their_reach(spark, folder):
    root = data_dir("sf0.01")
    uses, reach = Counter(), {}
    for post in posts(root):
        for tag in tags(post["tweet"] or ""):
            uses[tag] += 1
            reach[tag] = max(reach.get(tag) or 0, post["followers_count"] or 0) if post["followers_count"] is not None \
                else reach.get(tag)
    found = {r.tag: (r.uses, r.reach) for r in in_two_batches(spark, root, folder).collect()}
    assert found == {tag: (n, reach[tag]) for tag, n in uses.items()} != {}


def test_rows_of_a_plain_selection_are_only_added(spark, folder):
    root = data_dir("sf0.001")
    rows = in_two_batches(
        spark, root, folder, keys=(), query="SELECT lang, w.word FROM posts, LATERAL own_words(tweet) w",
        functions={"own_words": (lambda text: plain_words({"text": text}), "word string")})
    expected = Counter((p["lang"], w) for p in posts(root) for w, in plain_words({"text": p["tweet"]}))
    assert Counter((r.lang, r.word) for r in rows.collect()) == expected != {}


def test_tags_in_odd_texts():
    assert hashtags(None) == hashtags("# #- ##") == []
    assert hashtags("##Été#x_1 a#ÑŨ.#̃a #९क्") == [("été",), ("x_1",), ("ñũ",), ("९क्",)]
