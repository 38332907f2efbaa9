import hashlib
import random

import pytest

from feedyard.llm import repeated_passages
from feedyard.llm.repeated_passages import passage_report
from tests.llm.corpora import documents, odd_texts, prose


def expected(texts, window):
    """Every window of every text, looked up in a dictionary."""
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for k, w in enumerate(words):
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), k)
    out = {}
    for k, w in enumerate(words):
        gone = {i + j for i in range(len(w) - window + 1)
                if first[tuple(w[i:i + window])] < k for j in range(window)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out[k] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def corpus():
    rng = random.Random(8)
    passages = [prose(rng, n) for n in (49, 50, 51, 70, 160)]
    texts = odd_texts() + odd_texts() + [" ".join(["na"] * 90), " ".join(["na"] * 60)]
    for k in range(60):
        parts = [prose(rng, rng.randint(0, 60)) for _ in range(3)]
        for p in rng.sample(passages, 2):
            parts.insert(rng.randint(0, 3), p)
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    near = prose(rng, 300)
    for _ in range(10):
        near[rng.randrange(300)] = "changed"
        texts.append(" ".join(near))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("places", [1000, 3])
def test_removed_words_equal_a_lookup_of_all_windows(spark, monkeypatch, places):
    monkeypatch.setattr(repeated_passages, "GROUP_PLACES", places)
    monkeypatch.setattr(repeated_passages, "CHUNK_SUFFIXES", 500)
    texts = corpus()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in passage_report(documents(spark, texts)).collect()}
    assert got == expected(texts, 50)


def test_short_windows(spark):
    texts = ["a b c d e", "x b c d y", "b c", "c d e", None, "b c d"]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in passage_report(documents(spark, texts), window=3).collect()}
    assert got == expected(texts, 3)


def test_missing_and_repeated_ids(spark):
    long = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, long), (2, long), (2, long), (5, long), (5, long), (5, "a")],
                                 "doc_id bigint, text string")
    got = sorted((r.doc_id or -1, r.n_words, r.n_removed) for r in passage_report(docs).collect())
    assert got == [(-1, 60, 0), (2, 60, 0), (2, 60, 0), (5, 1, 0), (5, 60, 60), (5, 60, 60)]
    assert passage_report(docs.limit(0)).count() == 0
