import hashlib
import random
import statistics

from pyspark.sql import functions as F

from feedyard.llm.fingerprints import edited_likeness, fingerprint, likeness
from tests.llm.corpora import documents, odd_texts, prose


def overlap(a, b):
    sets = []
    for text in (a, b):
        w = text.encode().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set())
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0


def edits(texts):
    """Each text with its last half replaced by the beginning of the one before."""
    texts = [t or "" for t in texts]
    return [t[:len(t) - len(t) // 2] + texts[k - 1][:len(t) // 2] for k, t in enumerate(texts)]


def test_edited_texts_and_their_likeness(spark):
    rng = random.Random(2)
    texts = odd_texts() + [" ".join(prose(rng, rng.randint(1, 500))) for _ in range(250)]
    rows = {r.doc_id: r for r in edited_likeness(documents(spark, texts)).collect()}
    wrong = []
    for k, edited in enumerate(edits(texts)):
        text, row = texts[k] or "", rows[k]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        wrong.append(row.near_edited - overlap(text, edited))
        wrong.append(row.near_next - overlap(text, texts[k - 1] or ""))
        assert (row.fingerprint == row.edited_fingerprint) or text != edited
    assert abs(statistics.mean(wrong)) < 0.01
    assert statistics.pstdev(wrong) < 0.05


def test_sparse_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame(
        [(None, "last"), (5, "five"), (5, "five"), (10**12, "first"), (-3, None)],
        "doc_id bigint, text string")
    rows = edited_likeness(docs).collect()
    assert sorted(r.n_chars for r in rows) == [0, 4, 4, 4, 5]
    edited = {r.doc_id: r.edited_sha256 for r in rows}
    assert edited[10**12] == hashlib.sha256(b"firfi").hexdigest()
    assert edited[None] == hashlib.sha256(b"lafi").hexdigest()
    assert edited_likeness(docs.limit(0)).count() == 0
    one = edited_likeness(docs.where("doc_id > 5")).first()
    assert one.near_next == 1.0


def test_likeness_of_texts_without_words(spark):
    pairs = spark.createDataFrame([(None, ""), (" ", "a b"), ("a b", "a\tb"), ("a b", "A b")],
                                  "a string, b string")
    near = pairs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()
    assert [round(r[0], 1) for r in near[:3]] == [1.0, 0.0, 1.0]
    assert near[3][0] < 0.2
