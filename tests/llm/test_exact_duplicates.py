import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from feedyard.llm.exact_duplicates import distinct_texts, exact_duplicates
from tests.llm.corpora import documents, odd_texts

TEXTS = odd_texts() + ["Straße", "STRASSE", "straße", "STRAßE", "É", "é", "one"] * 2


def folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(texts):
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[folded(text)].append(k)
    return {k: (max(ids), len(ids), k == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for k in ids}


def result(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_groups_of_equal_texts(spark):
    docs = documents(spark, TEXTS)
    assert result(exact_duplicates(docs, keep="largest")) == expected(TEXTS)


def test_texts_with_equal_digests_stay_apart(spark):
    docs = documents(spark, TEXTS)
    weak = exact_duplicates(docs, keep="largest", digest=lambda sha: F.left(sha, F.lit(1)))
    assert result(weak) == expected(TEXTS)


def test_one_row_of_each_text_stays(spark):
    docs = documents(spark, TEXTS).withColumn("key", F.lit(1)).withColumn("row", F.lit("x"))
    kept = distinct_texts(docs.union(docs))
    assert kept.columns == docs.columns
    first = {}
    for k, text in enumerate(TEXTS):
        first.setdefault(folded(text), k)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())
    assert distinct_texts(docs.limit(0)).count() == 0
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_a_missing_id_gives_way(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "A"), (None, "b")], "doc_id bigint, text string")
    assert {(r.doc_id, r.text) for r in distinct_texts(docs).collect()} == {(4, "A"), (None, "b")}
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_duplicates(docs).collect()} == \
        {(None, 4, False), (4, 4, True), (None, None, True)}
