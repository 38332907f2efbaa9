import random
import zlib

from pyspark.sql import functions as F

from feedyard.llm.toxicity import toxicity_model, toxicity_scores
from tests.llm.corpora import documents, odd_texts, prose

INSULTS = ["grumblor", "snarkwit", "vexbag"]  # made-up insults


def corpus(spark, rows=1200):
    rng = random.Random(6)
    texts, labels = [], []
    for k in range(rows):
        words = prose(rng, rng.randint(5, 150))
        toxic = rng.random() < 0.3
        if toxic:  # with endings that hardly repeat
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + "".join(prose(rng, 1)))
        texts.append(" ".join(words))
        labels.append((k, int(toxic)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_held_out_documents_with_unseen_spellings(spark):
    docs, labels = corpus(spark)
    model = toxicity_model(docs, labels)
    scored = toxicity_scores(docs, model).join(labels, "doc_id").collect()
    unseen = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in unseen]
    assert len(unseen) > 150 and sum(right) / len(right) > 0.93


def test_held_out_labels_do_not_matter(spark):
    docs, labels = corpus(spark, 300)
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    other = labels.withColumn("toxic", F.when(held, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    a, b = toxicity_model(docs, labels), toxicity_model(docs, other)
    assert a.bias == b.bias and (a.weights == b.weights).all()


def test_odd_texts_clashing_columns_and_missing_labels(spark):
    docs, labels = corpus(spark, 300)
    model = toxicity_model(docs, labels)
    odd = documents(spark, odd_texts()).withColumn("_text", F.lit(1)).withColumn("0", F.lit("x"))
    rows = toxicity_scores(odd, model).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(odd_texts())))
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.score < 0.5 for r in rows if not (r.text or "").strip())
    none = toxicity_model(docs, labels.limit(0))
    assert all(r.score < 0.5 for r in toxicity_scores(docs, none).collect())
    assert toxicity_scores(odd.limit(0), model).count() == 0
