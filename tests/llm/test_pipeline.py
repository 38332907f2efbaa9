import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from feedyard.llm.byte_pairs import read_ranks, token_table
from feedyard.tables import read_table


def test_stages_keep_their_columns_and_the_last_gives_tokens(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs, columns = stage(spark, docs, folder), docs.columns
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[-1] > sizes[0] / 2


def test_whole_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    tokens = token_table(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                                 "byte_bpe_50k.tiktoken")))
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.n_tokens
        assert b"".join(tokens[i] for i in ids).decode() == texts[row.doc_id]


def test_clashing_and_dotted_columns_pass_through(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["copy", "of", "rate", "toxicity", "_copy", "_of", "_rate", "_toxicity", "Score", "a.b", "key", "row"]
    docs = read_table(spark, folder, "documents")
    docs = docs.select("*", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs, columns = stage(spark, docs, folder), docs.columns
        assert docs.columns == columns
    rows = docs.collect()
    assert rows and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)
