"""Corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.byte_pairs import encoded_documents
from feedyard.llm.centroids import clustered
from feedyard.llm.exact_duplicates import exact_duplicates
from feedyard.llm.fingerprints import edited_likeness
from feedyard.llm.mixing import mixed_documents
from feedyard.llm.near_duplicates import near_duplicates
from feedyard.llm.packing import packed, token_pieces
from feedyard.llm.repeated_lines import without_repeated_lines
from feedyard.llm.repeated_passages import passage_report
from feedyard.llm.toxicity import held_out, toxicity_model, toxicity_scores
from feedyard.tables import read_table


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by links of 80% shared four-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), size=4, threshold=0.8)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mixture of 150% of the corpus takes from each document."""
    mixed = mixed_documents(read_table(spark, sf_dir, "documents"), cycle=(3, 1, 2), share=1.5,
                            most=2.0)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, with likeness."""
    return edited_likeness(read_table(spark, sf_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by equal text; the largest id of a group stays."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"), keep="largest")


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without 50-word runs of earlier documents."""
    return passage_report(read_table(spark, sf_dir, "documents"), window=50)


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of their bytes."""
    coded = encoded_documents(read_table(spark, sf_dir, "documents"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labelled ids."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scores = toxicity_scores(docs, model, keep=["doc_id"])
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the runs of lines, of 20 characters or more, that occur earlier."""
    return without_repeated_lines(read_table(spark, sf_dir, "documents"), least=20)


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All vectors of 64 components in 40 clusters, after five rounds."""
    found = clustered(read_table(spark, sf_dir, "embeddings"), clusters=40, rounds=5, size=64, seed=2)
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(components, 256).alias("centroid_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the token pieces of all documents lie in sequences of 2,048 tokens."""
    pieces = token_pieces(read_table(spark, sf_dir, "documents"), capacity=2048)
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                  capacity=2048)
