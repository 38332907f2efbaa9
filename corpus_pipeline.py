"""The training-corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, tables folder) and works on all that the stage
before it kept.  Stages are written as Parquet and read again, so a lost
executor never costs more than the stage that was running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.byte_pairs import encoded_documents
from feedyard.llm.exact_duplicates import distinct_texts
from feedyard.llm.mixing import mixture
from feedyard.llm.near_duplicates import near_duplicates
from feedyard.llm.storage import stored, unused_name
from feedyard.llm.toxicity import toxicity_model, toxicity_scores
from feedyard.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    score = unused_name(docs, "toxicity")
    return toxicity_scores(docs, model, score_col=score).where(F.col(score) < 0.5).drop(score)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return distinct_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = near_duplicates(docs)
    gone = groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti") \
               .select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources meet their weights."""
    return mixture(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mixture."""
    coded = encoded_documents(docs)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
