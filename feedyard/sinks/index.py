"""Search-index sinks written as bulk-ready JSON documents.

Each micro-batch writes its documents to ``<index>/batch=<id>`` and
overwrites that folder when the batch is replayed, so a replay adds
nothing.  Every line is one ``{"_index", "_id", "_source"}`` object; a live
sender turns each line into a bulk action.  Document ids come from the data
(a topic position, or the upsert key), never from arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def index_documents(df: DataFrame, index: str, doc_id: Column,
                    fields: Sequence[str]) -> DataFrame:
    """One JSON line per row: index name, document id and the fields, nulls kept."""
    doc = F.struct(F.lit(index).alias("_index"), doc_id.cast("string").alias("_id"),
                   F.struct(*[F.col(f) for f in fields]).alias("_source"))
    return df.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))


def write_batch(docs: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch of documents; a replay of the batch replaces it."""
    docs.write.mode("overwrite").text(f"{folder}/batch={batch_id}")


def read_documents(spark: SparkSession, folder: str, source_schema: StructType) -> DataFrame:
    """All written documents with their batch id."""
    schema = StructType([StructField("_index", StringType()), StructField("_id", StringType()),
                         StructField("_source", source_schema), StructField("batch", LongType())])
    return spark.read.schema(schema).json(folder)


def current_documents(spark: SparkSession, folder: str, source_schema: StructType) -> DataFrame:
    """The live version of each document: the one from its latest batch."""
    docs = read_documents(spark, folder, source_schema)
    latest = docs.groupBy("_id").agg(F.max_by(F.col("_source"), F.col("batch")).alias("_source"))
    return latest.select("_id", "_source.*")
