"""Exact duplicates: texts that are equal but for the case of A-Z.

Texts meet by the first 128 bits of their SHA-256 digest together with their
bytes, so two texts with equal digests stay apart.  Counts and the row to keep
are combined inside each task before the shuffle: a text that fills a third of
the table costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and all else unchanged; '' for null."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
            .otherwise(F.translate(text, UPPER, LOWER))


def content_digest(sha256: Column) -> Column:
    """The 128-bit key of a text's hexadecimal SHA-256 digest."""
    return F.unhex(F.left(sha256, F.lit(32)))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest",
                     digest: Callable[[Column], Column] = content_digest) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the smallest or, with
    ``keep="largest"``, the largest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` of the text in lower case.

    A null text counts as empty.  A missing id is never chosen unless all ids of
    a text are missing; rows that repeat both id and text are all marked alike.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), folded(F.col(text_col)).alias("text"))
    rows = rows.withColumn("sha", F.sha2("text", 256)).withColumn("key", digest(F.col("sha")))
    groups = rows.groupBy("key", "text").agg(best("id").alias("keep_id"), F.count("*").alias("n"))
    by_key = stored(groups.drop("text"), "exact-groups")
    if by_key.groupBy("key").count().where("count > 1").isEmpty():
        found = rows.drop("text").join(by_key, "key")
    else:  # different texts share a digest: tell their rows apart by the texts
        found = rows.join(groups, ["key", "text"])
    return found.select(F.col("id").alias(id_col), "keep_id", F.col("n").alias("group_size"),
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("sha").alias("text_sha256"))


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each text, with all its columns.

    Of rows that repeat that id and text, one stays.  A row without an id stays
    only where no equal text has one.
    """
    names = [f"c{k}" for k in range(len(docs.columns))]
    row = F.struct(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)])
    text = folded(F.col(text_col))
    rows = docs.select(row.alias("row"), text.alias("text"), F.col(id_col).isNull().alias("no_id"),
                       F.col(id_col).alias("id"), content_digest(F.sha2(text, 256)).alias("key"))
    chosen = rows.groupBy("key", "text").agg(F.min_by("row", F.struct("no_id", "id")).alias("row"))
    return chosen.select(*[F.col(f"row.{n}").alias(c) for c, n in zip(docs.columns, names)])
