"""Removing runs of lines that repeat, whatever their number of lines.

A run counts by its characters, so one long line is enough and a short filler
line is not.  The lines to remove are those of all longest runs that occur earlier
and have enough characters.  Shortest runs find the same lines: from every line
on, and up to every line, the fewest lines that have enough characters.  Each line
of a long repeated run lies in such a short one inside it, and what a short run
holds depends on its own lines only, so equal ones meet under one hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.storage import stored

PLACE = ["id", "mark", "line"]


def _shortest_runs(lines: DataFrame, least: int) -> DataFrame:
    """The shortest runs of ``least`` characters from and up to each line: where
    they start (id, mark, line), their ``last`` line and two hashes."""
    doc = Window.partitionBy("id", "mark")
    lines = lines.withColumn("end", F.sum("size").over(doc.orderBy("line"))) \
                 .withColumn("start", F.col("end") - F.col("size"))
    sides = []
    for frame in (doc.orderBy("start").rangeBetween(0, least - 1),
                  doc.orderBy("end").rangeBetween(1 - least, 0)):
        held = F.collect_list(F.struct("a", "b")).over(frame)
        sides.append(F.struct(
            F.min("line").over(frame).alias("line"), F.max("line").over(frame).alias("last"),
            F.sum("size").over(frame).alias("size"), held.alias("held")))
    runs = lines.select("id", "mark", F.array(*sides).alias("runs")) \
                .select("id", "mark", F.inline(F.array_distinct("runs")))
    return runs.where(F.col("size") >= least).select(*PLACE, "last", *_hashes(F.col("held")))


def repeated_runs(lines: DataFrame, least: int) -> DataFrame:
    """Runs (id, mark, line, last) of ``least`` characters that also start at an
    earlier place, from lines (id, mark, line, size, a, b) with hashes."""
    runs = stored(_shortest_runs(lines.distinct(), least), "line-runs")
    places = F.struct(*PLACE)
    first = runs.groupBy("a", "b").agg(F.min(places).alias("first"), F.max(places).alias("final"))
    # Stored, so that the join can split a line that a third of all documents hold.
    first = stored(first.where("first < final").drop("final"), "first-runs")
    return runs.join(first, ["a", "b"]).where(places > F.col("first")).select(*PLACE, "last")


def _hashes(content: Column) -> list[Column]:
    return [F.xxhash64(content).alias("a"), F.xxhash64(F.lit(1), content).alias("b")]


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least: int = 20) -> DataFrame:
    """One row per row of ``docs``: its id, the ``text`` that stays, ``n_lines``
    and ``n_removed``.

    A line goes if it belongs to a run of one or more lines that has at least
    ``least`` characters, line ends included, and starts earlier too: in a document
    with a smaller id or further up in the same one.  Lines end at line feeds and
    are compared as they are.  A null text is empty; a row without an id loses
    nothing; rows that repeat an id and text count once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("mark"),
                       text.alias("text"))
    lines = docs.where("id is not null").select(
        "id", "mark", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    size = (F.length("content") + 1).cast("bigint").alias("size")
    copies = repeated_runs(lines.select(*PLACE, size, *_hashes(F.col("content"))), least)
    gone = copies.select("id", "mark", F.explode(F.sequence("line", "last")).alias("line")) \
        .groupBy("id", "mark").agg(F.collect_set("line").alias("gone"))
    rows = docs.join(gone, ["id", "mark"], "left").withColumn("lines", F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    short = F.array_join(F.transform(kept, lambda k: F.get(F.col("lines"), k)), "\n")
    return rows.select(
        F.col("id").alias(id_col), F.when(F.col("gone").isNull(), F.col("text")).otherwise(short)
        .alias("text"), F.size("lines").cast("bigint").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("bigint").alias("n_removed"))
