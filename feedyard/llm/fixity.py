"""Fixity audits of web archive replicas with Merkle trees.

The records of each archive file are hashed and gathered by byte offset: a leaf
covers a fixed range of offsets, and each node above covers 16 ranges below it, up
to one root per file.  Ranges depend on offsets alone, so the trees of two replicas
line up even where records are missing.  An audit compares roots and descends only
into branches that differ, down to the corrupt records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.storage import stored

LEAF_BYTES, FANOUT = 1 << 18, 16


def warc_record(kind: str, uri: Column, date: Column, block: Column) -> Column:
    """The bytes of one WARC record: header lines, an empty line, block and end."""
    block = F.coalesce(block, F.lit(""))
    lines = [F.lit(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Target-URI: "),
             F.coalesce(uri, F.lit("")), F.lit("\r\nWARC-Date: "), date,
             F.lit("\r\nWARC-Record-ID: <urn:sha256:"), F.sha2(F.concat_ws(" ", uri, block), 256),
             F.lit(">\r\nContent-Length: "), F.octet_length(block).cast("string"),
             F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n")]
    return F.concat(*lines).cast("binary")


def _combined(children: DataFrame, key: Column, rows: list[str]) -> DataFrame:
    """One node per file and range, hashing its children in order."""
    child = F.sort_array(F.collect_list(F.struct(*rows)))
    text = F.array_join(F.transform(child, lambda c: F.concat_ws(":", *[c[r] for r in rows])), "|")
    return children.groupBy("file", key.cast("bigint").alias("range")) \
                   .agg(F.sha2(text, 256).alias("digest"))


def hashed_records(records: DataFrame) -> DataFrame:
    """(file, start, bytes, digest) of records (file, offset, content)."""
    content = F.coalesce("content", F.lit(b""))
    return records.select(F.coalesce("file", F.lit("")).alias("file"),
                          F.coalesce(F.col("offset").cast("bigint"), F.lit(-1).cast("bigint"))
                          .alias("start"), F.octet_length(content).cast("bigint").alias("bytes"),
                          F.sha2(content, 256).alias("digest"))


def merkle_levels(hashed: DataFrame, last: int) -> list[DataFrame]:
    """The nodes (file, range, digest) of each level, leaves first and one root per
    file last, for files with records up to offset ``last``.  A node never gathers
    more than the records of one offset range or ``FANOUT`` children."""
    levels = [stored(_combined(hashed, F.floor(F.col("start") / LEAF_BYTES),
                               ["start", "bytes", "digest"]), "fixity-level")]
    last //= LEAF_BYTES
    while last > 0:
        last //= FANOUT
        levels.append(stored(_combined(levels[-1], F.floor(F.col("range") / FANOUT),
                                       ["range", "digest"]), "fixity-level"))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    sides = [side.select(*keys, F.struct("*").alias(name))
             for side, name in ((ours, "ours"), (theirs, "theirs"))]
    return sides[0].join(sides[1], keys, "full").where(
        ~F.col("ours.digest").eqNullSafe(F.col("theirs.digest")))


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Where two replicas of archive files differ.

    Both are records (file, offset, content).  Returns (file, offset, finding,
    our_bytes, their_bytes, our_digest, their_digest) for each offset whose records
    are not the same: ``altered``, ``missing`` from theirs or ``added`` there.  Null
    contents are empty, a null offset stands before all others, and records that
    repeat an offset are compared together.
    """
    sides = [stored(hashed_records(side), "fixity-records") for side in (ours, theirs)]
    last = max(side.agg(F.max("start")).first()[0] or 0 for side in sides)
    trees = [merkle_levels(side, last) for side in sides]
    suspect = None
    for level in reversed(range(len(trees[0]))):
        nodes = [tree[level] for tree in trees]
        if suspect is not None:
            nodes = [n.withColumn("parent", F.floor(F.col("range") / FANOUT).cast("bigint"))
                      .join(suspect, ["file", "parent"], "left_semi").drop("parent") for n in nodes]
        name = "parent" if level else "leaf"
        suspect = _differing(*nodes, ["file", "range"]).select("file", F.col("range").alias(name))
    places = [side.withColumn("leaf", F.floor(F.col("start") / LEAF_BYTES).cast("bigint"))
              .join(suspect, ["file", "leaf"], "left_semi").groupBy("file", "start")
              .agg(F.sum("bytes").alias("bytes"),
                   F.array_join(F.sort_array(F.collect_list("digest")), " ").alias("digest"))
              for side in sides]
    finding = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added") \
               .otherwise("altered")
    return _differing(*places, ["file", "start"]).select(
        "file", F.when(F.col("start") >= 0, F.col("start")).alias("offset"),
        finding.alias("finding"), F.col("ours.bytes").alias("our_bytes"),
        F.col("theirs.bytes").alias("their_bytes"), F.col("ours.digest").alias("our_digest"),
        F.col("theirs.digest").alias("their_digest"))
