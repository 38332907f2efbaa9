"""Merkle manifest of a data set, with a proof for each row.

The trees are built by time-forward processing.  Every node has a label, its height
and place, so children come before their parents.  A node sends its digest to its
parent's label through a priority queue outside memory: Spark's sorted shuffle, which
hands out the messages for the smallest labels first, one height at a time.  A reversed
sweep starts at the root and sends each node the siblings on its way up, until the
leaves have their whole proofs.  Each group of rows has a tree of its own, and the
roots of these trees are the leaves of one more.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.storage import stored
from feedyard.operators.ordering import with_position

FANOUT = 16
HEX = 64  # characters of a digest
NO_STEPS = "cast(array() as array<struct<before: string, after: string>>)"


def joined_digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value behind its length in bytes, so that neighbours can't run together; - for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves with their ``place`` in their tree, from 0, and the number of ``nodes`` there."""
    placed = with_position(leaves, [F.asc_nulls_first(c) for c in order], "place", ["tree"])
    sizes = placed.groupBy("tree").agg(F.max("place").alias("nodes"))
    return placed.withColumn("place", F.col("place") - 1).join(sizes, "tree")


def _parents(nodes: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The nodes one height up, with the ``children`` whose digests reached them in order."""
    message = F.struct("place", "digest", *carried)
    parents = nodes.where("nodes > 1").groupBy(
        "tree", F.floor(F.col("place") / FANOUT).alias("parent"), "nodes").agg(
        F.sort_array(F.collect_list(message)).alias("children"))
    return parents.select("tree", F.col("parent").alias("place"),
                          F.ceil(F.col("nodes") / FANOUT).alias("nodes"),
                          joined_digest(F.array_join("children.digest", "")).alias("digest"), "children")


def upward(leaves: DataFrame) -> list[DataFrame]:
    """All nodes by height, ``leaves`` (tree, place, nodes, digest, row) first."""
    heights = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        carried = ["row"] if len(heights) == 1 else []
        heights.append(stored(_parents(heights[-1], carried), "manifest-nodes"))
        most = -(-most // FANOUT)
    return heights


def roots(heights: list[DataFrame]) -> DataFrame:
    """(tree, digest) of each tree's last node."""
    return reduce(DataFrame.union, [n.where("nodes = 1").select("tree", "digest") for n in heights])


def downward(heights: list[DataFrame], above: DataFrame) -> DataFrame:
    """Send every leaf its proof: (digest, row, path, top).

    ``above`` (tree, path, top) is what each tree's root receives.  ``path`` lists the
    siblings before and after each node on the way up, and ``top`` is passed on as it is.
    """
    leaves, received = heights[0], None
    for parents in reversed(heights[1:]):
        now = parents.where("nodes = 1").select("tree", "place").join(above, "tree")
        if received is not None:
            now = now.union(received.select("tree", "place", "path", "top"))
        opened = parents.join(now, ["tree", "place"]).select(
            "tree", "path", "top", F.array_join("children.digest", "").alias("among"),
            F.posexplode("children").alias("nth", "child"))
        start = F.col("nth") * HEX
        step = F.struct(F.left("among", start).alias("before"),
                        F.substr("among", start + HEX + 1).alias("after"))
        received = opened.select("tree", "child.*", F.concat(F.array(step), "path").alias("path"), "top")
    columns = ["digest", "row", "path", "top"]
    alone = leaves.where("nodes = 1").join(above, "tree").select(*columns)
    return alone if received is None else alone.union(received.select(*columns))


def folded(leaf: Column, path: Column) -> Column:
    """The root to which a leaf and its proof lead."""
    return F.aggregate(path, leaf, lambda node, step: joined_digest(step.before, node, step.after))


def manifest(rows: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
             found: dict[str, Column] | None = None) -> DataFrame:
    """``id``, ``leaf``, ``subroot``, ``root``, ``path`` and ``found_leaf`` of each row.

    A leaf is the digest of the row's ``fields``; leaves stand by id in the tree of their
    group, and the groups' roots by group.  ``found_leaf`` is the digest with the values
    ``found`` in place of some fields, as another copy of the data holds them; ``folded``
    leads it to the root if nothing has changed.

    Nulls are values of their own and come first.  Rows with equal ids stand by their
    digests, and repeated rows each have a leaf.  A lone leaf is its tree's root.  An
    empty table gives an empty result.
    """
    def leaf(changed: dict[str, Column]) -> Column:
        return joined_digest(*[field(changed.get(c, F.col(f"`{c}`"))) for c in fields])
    group = F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string"))
    leaves = stored(rows.select(
        F.coalesce(group, F.lit("")).alias("tree"), leaf({}).alias("digest"),
        F.struct(F.col(f"`{id_col}`").alias("id"), leaf(found or {}).alias("found")).alias("row")),
        "manifest-leaves")
    trees = upward(stored(_numbered(leaves, ["row.id", "digest"]), "manifest-nodes"))
    groups = roots(trees).select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"))
    forest = upward(stored(_numbered(groups, ["row"]), "manifest-nodes"))
    start = roots(forest).select("tree", F.expr(NO_STEPS).alias("path"), F.col("digest").alias("top"))
    above = downward(forest, start).select(
        F.col("row.tree").alias("tree"), "path",
        F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return downward(trees, stored(above, "manifest-groups")).select(
        F.col("row.id").alias("id"), F.col("digest").alias("leaf"), "top.subroot", "top.root", "path",
        F.col("row.found").alias("found_leaf"))


def checked_manifest(rows: DataFrame, fields: Sequence[str], found: dict[str, Column],
                     id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """The manifest of ``rows`` as digests, checked against the values ``found`` in a copy.

    One row per row: its id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` of the siblings
    from the leaf up, ``folded_root``, to which the copy's leaf leads, and whether that is
    the root (``verified``).
    """
    siblings = F.transform("path", lambda step: F.concat(step.before, step.after))
    checked = manifest(rows, fields, id_col, group_col, found).select(
        F.col("id").alias(id_col), "leaf", "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.col("found_leaf"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
