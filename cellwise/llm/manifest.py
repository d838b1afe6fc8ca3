"""Merkle manifests: one digest for a dataset, and for each row a proof that it belongs.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of a last tree. A node is the SHA-256 of up to three consecutive nodes below it.

A leaf's rank, written with the digits 0 to 2, is its way up the tree. Rows are
brought together in blocks of 243 consecutive ranks. Within a block the digits
are grouped away one after the other, each time nesting the structs of a run in
that of their parent, which needs no further shuffle. The roots of the blocks
are then the leaves of the next round. On the way down, a transform turns each
nested block into rows that carry the digests beside their way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.runtime import reliable_checkpoint

FAN = 3
DIGITS = 5
BLOCK = FAN**DIGITS
PATH = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of strings, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value so written that no two lists of fields look alike: ``-`` for null, else its length in bytes and itself."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its way lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(path: Column) -> Column:
    """One digest of all digests beside a leaf's way, from the leaf to the root and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def ranked(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``rank`` (from 0 within its tree) and ``n`` (the tree's rows) added.

    The rows are sorted over all tasks, whatever the sizes of trees. Ranks follow from the rows counted in each part.
    """
    checkpoint = reliable_checkpoint(rows.sparkSession)
    sorted_rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = checkpoint(sorted_rows.withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("place", 33))
    whole = Window.partitionBy(tree)
    parts = placed.groupBy(tree, "part").agg(F.min("place").alias("first"), F.count("*").alias("m"))
    parts = parts.select(
        tree, "part", F.sum("m").over(whole).alias("n"),
        (F.sum("m").over(whole.orderBy("part")) - F.col("m") - F.col("first")).alias("shift"),
    )
    return placed.join(parts, [tree, "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _nested(nodes: DataFrame) -> DataFrame:
    """One row (tree, block, n, node) for each block of the nodes (tree, rank, n, digest, row).

    ``node`` nests the structs of five levels, and ``n`` becomes the number of the tree's blocks. A tree that is down to
    one node has reached its root, which isn't hashed again.
    """
    digits = [F.floor(F.col("rank") / FAN**i).cast("long") % FAN for i in range(DIGITS)]
    nodes = nodes.select(
        "tree", F.floor(F.col("rank") / BLOCK).alias("block"), "n",
        *(digit.alias(f"d{i}") for i, digit in enumerate(digits)), F.struct("digest", "row").alias("node"),
    ).repartition("tree", "block")
    for i in range(DIGITS):
        left = ["tree", "block", *(f"d{j}" for j in range(i + 1, DIGITS))]
        run = F.sort_array(F.collect_list(F.struct(f"d{i}", "node")))
        runs = nodes.groupBy(*left, "n").agg(F.transform(run, lambda x: x["node"]).alias("below"))
        joined = digest(F.array_join(F.transform("below", lambda x: x["digest"]), ""))
        root = F.when(F.col("n") > 1, joined).otherwise(F.col("below")[0]["digest"])
        nodes = runs.select(*left, F.ceil(F.col("n") / FAN).alias("n"), F.struct(root.alias("digest"), "below").alias("node"))
    return nodes


def _leaves(node: Column, above: Column) -> Column:
    """The leaves nested in a node as an array of (node, path), given the path from the node up."""

    def beside(nodes: Column, first, n) -> Column:
        return F.array_join(F.transform(F.slice(nodes, first, n), lambda x: x["digest"]), "")

    def down(held: Column) -> Column:
        below = held["node"]["below"]

        def child(node: Column, i: Column) -> Column:
            step = F.struct(beside(below, F.lit(1), i).alias("left"), beside(below, i + 2, F.lit(FAN)).alias("right"))
            # The root of a tree that needs fewer levels is its own only child, which is no step.
            step = F.when(node["digest"] != held["node"]["digest"], step)
            return F.struct(node.alias("node"), F.concat(F.array(step), held["path"]).alias("path"))

        return F.transform(below, child)

    found = F.array(F.struct(node.alias("node"), above.alias("path")))
    for _ in range(DIGITS):
        found = F.flatten(F.transform(found, down))
    return found


def _proved(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(row, path, subroot, root) for each of the nodes (tree, rank, n, digest, row).

    ``crown`` takes the root of each tree (tree, digest) and gives what lies above it: (tree, path, subroot, root).
    """
    blocks = reliable_checkpoint(nodes.sparkSession)(_nested(nodes))
    tops = blocks.select("tree", "block", "n", F.col("node.digest").alias("digest"))
    if tops.where("n > 1").isEmpty():
        above = crown(tops.select("tree", "digest")).withColumn("block", F.lit(0).cast("long"))
    else:
        tops = tops.select("tree", F.col("block").alias("rank"), "n", "digest", F.struct("tree", "block").alias("row"))
        above = _proved(tops, crown).select("row.*", "path", "subroot", "root")
    found = blocks.join(above, ["tree", "block"]).select(F.explode(_leaves(F.col("node"), F.col("path"))).alias("leaf"), "subroot", "root")
    return found.select("leaf.node.row", F.array_compact("leaf.path").alias("path"), "subroot", "root")


def _top(roots: DataFrame) -> DataFrame:
    return roots.select("tree", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))


def _above_groups(roots: DataFrame) -> DataFrame:
    """The tree over the roots of all groups, in the order of the groups."""
    leaves = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    leaves = ranked(leaves, "tree", ["name"]).select("tree", "rank", "n", "digest", F.struct("name", "digest").alias("row"))
    return _proved(leaves, _top).select(F.col("row.name").alias("tree"), "path", F.col("row.digest").alias("subroot"), "root")


def manifest(rows: DataFrame, group_col: str, order_col: str, leaf_col: str) -> DataFrame:
    """``rows`` with ``path``, ``subroot`` and ``root`` added: the proof that each row belongs to the dataset.

    ``leaf_col`` holds the digests of the rows. Within a group the leaves are sorted by ``order_col``, nulls first, and
    then by digest; groups are sorted by name in byte order, and null is a group of its own before all others. ``path``
    has one (left, right) for each level, with the digests beside the leaf's way. See ``folded`` for the check.

    Repeated rows are leaves each. An empty table has no root and gives no rows. Input columns with the three names are
    replaced. Columns of map type can't be carried along.
    """
    rows = rows.drop("path", "subroot", "root")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order_col).alias("at"), F.col(leaf_col).alias("digest"), F.struct(*rows.columns).alias("row"))
    leaves = reliable_checkpoint(rows.sparkSession)(leaves)  # so that sorting doesn't compute the digests twice
    return _proved(ranked(leaves, "tree", ["at", "digest"]), _above_groups).select("row.*", "path", "subroot", "root")
