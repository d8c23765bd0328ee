"""A manifest of a dataset as a hash tree, with the proof of every row.

Rows of a group are the leaves of a tree, in the order of their keys. Every
three neighbours become the digest of their digests, until one is left. The
groups' roots are the leaves of one more tree, whose root stands for the whole
dataset. A row's proof holds the digests beside its path to that root. With it,
anybody can check the row against the root without the other rows.

Leaves are dealt out in blocks of a fixed size, whose ends are ends of subtrees.
After hashing its own subtree, a block swaps roots with the two blocks beside
it, then with two at three times that distance, and so on. All blocks of a
subtree hash its ancestors for themselves. So each has its proof when it has the
root, and nothing must be sent back down the tree.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.workspace import stage

#: Nodes under one parent.
FANOUT = 3
#: Levels of the tree inside a block: 729 leaves.
BLOCK_LEVELS = 6

#: Digests before and after a node among its parent's children, joined as text, from the leaf's level up.
PROOF = "array<struct<before: string, after: string>>"
_ROW_BITS = 33


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values: each is ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(
        proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]).cast("binary"), 256)
    )


def proof_digest(proof: Column) -> Column:
    """The digest of all digests of a proof, from the leaf's level up, left to right."""
    levels = F.transform(proof, lambda level: F.concat(level["before"], level["after"]))
    return F.sha2(F.array_join(levels, "").cast("binary"), 256)


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``_at``, each row's place in its tree from 0, and ``_leaves``, the rows of the tree.

    Rows are sorted by ranges, so a tree may hold any share of them.
    """
    by = [tree, *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id())
    placed = stage(placed.withColumn("_part", F.shiftright("_row", _ROW_BITS)), "sorted-leaves")
    spans = placed.groupBy(tree, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        tree, "_part", (F.col("_first") - F.coalesce(F.sum("_rows").over(before), F.lit(0))).alias("_base"),
        F.sum("_rows").over(Window.partitionBy(tree)).alias("_leaves"),
    )
    return placed.join(spans, [tree, "_part"]).withColumn("_at", F.col("_row") - F.col("_base")).drop("_row", "_part", "_base")


def subtree(leaves: list[str], levels: int) -> list[list[str]]:
    """All levels of a subtree from its leaves to its root; a single node goes up as the digest of itself."""
    found = [leaves]
    for _ in range(levels):
        below = found[-1]
        found.append([
            sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)
        ])
    return found


def levels_above(leaves: int) -> int:
    """The levels between the leaves of a tree and its root."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def _subtree_of(table, block_levels: int):
    """A block's levels, and the order of its rows."""
    order = np.argsort(table["_at"].to_numpy())
    leaves = table["_leaf"].take(order).to_pylist()
    return subtree(leaves, min(block_levels, levels_above(table["_leaves"][0].as_py()))), order


def _block_roots(rows: DataFrame, block_levels: int) -> DataFrame:
    """The root of each block: ``_tree``, ``_block``, ``blocks`` (in the tree) and ``digest``."""

    def root(table):
        import pyarrow as pa

        found, _ = _subtree_of(table, block_levels)
        blocks = -(-table["_leaves"][0].as_py() // FANOUT**block_levels)
        return pa.table({
            "_tree": table["_tree"][:1], "_block": table["_block"][:1],
            "blocks": pa.array([blocks], pa.int64()), "digest": pa.array(found[-1]),
        })

    narrow = rows.select("_tree", "_block", "_at", "_leaves", "_leaf")
    return narrow.groupBy("_tree", "_block").applyInArrow(root, "_tree string, _block long, blocks long, digest string")


def _swap(nodes: DataFrame, size: int) -> DataFrame:
    """One round: each block meets one block of each subtree of ``size`` blocks under the same parent.

    The last subtree of a tree may have fewer blocks than its neighbours. Its
    blocks then meet several of theirs, so that none goes without.
    """
    going = F.col("blocks") > size
    subtree_number = F.floor(F.col("_block") / size)
    place = F.col("_block") % size
    there = F.least(F.lit(size).cast("long"), F.col("blocks") - subtree_number * size)
    member = F.struct(
        (subtree_number % FANOUT).alias("child"), F.col("digest"),
        F.when(F.col("meets") == place, F.col("_block")).alias("_block"),
        F.when(F.col("meets") == place, F.col("proof")).alias("proof"),
    )
    meets = F.when(going, F.sequence(place, F.lit(size - 1).cast("long"), there)).otherwise(F.array(place))
    groups = nodes.withColumn("meets", F.explode(meets)).groupBy(
        "_tree", "blocks", F.floor(subtree_number / FANOUT).alias("parent"), "meets"
    ).agg(F.array_sort(F.collect_list(member)).alias("members"))

    def joined(test) -> Column:
        return F.array_join(F.transform(F.filter("members", test), lambda m: m["digest"]), "")

    own = groups.select(
        "_tree", "blocks", "members", F.explode(F.filter("members", lambda m: m["_block"].isNotNull())).alias("own")
    )
    level = F.struct(
        joined(lambda m: m["child"] < F.col("own.child")).alias("before"),
        joined(lambda m: m["child"] > F.col("own.child")).alias("after"),
    )
    parent = F.sha2(joined(lambda m: F.lit(True)).cast("binary"), 256)
    return own.select(
        "_tree", "own._block", "blocks", F.when(going, parent).otherwise(F.col("own.digest")).alias("digest"),
        F.when(going, F.concat("own.proof", F.array(level))).otherwise(F.col("own.proof")).alias("proof"),
    )


def _exchange(nodes: DataFrame) -> DataFrame:
    """The root of each block's tree as ``digest``, and the ``proof`` of the block's own root."""
    most = nodes.agg(F.max("blocks")).first()[0] or 0
    found, size = nodes.withColumn("proof", F.array().cast(PROOF)), 1
    while size < most:
        found, size = _swap(found, size), size * FANOUT
    return found


def build_manifest(
    rows: DataFrame, group: str, key: str, leaf: str = "leaf", block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` and ``proof`` (see :func:`fold`).

    ``leaf`` holds each row's digest as lower-case hexadecimal text. Rows
    without a key come first in their group, and rows with equal keys are in the
    order of their digests. Groups are in the order of their names' bytes, first
    the one without a name. An empty table gives no rows. Columns named
    ``subroot``, ``root`` and ``proof`` that are there are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    name = F.col(group).cast("string")
    named = rows.withColumns({"_tree": F.coalesce(F.concat(F.lit("+"), name), F.lit("")), "_leaf": F.col(leaf)})
    leaves = _numbered(named, "_tree", [key, "_leaf"])
    leaves = leaves.withColumn("_block", F.floor(F.col("_at") / FANOUT**block_levels))
    blocks = stage(_exchange(stage(_block_roots(leaves, block_levels), "block-roots")), "block-proofs")
    tops = blocks.filter("_block = 0").select("_tree", "digest").withColumn("_all", F.lit(""))
    tops = _numbered(tops, "_all", ["_tree"]).select(
        F.col("_all").alias("_tree"), F.col("_at").alias("_block"), F.col("_leaves").alias("blocks"), "digest",
        F.col("_tree").alias("_named"),
    )
    tops = stage(tops, "group-roots")
    roots = _exchange(tops.drop("_named")).select("_block", F.col("digest").alias("root"), F.col("proof").alias("above"))
    roots = roots.join(tops.select("_block", F.col("_named").alias("_tree")), "_block").drop("_block")
    upper = blocks.join(roots, "_tree").select(
        "_tree", "_block", F.col("digest").alias("subroot"), "root", F.concat("proof", "above").alias("above")
    )
    columns = rows.columns
    schema = T.StructType([
        *rows.schema.fields, *T.StructType.fromDDL(f"subroot string, root string, proof {PROOF}").fields
    ])

    def prove(own, above):
        import pyarrow as pa

        found, order = _subtree_of(own, block_levels)
        # The digests beside each node of each level but the root, which those in the same run share.
        beside = []
        for nodes in found[:-1]:
            runs = [i - i % FANOUT for i in range(len(nodes))]
            beside.append([("".join(nodes[r:i]), "".join(nodes[i + 1:r + FANOUT])) for i, r in enumerate(runs)])
        rest = [(level["before"], level["after"]) for level in above["above"][0].as_py()]
        pairs = []
        for leaf in range(len(order)):
            pairs += [nodes[leaf // FANOUT**height] for height, nodes in enumerate(beside)]
            pairs += rest
        sides = [pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)]
        ends = np.arange(len(order) + 1, dtype=np.int32) * (len(beside) + len(rest))
        proofs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(sides, names=["before", "after"]))
        table = own.take(order)
        same = {name: pa.repeat(above[name][0], len(order)) for name in ("subroot", "root")}
        return pa.table([*(table[n] for n in columns), *same.values(), proofs], names=schema.names)

    return leaves.groupBy("_tree", "_block").cogroup(upper.groupBy("_tree", "_block")).applyInArrow(prove, schema)
