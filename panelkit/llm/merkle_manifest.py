"""Merkle manifest of a data set: one root that vouches for every row.

Every row is a leaf.  The leaves of a group (a source, say) stand in a fixed order; every
three neighbours get a common parent until one node, the group's root, is left.  The groups' roots
are joined to the root of the data set in the same way.

A tree of any size is stored in aligned subtrees of bounded height, each built by one task.
The roots of these are the leaves of the next round, so no group is gathered anywhere.
Inside a subtree the nodes lie in van Emde Boas order: the tree is split at half height, the
upper part comes first and the lower subtrees follow, each laid out in the same way.  The
way from a leaf to the root then stays within few short stretches of memory, whatever the size
of a cache line.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.tables import materialise

#: Children of a node, and levels below the root of a stored subtree (6561 leaves).
CHILDREN, HEIGHT = 3, 8
#: Columns whose values make up a document's leaf.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Stored subtrees; those of the lowest round hold the ids and received leaves of their rows.
_SUBTREE = "group string, block bigint, size bigint, rows int, nodes binary, ids array<bigint>, received array<string>"


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; `-` stands for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Root that a leaf and the siblings on its way up lead to."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    levels = F.filter(F.sequence(F.lit(0), F.size(proof)), lambda i: (i % 2 == 0) & (i < F.size(proof)))
    return F.aggregate(levels, leaf, lambda node, i: F.sha2(F.concat(F.get(proof, i), node, F.get(proof, i + 1)), 256))


def _nodes(levels: int) -> int:
    return (CHILDREN**levels - 1) // (CHILDREN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes `index` at a depth of a tree of so many levels, in van Emde Boas order."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    width = CHILDREN ** (depth - upper)
    return _nodes(upper) + index // width * _nodes(levels - upper) + address(levels - upper, depth - upper, index % width)


def _levels(size: int) -> int:
    """Levels of the subtree that holds a row of a group of this size."""
    levels = 1
    while levels <= HEIGHT and CHILDREN ** (levels - 1) < size:
        levels += 1
    return levels


def build_subtree(leaves: list[bytes], levels: int) -> np.ndarray:
    """All nodes (digests as text) over the leaves, in van Emde Boas order; the root comes first."""
    tree = np.zeros(_nodes(levels), "S64")
    row = np.array(leaves, "S64")
    for depth in range(levels - 1, -1, -1):
        tree[address(levels, depth, np.arange(len(row)))] = row
        data, run = row.tobytes(), 64 * CHILDREN
        row = np.array([sha256(data[i : i + run]).hexdigest() for i in range(0, len(data), run)], "S64")
    return tree


def siblings(tree: np.ndarray, levels: int, leaves: int) -> list[list[str]]:
    """For each leaf the digests before and after it in its run of siblings, level by level up to the root."""
    proofs: list[list[str]] = [[] for _ in range(leaves)]
    width = leaves
    for up in range(levels - 1):
        row = tree[address(levels, levels - 1 - up, np.arange(width))].astype(str).tolist()
        run = [i - i % CHILDREN for i in range(width)]
        sides = [("".join(row[a:i]), "".join(row[i + 1 : a + CHILDREN])) for i, a in enumerate(run)]
        for i, proof in enumerate(proofs):
            proof += sides[i // CHILDREN**up]
        width = -(-width // CHILDREN)
    return proofs


def _number(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each row's `place` in its `group`, from 0, and the group's `size`, without sorting a group in one task.

    The sorted partitions are stored; the rows that stand before a partition are counted from their sizes.
    """
    at, part = F.monotonically_increasing_id(), F.shiftright("at", 33)
    stored = materialise(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order).withColumn("at", at), name)
    counts = stored.groupBy("group", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    of_group = Window.partitionBy("group")
    before = F.coalesce(F.sum("rows").over(of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = materialise(counts.select("group", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(of_group).alias("size")), f"{name}-starts")
    placed = stored.withColumn("part", part).join(starts, ["group", "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("part", "shift", "at")


def _store_subtrees(rows: DataFrame, name: str) -> DataFrame:
    """One stored subtree for every 3^HEIGHT neighbouring rows (group, place, size, digest, id, received)."""

    def build(part: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        size, n = part["size"][0].as_py(), part.num_rows
        tree = build_subtree([d.encode() for d in part["digest"].to_pylist()], _levels(size))
        held = [pa.array([part[c].to_pylist()], t) for c, t in (("id", pa.list_(pa.int64())), ("received", pa.list_(pa.string())))]
        return pa.table([part["group"].slice(0, 1), part["block"].slice(0, 1), pa.array([size]), pa.array([n], pa.int32()), pa.array([tree.tobytes()], pa.binary()), *held],
                        names=["group", "block", "size", "rows", "nodes", "ids", "received"])

    blocks = rows.withColumn("block", F.floor(F.col("place") / CHILDREN**HEIGHT))
    return materialise(blocks.select("group", "block", "place", "size", "digest", "id", "received").groupBy("group", "block").applyInArrow(build, _SUBTREE), name)


def _build(rows: DataFrame, name: str) -> list[DataFrame]:
    """Stored subtrees round by round; the last round has one for each group."""
    rounds = [_store_subtrees(rows, name)]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > CHILDREN**HEIGHT:
        roots = rounds[-1].select("group", F.col("block").alias("place"), F.ceil(F.col("size") / CHILDREN**HEIGHT).alias("size"), _root().alias("digest"))
        rounds.append(_store_subtrees(roots.withColumns({"id": F.lit(None).cast("bigint"), "received": F.lit(None).cast("string")}), name))
    return rounds


def _root() -> Column:
    return F.substring(F.col("nodes"), 1, 64).cast("string")


def _proofs(subtrees: DataFrame) -> DataFrame:
    """One row per leaf of stored subtrees: group, place, id, leaf, received, and `proof`, which ends in the subtree's own `above`."""

    def retrieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in batch.to_pylist():
                levels, n = _levels(tree["size"]), tree["rows"]
                nodes = np.frombuffer(tree["nodes"], "S64")
                leaves = nodes[address(levels, levels - 1, np.arange(n))].astype(str)
                first = tree["block"] * CHILDREN**HEIGHT
                found = siblings(nodes, levels, n)
                for i in range(0, n, 1000):
                    part = slice(i, min(i + 1000, n))
                    size = part.stop - i
                    columns = [[tree["group"]] * size, range(first + i, first + part.stop), tree["ids"][part], leaves[part], tree["received"][part],
                               [proof + tree["above"] for proof in found[part]], [tree["subroot"]] * size]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["group", "place", "id", "leaf", "received", "proof", "subroot"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string()]
    return subtrees.mapInArrow(retrieve, "group string, place bigint, id bigint, leaf string, received string, proof array<string>, subroot string")


def merkle_manifest(docs: DataFrame, received: Column | str | None = None, group_col: str = "source", id_col: str = "doc_id", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Leaf, roots and proof of every row, one row per input row.

    Returns id_col (bigint), leaf, subroot (root of the row's group), root, and proof: the digests
    before and after the row's node among its siblings, level by level.  `received` is a leaf to
    check, such as the `leaf_digest` of the row as it arrived; it comes back as `received`, and
    `fold_proof(received, proof)` equals the root only if it is the row's own leaf.

    Groups stand in the byte order of their names, null first; rows by id, null first, and
    rows that repeat an id by their leaf.  An empty table has no rows and no root.
    """
    received = F.lit(None) if received is None else F.col(received) if isinstance(received, str) else received
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # puts null before empty names
    leaves = materialise(docs.select(group.alias("group"), F.col(id_col).cast("bigint").alias("id"), leaf_digest(*fields).alias("digest"), received.cast("string").alias("received")), "leaves")
    groups = _build(_number(leaves, ["id", "digest"], "numbered-leaves"), "subtrees")
    subroots = groups[-1].select(F.lit("").alias("group"), F.col("group").alias("received"), _root().alias("digest"), F.lit(None).cast("bigint").alias("id"))
    top = _build(_number(subroots, ["received"], "numbered-groups"), "top-subtrees")
    root = top[-1].select(_root()).first()
    none = F.array().cast("array<string>")
    above = top[-1].withColumns({"above": none, "subroot": F.lit(None).cast("string")})
    for lower in reversed(top[:-1]):
        above = _joined(lower, _proofs(above))
    ways = _proofs(above).select(F.col("received").alias("group"), F.col("proof").alias("above"), F.col("leaf").alias("subroot"))
    above = groups[-1].join(materialise(ways, "ways"), "group")
    for lower in reversed(groups[:-1]):
        above = _joined(lower, _proofs(above))
    return _proofs(above).select(F.col("id").alias(id_col), "leaf", "subroot", F.lit(root[0] if root else None).alias("root"), "proof", "received")


def _joined(lower: DataFrame, upper: DataFrame) -> DataFrame:
    """Stored subtrees with the way from their roots up, found in the round above."""
    ways = materialise(upper.select("group", F.col("place").alias("block"), F.col("proof").alias("above"), "subroot"), "ways")
    return lower.join(ways, ["group", "block"])
