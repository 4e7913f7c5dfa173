"""Connected components, of a table of links and of a small link matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.tables import materialise

#: Links that one task thins out together.
TASK_LINKS = 1_000_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every node that has a link: node, component (its smallest node).

    Alternates two steps that replace each node's links by links to its smallest
    neighbour, until nothing changes; the number of rounds grows with the logarithm
    of the longest path.  Links between equal or null nodes are ignored.  No
    group is gathered anywhere: each step is an aggregation and a join.  Groups with many
    links for each node are thinned out first.
    """
    stars = materialise(thin_links(materialise(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                                               .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))), "links")), "links")
    before = None
    while (now := _summary(stars)) != before:
        before = now
        both = stars.union(stars.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
        large = _distinct(both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")))
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
        stars = materialise(_distinct(small), "links")
    return stars.select("node", F.col("low").alias("component")).union(stars.select("low", "low").distinct())


def thin_links(links: DataFrame) -> DataFrame:
    """Links (node, low) that connect the same nodes: in each task, every node keeps one, to the smallest node it reaches there."""

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [b for b in batches if b.num_rows]:
            table = pa.Table.from_batches(parts)
            ids, ends = np.unique(np.stack([table["node"].to_numpy(), table["low"].to_numpy()]), return_inverse=True)
            root = lowest_reached(len(ids), *ends.reshape(2, -1))
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["node", "low"])

    tasks = -(-links.count() // TASK_LINKS)
    return links.coalesce(max(tasks, 1)).mapInArrow(thin, links.schema)


def lowest_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest of `count` numbered nodes that each one reaches over the links from a to b."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("node <> low").distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def matrix_components(linked: np.ndarray) -> np.ndarray:
    """Component of each row of a symmetric boolean matrix, as the index of its first row."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        if root[first] >= 0:
            continue
        root[first] = first
        edge = np.array([first])
        while len(edge):
            reached = linked[edge].any(axis=0) & (root < 0)
            root[reached] = first
            edge = np.flatnonzero(reached)
    return root


def block_links(ids: np.ndarray, linked: np.ndarray, block: np.ndarray) -> pa.RecordBatch | None:
    """Links that join the connected rows of a cell, one per row at most.

    In a cell of two blocks, rows that their own block connects are joined by that block's cell; here one of
    them stands for all, so a large group of copies gives a few links per cell, not one per row.
    """
    row, root = np.arange(len(ids)), matrix_components(linked)
    new = root != row
    if new.any() and block.min() != block.max():
        new &= matrix_components(linked & np.equal.outer(block, block)) == row
    rows = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays([pa.array(ids[root[rows]]), pa.array(ids[rows])], ["a", "b"]) if len(rows) else None
