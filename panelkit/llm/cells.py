"""Comparing the rows of a group with each other, in blocks of bounded size.

A group of any size is dealt into blocks by a hash of its rows' ids; every pair of
blocks is one cell, small enough for one task, and every pair of rows meets in a cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_cells(df: DataFrame, group: str, size: str, member: str, block_rows: int, volume: str | None = None, block_volume: int = 1) -> DataFrame:
    """Add `cell` and `block`: each row once per cell that holds its block.

    Rows of a group of at most `block_rows` rows get one cell.  In a cell of two
    blocks only rows of different blocks need comparing.  `volume`, the sum of what the rows of a
    group hold, bounds blocks as well, to about `block_volume`.
    """
    blocks = F.ceil(F.col(size) / block_rows).cast("int")
    if volume:
        blocks = F.least(F.greatest(blocks, F.ceil(F.col(volume) / block_volume).cast("int")), F.col(size).cast("int"))
    return (
        df.withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("cell", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
        .drop("other")
    )


def map_cells(df: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Run `compare` on the rows of each cell (column `cell`) and gather what it returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column("cell").to_numpy()
            cuts = np.flatnonzero(cell[1:] != cell[:-1]) + 1
            if rest and rest[-1].column("cell")[-1].as_py() != cell[0]:
                yield from found(rest)
                rest = []
            start = 0
            for cut in cuts:
                yield from found([*rest, batch.slice(start, cut - start)])
                rest, start = [], cut
            rest.append(batch.slice(start))
        if rest:
            yield from found(rest)

    def found(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(p.num_rows for p in parts) > 1 and (out := compare(pa.Table.from_batches(parts))) is not None:
            yield out

    return df.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets: the incidence matrix by its transpose."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1  # shingles of one document alone overlap with nothing
    shared = count[column] > 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), min(width, column[-1] + 1 - start)), dtype=np.float32)
        block[row[a:b], column[a:b] - start] = 1
        out += block @ block.T
    return out


def column_sets(rows: pa.Table, name: str) -> list[np.ndarray]:
    """A list column of a cell's rows as one array per row."""
    lists = rows[name].combine_chunks()
    flat, offsets = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_pylist()])
    return [flat[a:b] for a, b in zip(offsets, offsets[1:])]
