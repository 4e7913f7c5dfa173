"""Near-duplicate embeddings by a pivot-permutation index.

Every vector is described by the reference points (pivots) nearest to it, in order.
Similar vectors have nearly the same nearest pivots, so an inverted list per pivot
brings them together; how many pivots two vectors share decides which pairs are verified
by their exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.cells import column_sets, deal_cells, map_cells, overlaps
from panelkit.llm.components import connected_components, matrix_components
from panelkit.llm.tables import materialise

#: Nearest pivots that describe a vector.
DEPTH = 8
#: Pivots two vectors must share to be verified.
SHARED = 2
#: The pivots are this many times the square root of the number of vectors, up to MOST_PIVOTS.
PIVOT_FACTOR, MOST_PIVOTS = 4, 4096
#: Pivots are less similar to each other than this, so that a dense group of vectors has one.
PIVOT_COSINE = 0.7
#: Rows of a block of an inverted list.
BLOCK_ROWS = 1000


def _unit(rows: list[np.ndarray]) -> np.ndarray:
    vectors = np.array(rows, dtype=np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, vector_col: str) -> np.ndarray:
    """A repeatable random sample of distinct unit vectors, of bounded size, without similar ones."""
    n = min(MOST_PIVOTS, PIVOT_FACTOR * math.isqrt(vectors.count()) + DEPTH)
    rows = vectors.select(vector_col).orderBy(F.xxhash64(vector_col)).limit(n).collect()
    sample = _unit([r[0] for r in rows])
    free = np.ones(len(sample), dtype=bool)
    for i in range(len(sample)):
        if free[i]:
            free[i + 1 :] &= sample[i + 1 :] @ sample[i] < PIVOT_COSINE
    return sample[free]


def nearest_pivots(vector: Column | str, pivots: np.ndarray, depth: int = DEPTH) -> Column:
    """Numbers of the pivots nearest to a vector by cosine, nearest first."""

    @F.arrow_udf("array<bigint>")
    def ordered(rows: pa.Array) -> pa.Array:
        out = []
        vectors = column_sets(pa.table({"v": pa.chunked_array([rows])}), "v")
        for start in range(0, len(vectors), 1024):
            near = _unit(vectors[start : start + 1024]) @ pivots.T
            out += np.argsort(-near, axis=1, kind="stable")[:, :depth].tolist()
        return pa.array(out, pa.list_(pa.int64()))

    return ordered(vector)


def near_duplicate_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.98
) -> DataFrame:
    """Links and component of every vector, compared within its label.

    Returns id_col, n_links (other vectors at or above `cosine`), component_id (smallest
    id reachable over links, the own included) and kept (whether the row leads its
    component).  Null, zero or non-finite vectors and rows without a label link with
    nothing.  Equal vectors are compared once and counted as often as they occur.
    Vectors of different lengths are never compared.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialise(
        df.select(
            F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
            F.when(finite & F.exists(vector_col, lambda x: x != 0), F.col(vector_col)).alias("vector"),
        ),
        "vectors",
    )
    usable = rows.where("id is not null and label is not null and vector is not null")
    distinct = materialise(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    counted = [distinct.limit(0).selectExpr("id", "0L as n_links")]
    links = [distinct.limit(0).selectExpr("id as a", "id as b")]
    for (length,) in distinct.select(F.size("vector")).distinct().collect():
        same = distinct.where(F.size("vector") == length)
        found = materialise(_search(same, choose_pivots(same, "vector"), cosine), "vector-links")
        counted.append(found.groupBy("id").agg(F.sum("n_links").alias("n_links")))
        links.append(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    for more in (counted, links):
        while len(more) > 1:
            more.append(more.pop().union(more.pop()))
    groups = connected_components(links[0]).withColumnRenamed("node", "id")
    of_vector = distinct.join(counted[0], "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "id")
    return rows.join(of_vector, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _search(vectors: DataFrame, pivots: np.ndarray, cosine: float) -> DataFrame:
    """Per vector and inverted list: id, links counted there, and a link to the list's component."""
    indexed = vectors.withColumn("near", nearest_pivots("vector", pivots))
    posted = materialise(indexed.withColumn("pivot", F.explode("near")).withColumn("list", F.xxhash64("label", "pivot")), "inverted-lists")
    sizes = posted.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")

    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        near = column_sets(rows, "near")
        first = int(rows["pivot"][0].as_py())
        block = rows["block"].to_numpy()
        shared = overlaps(near)
        verify = shared >= min(SHARED, len(near[0]))
        verify &= overlaps([p[p < first] for p in near]) == 0  # each pair counts in the first list it shares
        if len(np.unique(block)) > 1:
            verify &= block[:, None] != block[None, :]
        np.fill_diagonal(verify, False)
        if not verify.any():
            return None
        unit = _unit(column_sets(rows, "vector"))
        linked = verify & (unit @ unit.T >= cosine)
        ids = rows["id"].to_numpy()
        n = linked @ rows["copies"].to_numpy()
        some = np.flatnonzero(n)
        if not len(some):
            return None
        roots = ids[matrix_components(linked)[some]]
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n[some]), pa.array(roots)], ["id", "n_links", "root"])

    cells = deal_cells(posted.join(sizes, "list"), "list", "size", "id", BLOCK_ROWS)
    return map_cells(cells, compare, "id bigint, n_links bigint, root bigint")
