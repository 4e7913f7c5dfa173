"""Jaccard join of documents on word n-grams, reported as groups of linked documents.

Two documents link when their sets of word shingles have a Jaccard similarity at or
above a threshold.  The join is a product of the sparse document by shingle matrix
with its transpose, done in blocks, after everything that cannot reach the threshold
has been ruled out:

1. One scan gives each document the size of its set, a digest of it and its smallest
   shingle hashes.  Documents with equal sets become one row.
2. In the sorted union of two linked sets at most a quarter of the shingles belong to
   one set only, so two neighbouring shingles are shared.  For sets within the kept
   hashes this is certain; for larger ones the chance to miss a pair at the threshold
   is below 1e-9, as for a hash collision.  Documents that share such neighbours meet.
3. Those that meet are compared by their kept hashes and sizes; what remains is grouped.
4. Inside the groups the whole sets are multiplied and the exact similarity decides.

No stage gathers a group of unbounded size, and pairs are counted inside a block of the
product, never written out.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.cells import column_sets, deal_cells, map_cells, overlaps
from panelkit.llm.components import block_links, connected_components
from panelkit.llm.tables import materialise
from panelkit.llm.words import hash_words, mix, slices

#: Smallest shingle hashes kept for each document.
KEPT = 40
#: Of these, two documents at a similarity of 0.75 share fewer than this with a chance below 1e-8.
LEAST_SHARED = 12
#: Rows, and about the shingles, of a block of the matrix product.
BLOCK_ROWS, BLOCK_SHINGLES = 500, 400_000
#: Bits of the filter that keeps texts without a possible partner out of the shuffle (1 MB).
FILTER_BITS = 1 << 23
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: Iterable[str | None] | pa.Array, words: int = 5) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of
    fewer words is one shingle; a text without words, or null, has none.
    """
    return [found for part in slices(texts) for found in _slice_sets(part, words)]


def _slice_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    word, ends = hash_words(texts)[:2]
    joined = np.zeros(max(0, len(word) - words + 1), dtype=np.uint64)
    for k in range(words):
        joined = joined * _STEP + word[k : k + len(joined)]
    joined = mix(joined)
    out, start = [], 0
    for stop in ends:
        if stop - start >= words:
            out.append(np.unique(joined[start : stop - words + 1]))
        elif stop > start:
            short = np.uint64(stop - start)
            for w in word[start:stop]:
                short = mix(short.reshape(1) * _STEP + w)[0]
            out.append(np.array([short], dtype=np.uint64))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
        start = stop
    return out


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def shingle_set(text: Column | str, words: int = 5) -> Column:
    """Distinct word shingles of a text as 64-bit hashes (array of bigint)."""

    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        return _lists(shingle_sets(texts, words))

    return hashes(text)


def _signature(text: Column | str, words: int) -> Column:
    @F.arrow_udf("n bigint, total bigint, mixed bigint, lowest array<bigint>")
    def signed(texts: pa.Array) -> pa.Array:
        sums, lowest = [], []
        for part in slices(texts):
            for s in _slice_sets(part, words):
                sums.append((len(s), s.sum(dtype=np.uint64), mix(s ^ _STEP).sum(dtype=np.uint64)))
                lowest.append(s[: KEPT + 1].copy())
        size, total, mixed = np.array(sums, dtype=np.uint64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([*(pa.array(c.copy().view(np.int64)) for c in (size, total, mixed)), _lists(lowest)], ["n", "total", "mixed", "lowest"])

    return signed(text)


def _compare_lowest(percent: int):
    """Links of documents whose sizes and kept hashes leave the threshold possible."""

    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
        low, high = np.minimum.outer(n, n), np.maximum.outer(n, n)
        possible = 100 * low >= percent * high
        np.fill_diagonal(possible, False)
        if not possible.any():
            return None
        shared = overlaps([s[:KEPT] for s in column_sets(rows, "lowest")])
        return block_links(ids, possible & (shared >= np.minimum(LEAST_SHARED, np.ceil(low * percent / 125))), rows["block"].to_numpy())

    return compare


def _compare_whole(percent: int):
    """Links of documents whose whole sets reach the threshold."""

    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
        both = overlaps(column_sets(rows, "shingles")).astype(np.int64)
        linked = 100 * both >= percent * (np.add.outer(n, n) - both)
        return block_links(ids, linked, rows["block"].to_numpy())

    return compare


def ngram_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Size of the shingle set and component of every document, one row per input row.

    Returns id_col, n_shingles and component_id: the smallest id reachable over links,
    the document's own included.  `percent` is the threshold, from 75 to 100.  Null or
    empty texts have no shingles and link with nothing; rows that repeat an id are all
    kept, and a row with a null id counts as unlinked and has a null component.
    """
    if not 75 <= percent <= 100:
        raise ValueError("the search for candidates covers thresholds from 75 to 100 percent")
    signed = materialise(
        docs.select(F.col(id_col).cast("bigint").alias("id"), _signature(text_col, words).alias("s")).select("id", "s.*"), "shingles"
    )
    sets = materialise(
        signed.where("n > 0 and id is not null").groupBy("n", "total", "mixed").agg(F.min(F.struct("id", "lowest")).alias("first"))
        .select("n", "total", "mixed", "first.*"),
        "distinct-sets",
    )
    near = materialise(_candidates(sets, percent), "candidates")
    groups = connected_components(near)
    sizes = groups.join(sets.select(F.col("id").alias("node"), "n"), "node").groupBy("component").agg(F.count("*").alias("size"), F.sum("n").alias("shingle_count"))
    members = materialise(groups.join(sizes, "component"), "groups")
    whole = (
        docs.select(F.col(id_col).cast("bigint").alias("node"), text_col).where(may_hold(members, "node"))
        .join(members, "node")
        .select(F.col("node").alias("id"), "component", "size", "shingle_count", shingle_set(text_col, words).alias("shingles"))
        .withColumn("n", F.size("shingles").cast("bigint"))
    )
    cells = deal_cells(whole, "component", "size", "id", BLOCK_ROWS, "shingle_count", BLOCK_SHINGLES)
    linked = materialise(map_cells(cells, _compare_whole(percent), "a bigint, b bigint"), "links")
    found = connected_components(linked).withColumnRenamed("node", "id")
    of_set = sets.join(found, "id", "left").select("n", "total", "mixed", F.coalesce("component", "id").alias("component_id"))
    return signed.join(of_set, ["n", "total", "mixed"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def may_hold(rows: DataFrame, col: str) -> Column:
    """False only for values that the column doesn't hold, by a bitmap of their hashes.

    The bitmap has a fixed size: with very many values it lets more through, never less.
    """
    bit, width = F.pmod(F.xxhash64(col), F.lit(FILTER_BITS)), 32768
    parts = rows.groupBy(F.floor(bit / width).alias("part")).agg(F.bitmap_construct_agg(bit % width)).collect()
    bits = np.zeros((FILTER_BITS // width, width // 8), dtype=np.uint8)
    for part, found in parts:
        bits[part] = np.frombuffer(found, dtype=np.uint8)
    bits = bits.ravel()

    @F.arrow_udf("boolean")
    def held(at: pa.Array) -> pa.Array:
        place = at.to_numpy()
        return pa.array((bits[place >> 3] >> (place & 7) & 1).astype(bool))

    return held(bit)


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents that may reach the threshold.

    A key of many documents, such as a common passage, is split by the sizes of their sets before
    its rows are dealt into blocks: sizes that differ by more than the threshold cannot link.
    """
    neighbours = F.transform(F.slice("lowest", 1, F.size("lowest") - 1), lambda x, i: F.xxhash64(x, F.get("lowest", i + 1)))
    keys = sets.where("n > 1").select("id", "n", F.explode(neighbours).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    level = F.floor(F.log("n") / float(np.log(100.001 / min(percent, 99))))
    met = keys.join(shared, "key")
    small = met.where(F.col("size") <= BLOCK_ROWS).select("id", "key", "size")
    split = materialise(met.where(F.col("size") > BLOCK_ROWS).select("id", F.explode(F.array(level, level + 1)).alias("level"), "key").withColumn("key", F.xxhash64("key", "level")), "common-keys")
    large = split.join(split.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key").select("id", "key", "size")
    meeting = small.union(large).join(sets.select("id", "n", "lowest"), "id")
    return map_cells(deal_cells(meeting, "key", "size", "id", BLOCK_ROWS), _compare_lowest(percent), "a bigint, b bigint").distinct()
