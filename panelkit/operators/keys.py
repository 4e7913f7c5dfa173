"""Which columns identify an observation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import key_hash
from panelkit.sources.workspace import written

#: Columns that describe an observation rather than measure it.
DESCRIPTIVE_COLUMNS = tuple(c for c in spec.RAW_COLUMNS if c not in ("indicator_value", "comment"))
#: Relative error of the sketches, of which five are allowed for, and sets sketched in one pass.
SKETCH_ERROR, SETS_AT_ONCE = 0.02, 60


def identifying_columns(df: DataFrame, max_shared: float = 0.01) -> DataFrame:
    """The smallest sets of descriptive columns under which at most a share of all distinct descriptions coincide.

    One row per set of the smallest size that has any: key_columns (names joined by ', ') and shared, the exact
    number of descriptions that coincide with another.  A column without which even all others don't identify
    is in every answer, so only sets with these are tried.  Sketches of distinct counts rule most of them
    out in one pass; the rest are counted exactly, by two 64-bit hashes of their values.  Each value is itself
    hashed to 64 bits once, so that no text is moved, compared or hashed again for every set.
    """
    rows = written(df.select(*(key_hash(c).alias(c) for c in DESCRIPTIVE_COLUMNS)).distinct(), "descriptions")
    total = rows.count()

    def possible(sets: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        """Sets that may leave few enough descriptions shared, as far as sketches can tell."""
        kept = []
        for i in range(0, len(sets), SETS_AT_ONCE):
            part = sets[i : i + SETS_AT_ONCE]
            distinct = rows.agg(*(F.approx_count_distinct(F.xxhash64(*s), SKETCH_ERROR) for s in part)).first()
            kept += [s for s, n in zip(part, distinct) if total - n * (1 + 5 * SKETCH_ERROR) <= max_shared * total]
        return kept

    def identifying(sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
        """Exact numbers of shared descriptions, of the sets that leave few enough."""
        found = {}
        for i in range(0, len(sets), SETS_AT_ONCE):
            part = sets[i : i + SETS_AT_ONCE]
            keys = F.explode(F.array(*(F.struct(F.lit(k).alias("set"), F.xxhash64(*s).alias("a"), F.xxhash64(*reversed(s)).alias("b")) for k, s in enumerate(part))))
            same = rows.select(keys.alias("k")).groupBy("k").agg(F.count("*").alias("n"))
            shared = same.groupBy("k.set").agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))).collect()
            found |= {part[k]: n for k, n in sorted(shared) if n <= max_shared * total}
        return found

    without = {c: tuple(x for x in DESCRIPTIVE_COLUMNS if x != c) for c in DESCRIPTIVE_COLUMNS}
    enough = identifying(list(without.values())) if total else {}
    needed = {c for c, others in without.items() if others not in enough}
    found: dict[tuple[str, ...], int] = {}
    for size in range(max(1, len(needed)), len(DESCRIPTIVE_COLUMNS) + 1) if total else ():
        if found := identifying(possible([s for s in combinations(DESCRIPTIVE_COLUMNS, size) if needed <= set(s)])):
            break
    return df.sparkSession.createDataFrame([(", ".join(s), n) for s, n in found.items()], "key_columns string, shared bigint")
