"""Reproducible stratified sampling, proportional to section and territory level.

Each row gets a uniform key from a seeded hash of its load sequence, so the draw
depends only on the seed and the data, never on partitioning.  Instead of sorting
every row of a stratum (one stratum may hold a third of the table), a row-level
filter keeps only rows whose key falls below a per-stratum bound set a few
standard deviations above the quota.  Candidates are checked against the quotas,
and any stratum left short takes all of its rows, so the result is exactly what a
full per-stratum sort would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.sources.workspace import checkpoint_dir, written

_TWO_POW_53 = float(2**53)
# Safety margin of the candidate bound, in standard deviations of the candidate count.
_MARGIN_SIGMAS = 6.0
_MARGIN_ROWS = 10.0
# Rows a ranking task should hold at most: keys are split into this many per bucket.
_ROWS_PER_BUCKET = 100_000


def uniform_key(seed: int, salt: str = "", order_col: str = spec.ORDER_COL) -> Column:
    """A uniform double in [0, 1) from a seeded 64-bit hash of the load sequence."""
    h = F.xxhash64(F.lit(f"{seed}:{salt}"), F.col(order_col))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def smallest_per_group(
    df: DataFrame, groups: list[str], key: str, tie: str, limit: Column, expected_rows: int
) -> DataFrame:
    """Rows with the `limit` smallest (key, tie) per group, exactly, without sorting a whole group.

    `key` is uniform in [0, 1), so splitting it into equal-width buckets spreads a
    group evenly.  Rows per (group, bucket) are counted, each bucket learns how
    many rows of its group come before it, and rows are ranked only inside their
    (group, bucket).  `expected_rows` (the most rows one group may hand to the
    ranking) sets the number of buckets so that no ranking task holds more than
    about `_ROWS_PER_BUCKET` rows; for small draws there is a single bucket.
    """
    buckets = max(1, -(-int(expected_rows) // _ROWS_PER_BUCKET))
    bucket = F.least(F.floor(F.col(key) * F.lit(float(buckets))).cast("int"), F.lit(buckets - 1))
    with_limit = df.withColumn("_bucket", bucket).withColumn("_limit", limit)
    counts = with_limit.groupBy(*groups, "_bucket", "_limit").agg(F.count(F.lit(1)).alias("_n"))
    # The offset window runs over the small (group, bucket) count table only.
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .where(F.col("_before") < F.col("_limit"))
        .select(*groups, "_bucket", "_before")
    )
    inside = Window.partitionBy(*groups, "_bucket").orderBy(F.col(key).asc(), F.col(tie).asc())
    ranked = with_limit.join(offsets, on=[*groups, "_bucket"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(inside)
    )
    return ranked.where(F.col("_rank") <= F.col("_limit")).drop("_bucket", "_limit", "_before", "_rank")


def stratum_quotas(labelled: DataFrame, n: int = spec.SAMPLE_SIZE, strata=spec.STRATA) -> DataFrame:
    """Rows and quota per stratum (a distinct pair of non-null section and level).

    quota = min(max(1, round(n * stratum_rows / total)), stratum_rows), halves to
    even, where total counts every row, null strata included.  The total is a sum
    over the grouped strata, so the facts are aggregated once.
    """
    strata = list(strata)
    counts = labelled.groupBy(*strata).agg(F.count(F.lit(1)).alias("stratum_rows"))
    total = F.sum("stratum_rows").over(Window.partitionBy())
    share = F.rint(F.lit(float(n)) * F.col("stratum_rows").cast("double") / total.cast("double"))
    quota = F.least(F.greatest(F.lit(1.0), share), F.col("stratum_rows").cast("double")).cast("long")
    not_null = F.lit(True)
    for c in strata:
        not_null = not_null & F.col(c).isNotNull()
    return counts.withColumn("quota", quota).where(not_null).select(*strata, "stratum_rows", "quota")


def stratified_sample(
    labelled: DataFrame,
    n: int = spec.SAMPLE_SIZE,
    seed: int = spec.SAMPLE_SEED,
    strata=spec.STRATA,
    order_col: str = spec.ORDER_COL,
) -> DataFrame:
    """Draw min(n, sum of quotas) distinct rows, each stratum giving its quota first.

    Within a stratum the quota rows with the smallest seeded keys are drawn, then a
    differently salted key picks n rows from their union.  Rows with a null section
    or level never appear; rows of every status can.
    """
    spark = labelled.sparkSession
    strata = list(strata)
    columns = labelled.columns
    quotas = written(stratum_quotas(labelled, n, strata), "quotas")
    q = F.col("quota").cast("double")
    bound = F.least(
        F.lit(1.0),
        (q + F.lit(_MARGIN_SIGMAS) * F.sqrt(q) + F.lit(_MARGIN_ROWS)) / F.col("stratum_rows").cast("double"),
    )
    keyed = labelled.withColumn("_u", uniform_key(seed, "", order_col))
    plan = quotas.select(*strata, "quota", bound.alias("_bound"))
    checkpoint_dir(spark)
    candidates = keyed.join(plan, on=strata).where(F.col("_u") < F.col("_bound")).checkpoint(eager=True)

    # Strata whose candidates fall short of their quota take every row instead.
    short = (
        candidates.groupBy(*strata)
        .agg(F.count(F.lit(1)).alias("_got"))
        .join(plan, on=strata, how="right")
        .where(F.coalesce(F.col("_got"), F.lit(0)) < F.col("quota"))
        .select(*strata, "quota")
    )
    if short.limit(1).count() > 0:
        extra = keyed.join(short, on=strata)
        candidates = candidates.join(short.select(*strata), on=strata, how="left_anti").unionByName(
            extra, allowMissingColumns=True
        )

    # The largest stratum hands at most about n rows (its quota) to the ranking.
    drawn = smallest_per_group(candidates, strata, "_u", order_col, F.col("quota"), n)
    trimmed = smallest_per_group(
        drawn.withColumn("_t", uniform_key(seed, "trim", order_col)).withColumn("_all", F.lit(0)),
        ["_all"],
        "_t",
        order_col,
        F.lit(n),
        n,
    )
    return trimmed.select(*columns)


# DuckDB statement of the quotas, used by the tests as an independent oracle.
STRATUM_QUOTAS_SQL = """
WITH counts AS (
  SELECT section, object_level, count(*) AS stratum_rows FROM observations GROUP BY section, object_level
), total AS (SELECT count(*) AS n FROM observations)
SELECT section, object_level, stratum_rows,
       least(greatest(1, round_even(1000.0 * stratum_rows / n, 0)), stratum_rows)::BIGINT AS quota
FROM counts, total
WHERE section IS NOT NULL AND object_level IS NOT NULL"""
