"""Sketch-based summaries for tables too large for exact distinct counts or sorts.

Quantiles come from Spark's mergeable quantile sketch and distinct counts from
HyperLogLog sketches: each task builds a fixed-size sketch and only sketches are
shuffled, so a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import is_nan, is_ok, key_hash
from panelkit.operators.profile import HLL_LG_CONFIG_K

# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_value_quantiles(labelled: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of each indicator's valid values (NaN skipped).

    n_values is exact; q25, q50 and q75 are values of the indicator whose rank is
    within n_values / accuracy of the exact rank.
    """
    values = labelled.where(is_ok() & F.col("indicator_code").isNotNull() & ~is_nan("indicator_value"))
    q = F.percentile_approx("indicator_value", [0.25, 0.5, 0.75], accuracy)
    return (
        values.groupBy("indicator_code")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select(
            "indicator_code",
            "n_values",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def series_hash(columns=spec.SERIES_COLUMNS):
    """A 64-bit hash of a series' columns in which a null differs from any value."""
    return key_hash(*columns)


def approx_distinct_series(df: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Rows (exact) and distinct series (sketched) per non-null section.

    A series is a distinct (indicator, breakdown, four territory columns)
    combination, nulls equal.  Sketch counts are exact while few series exist.
    """
    return (
        df.where(F.col("section").isNotNull())
        .groupBy("section")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(series_hash(), lg_config_k)).alias("series"),
        )
    )
