"""Validation job: checks, profile and section summary, then a pass/fail verdict.

The reports are written first (checks, profile, profile metrics, section
summary), and the verdict is computed from the written checks, so the reason for
a rejection can always be read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.dimensions import section_summary
from panelkit.operators.profile import dataset_profile, profile_metrics
from panelkit.operators.quality import quality_gate, quality_report
from panelkit.operators.rows import published_columns
from panelkit.operators.sampling import stratified_sample
from panelkit.sources.readers import glob_paths
from panelkit.sources.sinks import write_parquet


def validate_facts(
    facts: DataFrame,
    out_dir: str,
    sample_mode: bool = False,
    fail_on_warn: bool = False,
    ignore_warn=(),
) -> DataFrame:
    """Write the quality reports of published facts to `out_dir` and return the verdict.

    Outputs: `checks.parquet`, `profile.parquet`, `profile_metrics.parquet` and
    `section_summary.parquet`.  The verdict row holds n_ok, n_warn, n_ignored,
    n_fail and passed.
    """
    spark = facts.sparkSession
    base = out_dir.rstrip("/")
    # The checks and the profile are two aggregations on purpose: folded into one,
    # the profile's distinct counts make Spark expand every row for all the checks'
    # aggregates too, which measured several times slower than two scans.
    write_parquet(quality_report(facts, sample_mode=sample_mode), f"{base}/checks.parquet")
    profile_path = write_parquet(dataset_profile(facts), f"{base}/profile.parquet")
    write_parquet(profile_metrics(spark.read.parquet(profile_path)), f"{base}/profile_metrics.parquet")
    write_parquet(section_summary(facts), f"{base}/section_summary.parquet")
    checks = spark.read.parquet(f"{base}/checks.parquet")
    return quality_gate(checks, fail_on_warn=fail_on_warn, ignore_warn=ignore_warn)


def validate_dataset(labelled: DataFrame, out_dir: str, fail_on_warn: bool = False, ignore_warn=()) -> DataFrame:
    """Validate the full published facts (published columns only)."""
    return validate_facts(published_columns(labelled), out_dir, False, fail_on_warn, ignore_warn)


def validate_sample(
    labelled: DataFrame,
    out_dir: str,
    n: int = spec.SAMPLE_SIZE,
    seed: int = spec.SAMPLE_SEED,
    fail_on_warn: bool = False,
    ignore_warn=(),
) -> DataFrame:
    """Validate the stratified sample in sample mode (the row-count check always passes)."""
    sample = published_columns(stratified_sample(labelled, n, seed))
    return validate_facts(sample, out_dir, True, fail_on_warn, ignore_warn)


def validate_chosen(
    spark: SparkSession, published: str, out_dir: str, path: str | None = None, sample_mode: bool = False,
    fail_on_warn: bool = False, ignore_warn=(),
) -> DataFrame:
    """Validate an explicit path, else the first published sample in sample mode, else the full facts.

    Returns the number of rows read and the verdict; a missing input is an error.
    """
    if path is None and sample_mode:
        samples = glob_paths(spark, f"{published.rstrip('/')}/sample*.parquet")
        if not samples:
            raise FileNotFoundError(f"no sample in {published}")
        path = samples[0]
    facts = spark.read.parquet(path or f"{published.rstrip('/')}/facts.parquet").drop(spec.ORDER_COL)
    verdict = validate_facts(facts, out_dir, sample_mode, fail_on_warn, ignore_warn)
    return verdict.select(F.lit(facts.count()).cast("bigint").alias("rows"), "*")
