"""Reference tables kept up to date from stored summaries, one per edition.

An edition's summary counts its rows by indicator, name, section and unit, and lists its territories;
catalogue, objects and sections follow from the summaries of all editions.  After a release only the
editions whose rows it changes are summarised again.  Every update writes a version of its own, which
counts once it is complete, so a stopped run leaves the earlier summaries and tables in use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import is_ok, known_unit, round_half_even
from panelkit.operators.dimensions import catalogue_of_counts
from panelkit.operators.release import apply_release, clashing_rows
from panelkit.plans.publish import COMPLETE, current_version, new_version
from panelkit.sources.readers import mark_complete
from panelkit.sources.sinks import write_parquet
from panelkit.sources.workspace import written

SUMMARIES, TABLES = ("indicators", "territories"), ("catalogue", "objects", "sections")


def summarise_editions(labelled: DataFrame) -> dict[str, DataFrame]:
    """The two summary tables of every edition (source) in the rows; rows without a source are one edition."""
    counts = labelled.groupBy("source", "indicator_code", "indicator_name", "section", known_unit().alias("unit")).agg(
        F.min(spec.ORDER_COL).alias("first"), F.count("*").alias("n"), F.count_if(is_ok()).alias("ok"), F.min("year").alias("year_min"), F.max("year").alias("year_max")
    )
    return {"indicators": counts, "territories": labelled.select("source", *spec.TERRITORY_COLUMNS).distinct()}


def tables_of_summaries(summaries: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Catalogue, objects and sections over all summarised editions."""
    counts = summaries["indicators"]
    sections = counts.where("section is not null").groupBy("section").agg(
        F.coalesce(F.sum(F.when(F.col("indicator_code").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("row_count"), F.countDistinct("indicator_code").alias("indicator_count"),
        F.min("year_min").alias("year_min"), F.max("year_max").alias("year_max"), round_half_even(F.sum("ok") / F.sum("n"), 4).alias("pct_ok"),
    )
    return {"catalogue": catalogue_of_counts(counts), "objects": summaries["territories"].select(*spec.TERRITORY_COLUMNS).distinct(), "sections": sections}


def _store(spark: SparkSession, summaries: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write summaries and the tables that follow from them as a new version; return the tables."""
    folder = new_version(out_dir)
    stored = {name: spark.read.parquet(write_parquet(df, f"{folder}/{name}-by-edition.parquet")) for name, df in summaries.items()}
    tables = {name: spark.read.parquet(write_parquet(df, f"{folder}/{name}.parquet")) for name, df in tables_of_summaries(stored).items()}
    mark_complete(spark, f"{folder}/{COMPLETE}")
    return tables


def store_reference_tables(labelled: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Summarise every edition and write the three tables for the first time."""
    return _store(labelled.sparkSession, summarise_editions(labelled), out_dir)


def changed_editions(observations: DataFrame, release: DataFrame) -> DataFrame:
    """Editions whose rows a release changes: those it carries, and those that lose a row to an equal load sequence."""
    return release.select("source").union(clashing_rows(observations, release, "source").select("source")).distinct()


def update_reference_tables(observations: DataFrame, release: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Bring stored summaries and tables up to date after a release, and return the tables.

    Summaries of unchanged editions are taken over as stored; their rows are not read.
    """
    spark = observations.sparkSession
    folder = current_version(spark, out_dir)
    changed = written(changed_editions(observations, release), "changed-editions").withColumnRenamed("source", "changed")
    ours = F.col("source").eqNullSafe(F.col("changed"))
    # Editions that the release carries come from it alone; the others lose or gain single rows.
    merged = apply_release(observations.join(F.broadcast(changed) if changed.count() <= 10_000 else changed, ours, "left_semi"), release)
    new = summarise_editions(merged)
    kept = {name: spark.read.parquet(f"{folder}/{name}-by-edition.parquet").join(changed, ours, "left_anti") for name in SUMMARIES}
    return _store(spark, {name: kept[name].unionByName(new[name]) for name in SUMMARIES}, out_dir)


def reference_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of the three tables in one, with their table's name; columns that a table lacks are null."""
    named = [tables[name].select(F.lit(name).alias("table_name"), "*") for name in TABLES]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    return rows.select("table_name", *spec.CATALOGUE_COLUMNS, *spec.TERRITORY_COLUMNS, "row_count", "indicator_count", "year_min", "year_max", "pct_ok")
