"""The four stock analyses of the panel, run as one job."""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.dimensions import valid_rows_by_section
from panelkit.operators.explore import indicator_slice, mean_pivot_by_year, top_latest_first_row, top_latest_max_row
from panelkit.sources.readers import glob_paths, path_exists, read_in_file_order


def standard_analyses(labelled: DataFrame) -> dict[str, DataFrame]:
    """Product ranking, wage pivot, population ranking and valid rows per section.

    * product_ranking: regions by gross regional product in the latest year (first row each);
    * wage_pivot: mean monthly wages per federal district and year from 2015;
    * population_ranking: regions by population in the latest year (largest row each);
    * valid_rows_by_section: ok rows per section.
    """
    return {
        "product_ranking": top_latest_first_row(indicator_slice(labelled, spec.PRODUCT_PATTERNS, spec.LEVEL_REGION)),
        "wage_pivot": mean_pivot_by_year(indicator_slice(labelled, spec.WAGE_PATTERNS, spec.LEVEL_DISTRICT)),
        "population_ranking": top_latest_max_row(
            indicator_slice(labelled, spec.POPULATION_PATTERNS, spec.LEVEL_REGION)
        ),
        "valid_rows_by_section": valid_rows_by_section(labelled),
    }


def analysis_rows(results: dict[str, DataFrame]) -> DataFrame:
    """All rows of the four results in one table: analysis, position, label, year, value, unit.

    The wage grid gives one row per territory and year with a value.
    """
    def ranking(name: str) -> DataFrame:
        return results[name].selectExpr("position", "object_name as label", "year", "indicator_value as value", "indicator_unit as unit")

    grid = results["wage_pivot"]
    years = [c for c in grid.columns if c != "object_name"]
    cells = grid.select("object_name", F.explode(F.array(*(F.struct(F.lit(int(y)).alias("year"), F.col(y).alias("value")) for y in years))).alias("c")) if years else None
    parts = {
        "product": ranking("product_ranking"),
        "population": ranking("population_ranking"),
        "sections": results["valid_rows_by_section"].selectExpr("position", "section as label", "cast(null as int) as year", "cast(rows as double) as value", "cast(null as string) as unit"),
    }
    if cells is not None:
        parts["wages"] = cells.where("c.value is not null").selectExpr("cast(null as int) as position", "object_name as label", "c.year as year", "cast(c.value as double) as value", "cast(null as string) as unit")
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("analysis"), "*") for name, df in parts.items()])


def analyse_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four analyses of a published data set; of its first sample, with a warning, without full facts."""
    facts = f"{folder.rstrip('/')}/facts.parquet"
    if not path_exists(spark, facts):
        samples = glob_paths(spark, f"{folder.rstrip('/')}/sample*.parquet")
        if not samples:
            raise FileNotFoundError(f"{folder} holds neither facts nor a sample")
        warnings.warn(f"no full facts in {folder}: results from {samples[0]} may be incomplete", stacklevel=2)
        facts = samples[0]
    return standard_analyses(read_in_file_order(spark, facts))
