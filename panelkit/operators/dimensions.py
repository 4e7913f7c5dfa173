"""Reference tables derived from the facts: catalogue, territories, sections.

Each is one aggregation over the facts.  Spark aggregates partially on every map
task before the shuffle, so a hot indicator or section (even a third of all rows)
reaches the reducers as one partial row per map task, never as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import count_where, is_ok, key_hash, known_unit, percent_text, round_half_even, year_span
from panelkit.sources.workspace import written


def _commonest_unit() -> Column:
    """The unit with most rows among counted units; the smallest in code-point order wins a tie."""
    return F.min_by("unit", F.when(F.col("unit").isNotNull(), F.struct(-F.col("n"), F.col("unit"))))


def primary_unit(df: DataFrame) -> DataFrame:
    """Most frequent real unit per indicator code, over rows of every status.

    Units 'ND', 'CD' and null are ignored; ties go to the smallest unit in
    code-point order.  Codes with no real unit are absent.
    """
    counted = (
        df.select("indicator_code", known_unit().alias("unit"))
        .where(F.col("indicator_code").isNotNull() & F.col("unit").isNotNull())
        .groupBy("indicator_code", "unit")
        .agg(F.count("*").alias("n"))
    )
    return counted.groupBy("indicator_code").agg(_commonest_unit().alias("primary_unit"))


def attach_primary_unit(df: DataFrame) -> DataFrame:
    """Every row plus its indicator's primary unit (null when there is none).

    The unit table is written first: it has one row per indicator, so Spark knows that
    it is small and broadcasts it, and the facts are not shuffled.
    """
    units = written(primary_unit(df), "units")
    return df.join(units, on="indicator_code", how="left").select(*df.columns, "primary_unit")


def first_row_per_key(df: DataFrame, keys=("indicator_code",), order_col: str = spec.ORDER_COL) -> DataFrame:
    """The first whole row, in load order, for each value of the key.

    Nulls in key columns form one group.  The smallest load sequence of each key is found
    first; only the rows that have it are then aggregated whole, so long rows are
    not sorted.
    """
    keys = list(keys)
    least = written(df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(order_col), "first-rows")
    df = df.join(least, on=order_col, how="left_semi").select(*df.columns)
    first = F.min_by(F.struct(*df.columns), F.col(order_col)).alias("_first")
    return df.withColumn("_key", key_hash(*keys)).groupBy("_key", *keys).agg(first).select("_first.*")


def indicator_catalogue(df: DataFrame, order_col: str = spec.ORDER_COL) -> DataFrame:
    """One row per indicator code: first-seen name and section, and primary unit.

    Rows with a null code form one more row, whose primary unit is null.  The facts are
    counted per code, name, section and unit by a hash aggregation; the few rows that
    gives decide the rest.
    """
    counted = df.groupBy("indicator_code", "indicator_name", "section", known_unit().alias("unit")).agg(
        F.min(order_col).alias("first"), F.count("*").alias("n")
    )
    return catalogue_of_counts(counted)


def catalogue_of_counts(counted: DataFrame) -> DataFrame:
    """The indicator catalogue from rows counted by code, name, section and unit, with their first place."""
    by_unit = counted.groupBy("indicator_code", "unit").agg(
        F.min_by(F.struct("indicator_name", "section"), "first").alias("names"), F.min("first").alias("first"), F.sum("n").alias("n")
    )
    agg = by_unit.groupBy("indicator_code").agg(F.min_by("names", "first").alias("_first"), _commonest_unit().alias("_unit"))
    return agg.select(
        "indicator_code",
        F.col("_first.indicator_name").alias("indicator_name"),
        F.col("_first.section").alias("section"),
        F.when(F.col("indicator_code").isNotNull(), F.col("_unit")).alias("primary_unit"),
    )


def territory_reference(df: DataFrame) -> DataFrame:
    """Distinct (object_name, object_level, object_oktmo, object_okato), nulls equal."""
    return df.select(*spec.TERRITORY_COLUMNS).distinct()


def _section_aggregates(labelled: DataFrame) -> list:
    return [
        F.count("indicator_code").alias("row_count"),
        F.countDistinct("indicator_code").alias("indicator_count"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
        F.count_if(is_ok()).alias("_ok"),
        F.count(F.lit(1)).alias("_all"),
    ]


def section_coverage(labelled: DataFrame) -> DataFrame:
    """Per non-null section: rows with a code, distinct codes, year span and ok share.

    pct_ok divides the ok rows by all of the section's rows (null-code and
    null-status rows included) and rounds to four decimals, halves to even.
    """
    return (
        labelled.where(F.col("section").isNotNull())
        .groupBy("section")
        .agg(*_section_aggregates(labelled))
        .select(
            "section",
            "row_count",
            "indicator_count",
            "year_min",
            "year_max",
            round_half_even(F.col("_ok") / F.col("_all"), 4).alias("pct_ok"),
        )
    )


def section_summary(labelled: DataFrame) -> DataFrame:
    """Section coverage for the quality report, with text year span and share.

    position ranks sections by rows, largest first, ties to the section name.  The
    ranking window sorts one row per section, never fact rows.
    """
    agg = (
        labelled.where(F.col("section").isNotNull())
        .groupBy("section")
        .agg(*_section_aggregates(labelled))
    )
    rank = Window.orderBy(F.col("row_count").desc(), F.col("section").asc())
    return agg.select(
        F.row_number().over(rank).alias("position"),
        "section",
        F.col("row_count").alias("rows"),
        F.col("indicator_count").alias("indicators"),
        year_span(F.col("year_min"), F.col("year_max")).alias("years"),
        percent_text(F.col("_ok") / F.col("_all")).alias("pct_ok"),
    )


def territories_by_level(territories: DataFrame) -> DataFrame:
    """Territory reference rows per non-null level (rows, not distinct names)."""
    return (
        territories.where(F.col("object_level").isNotNull())
        .groupBy("object_level")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def catalogue_cardinality(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows (the null-code row included) and distinct non-null sections."""
    return catalogue.agg(
        F.count(F.lit(1)).alias("indicators"),
        F.countDistinct("section").alias("sections"),
    )


def valid_rows_by_section(labelled: DataFrame) -> DataFrame:
    """Ok rows per non-null section, largest first; sections with none are absent."""
    counts = (
        labelled.where(is_ok() & F.col("section").isNotNull())
        .groupBy("section")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rank = Window.orderBy(F.col("rows").desc(), F.col("section").asc())
    return counts.select("section", "rows", F.row_number().over(rank).alias("position"))


def section_year_status(labelled: DataFrame) -> DataFrame:
    """Rows, ok rows and ok share per non-null section and year present together."""
    return (
        labelled.where(F.col("section").isNotNull())
        .groupBy("section", "year")
        .agg(F.count(F.lit(1)).alias("rows"), count_where(is_ok()).alias("rows_ok"))
        .withColumn("ok_share", F.col("rows_ok") / F.col("rows"))
    )


# DuckDB statements of the results above, used by the tests as independent oracles.
def primary_unit_sql(relation: str) -> str:
    """Most frequent real unit per code over a relation with the raw columns."""
    return f"""
SELECT indicator_code, indicator_unit AS primary_unit FROM (
  SELECT indicator_code, indicator_unit,
         row_number() OVER (PARTITION BY indicator_code ORDER BY count(*) DESC, indicator_unit) AS rn
  FROM {relation}
  WHERE indicator_code IS NOT NULL AND indicator_unit IS NOT NULL AND indicator_unit NOT IN ('ND', 'CD')
  GROUP BY indicator_code, indicator_unit
) WHERE rn = 1"""


def catalogue_sql(relation: str) -> str:
    """The indicator catalogue over a relation with row_seq and the raw columns."""
    return f"""
WITH firsts AS (
  SELECT indicator_code, indicator_name, section FROM {relation}
  QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY row_seq) = 1
), units AS ({primary_unit_sql(relation)})
SELECT f.indicator_code, f.indicator_name, f.section,
       CASE WHEN f.indicator_code IS NOT NULL THEN u.primary_unit END AS primary_unit
FROM firsts f LEFT JOIN units u ON f.indicator_code = u.indicator_code"""


PRIMARY_UNIT_SQL = primary_unit_sql("observations")
ATTACH_PRIMARY_UNIT_SQL = spec.LABELLED_OBSERVATIONS_SQL + """,
units AS (""" + PRIMARY_UNIT_SQL + """)
SELECT l.*, u.primary_unit FROM labelled l LEFT JOIN units u USING (indicator_code)"""
FIRST_ROW_PER_CODE_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT * FROM labelled
QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY row_seq) = 1"""
INDICATOR_CATALOGUE_SQL = catalogue_sql("observations")
TERRITORY_REFERENCE_SQL = """
SELECT DISTINCT object_name, object_level, object_oktmo, object_okato FROM observations"""
SECTION_COVERAGE_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT section,
       count(indicator_code) AS row_count,
       count(DISTINCT indicator_code) AS indicator_count,
       min(year) AS year_min, max(year) AS year_max,
       round_even(count(*) FILTER (WHERE value_status = 'ok')::DOUBLE / count(*) * 10000, 0) / 10000 AS pct_ok
FROM labelled WHERE section IS NOT NULL GROUP BY section"""
SECTION_SUMMARY_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT row_number() OVER (ORDER BY count(indicator_code) DESC, section)::INTEGER AS position,
       section,
       count(indicator_code) AS rows,
       count(DISTINCT indicator_code) AS indicators,
       min(year)::VARCHAR || '–' || max(year)::VARCHAR AS years,
       printf('%.1f', 100.0 * count(*) FILTER (WHERE value_status = 'ok')::DOUBLE / count(*)) || '%' AS pct_ok
FROM labelled WHERE section IS NOT NULL GROUP BY section"""
TERRITORIES_BY_LEVEL_SQL = """
SELECT object_level, count(*) AS rows FROM (""" + TERRITORY_REFERENCE_SQL + """)
WHERE object_level IS NOT NULL GROUP BY object_level"""
CATALOGUE_CARDINALITY_SQL = """
SELECT count(*) AS indicators, count(DISTINCT section) AS sections FROM (""" + INDICATOR_CATALOGUE_SQL + ")"
VALID_ROWS_BY_SECTION_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT section, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, section)::INTEGER AS position
FROM labelled WHERE value_status = 'ok' AND section IS NOT NULL GROUP BY section"""
STATUS_BY_SECTION_YEAR_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT section, year, count(*) AS rows,
       count(*) FILTER (WHERE value_status = 'ok') AS rows_ok,
       count(*) FILTER (WHERE value_status = 'ok')::DOUBLE / count(*) AS ok_share
FROM labelled WHERE section IS NOT NULL GROUP BY section, year"""
