"""Data-set profiles: headline metrics, status counts and per-column nulls.

Every profile is one aggregation over the facts: a single scan whose partial
aggregates are merged after a one-row-per-task shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import (
    count_where,
    edition_year,
    is_nan,
    is_ok,
    nan_to_null,
    percent_text,
    share,
    thousands,
    year_span,
)

PROFILE_METRICS = (
    "total_rows",
    "total_indicators",
    "total_regions",
    "total_sections",
    "year_min",
    "year_max",
    "source_count",
    "rows_ok",
    "rows_no_data",
    "rows_hidden",
    "valid_value_min",
    "valid_value_max",
    "valid_value_mean",
)

# Sketch size of the approximate profile: 2^14 buckets give a relative standard
# error near 0.8%, and counts stay exact while the sketch is in its list mode.
HLL_LG_CONFIG_K = 14


def _status_is(label: str):
    return F.coalesce(F.col(spec.STATUS_COL) == F.lit(label), F.lit(False))


def _valid_value():
    return F.when(is_ok(), nan_to_null("indicator_value"))


def _exact_and_value_metrics() -> dict:
    return {
        "total_rows": F.count(F.lit(1)),
        "year_min": F.min("year"),
        "year_max": F.max("year"),
        "rows_ok": F.count_if(_status_is(spec.STATUS_OK)),
        "rows_no_data": F.count_if(_status_is(spec.STATUS_NO_DATA)),
        "rows_hidden": F.count_if(_status_is(spec.STATUS_HIDDEN)),
        "valid_value_min": F.min(_valid_value()),
        "valid_value_max": F.max(_valid_value()),
        "valid_value_mean": F.avg(_valid_value()),
    }


def _region_name():
    return F.when(F.col("object_level") == F.lit(spec.LEVEL_REGION), F.col("object_name"))


def profile_aggregates() -> dict:
    """The thirteen profile metrics as aggregate columns, by metric name.

    Exposed so a job can compute them in the same aggregation as other metrics.
    """
    m = _exact_and_value_metrics()
    m.update(
        {
            "total_indicators": F.countDistinct("indicator_code"),
            "total_regions": F.countDistinct(_region_name()),
            "total_sections": F.countDistinct("section"),
            "source_count": F.countDistinct("source"),
        }
    )
    return {k: m[k].alias(k) for k in PROFILE_METRICS}


def dataset_profile(labelled: DataFrame) -> DataFrame:
    """The thirteen headline metrics in one row (distinct counts are exact).

    Distinct counts skip nulls; total_regions counts names at region level.  Valid
    value min, max and mean skip NaN and are null when no valid value remains.
    """
    return labelled.agg(*profile_aggregates().values())


def approx_dataset_profile(labelled: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """The headline profile with sketched distinct counts, for very large tables.

    Distinct counts come from HyperLogLog sketches, which merge across tasks in a
    fixed small size instead of shuffling distinct values; they are exact while
    few values exist.  All other metrics are exact.
    """

    def sketched(col):
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))

    m = _exact_and_value_metrics()
    m.update(
        {
            "total_indicators": sketched(F.col("indicator_code")),
            "total_regions": sketched(_region_name()),
            "total_sections": sketched(F.col("section")),
            "source_count": sketched(F.col("source")),
        }
    )
    return labelled.agg(*[m[k].alias(k) for k in PROFILE_METRICS])


def profile_metrics(profile: DataFrame) -> DataFrame:
    """The profile as twelve labelled text metrics, as the quality report shows them.

    Integers carry ',' thousands separators, shares one decimal (halves to even)
    and valid values four decimals.
    """
    total = F.col("total_rows")

    def counted(c):
        return F.concat(thousands(F.col(c)), F.lit(" ("), percent_text(share(F.col(c), total)), F.lit(")"))

    rows = [
        ("Total rows", thousands(total)),
        ("Indicators", thousands(F.col("total_indicators"))),
        ("Regions", thousands(F.col("total_regions"))),
        ("Sections", thousands(F.col("total_sections"))),
        ("Year range", year_span(F.col("year_min"), F.col("year_max"))),
        ("Source collections", thousands(F.col("source_count"))),
        ("Rows: ok", counted("rows_ok")),
        ("Rows: no_data", counted("rows_no_data")),
        ("Rows: hidden", counted("rows_hidden")),
        ("Valid value min", F.format_number(F.col("valid_value_min"), 4)),
        ("Valid value max", F.format_number(F.col("valid_value_max"), 4)),
        ("Valid value mean", F.format_number(F.col("valid_value_mean"), 4)),
    ]
    structs = [F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in rows]
    return profile.select(F.inline(F.array(*structs)))


def dataset_overview(labelled: DataFrame) -> DataFrame:
    """Total rows, valid rows, valid share (null for an empty table) and year span."""
    return labelled.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_ok()).alias("valid_rows"),
        share(F.count_if(is_ok()), F.count(F.lit(1))).alias("valid_share"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
    )


def status_distribution(labelled: DataFrame) -> DataFrame:
    """Rows per non-null value_status, numbered from the most frequent.

    The numbering window sorts one row per status, never fact rows.
    """
    counts = (
        labelled.where(F.col(spec.STATUS_COL).isNotNull())
        .groupBy(spec.STATUS_COL)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rank = Window.orderBy(F.col("rows").desc(), F.col(spec.STATUS_COL).asc())
    return counts.withColumn("position", F.row_number().over(rank))


def null_counts_by_column(labelled: DataFrame, columns=spec.PUBLISHED_COLUMNS) -> DataFrame:
    """Nulls and NaN per published column, in one scan.

    Placeholders and sentinels are values, not nulls; only indicator_value can hold NaN.
    """
    columns = [c for c in columns if c in labelled.columns]
    dtypes = dict(labelled.dtypes)
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        nan = F.count_if(is_nan(c)) if dtypes[c] in ("double", "float") else F.lit(0).cast("long")
        aggs.append(nan.alias(f"{c}__nans"))
    wide = labelled.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__nans").cast("long").alias("nans"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*structs)))


def source_edition_profile(labelled: DataFrame) -> DataFrame:
    """Per non-null source edition: edition year, size, status counts, years, indicators."""
    return (
        labelled.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_status_is(spec.STATUS_OK)).alias("rows_ok"),
            F.count_if(_status_is(spec.STATUS_NO_DATA)).alias("rows_no_data"),
            F.count_if(_status_is(spec.STATUS_HIDDEN)).alias("rows_hidden"),
            F.min("year").alias("year_min"),
            F.max("year").alias("year_max"),
            F.countDistinct("indicator_code").alias("indicators"),
        )
        .select(
            "source",
            edition_year("source").alias("edition_year"),
            "rows",
            "rows_ok",
            "rows_no_data",
            "rows_hidden",
            "year_min",
            "year_max",
            "indicators",
        )
    )


def indicator_coverage(labelled: DataFrame) -> DataFrame:
    """Per non-null code: rows, ok rows, regions and years with valid data, ok year span."""
    ok = is_ok()
    return (
        labelled.where(F.col("indicator_code").isNotNull())
        .groupBy("indicator_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(ok).alias("rows_ok"),
            F.countDistinct(F.when(ok, _region_name())).alias("regions"),
            F.countDistinct(F.when(ok, F.col("year"))).alias("years"),
            F.min(F.when(ok, F.col("year"))).alias("year_min"),
            F.max(F.when(ok, F.col("year"))).alias("year_max"),
        )
    )


def territory_coverage(labelled: DataFrame) -> DataFrame:
    """Per non-null (name, level): rows, ok rows and share, indicators with valid data, years."""
    ok = is_ok()
    return (
        labelled.where(F.col("object_name").isNotNull() & F.col("object_level").isNotNull())
        .groupBy("object_name", "object_level")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_where(ok).alias("rows_ok"),
            F.countDistinct(F.when(ok, F.col("indicator_code"))).alias("indicators"),
            F.min("year").alias("year_min"),
            F.max("year").alias("year_max"),
        )
        .select(
            "object_name",
            "object_level",
            "rows",
            "rows_ok",
            (F.col("rows_ok") / F.col("rows")).alias("ok_share"),
            "indicators",
            "year_min",
            "year_max",
        )
    )


def series_year_gaps(labelled: DataFrame) -> DataFrame:
    """Series whose span of years with valid data has holes, and which years are missing.

    A series is an indicator breakdown for one territory (all four territory
    columns), nulls equal.  Valid means an ok, non-NaN value.  Years are first made
    distinct per series by a partial aggregation, so each list holds at most the
    span of years, whatever the number of rows.
    """
    series = list(spec.SERIES_COLUMNS)
    years = (
        labelled.where(is_ok() & ~is_nan("indicator_value") & F.col("indicator_code").isNotNull())
        .select(*series, "year")
        .distinct()
    )
    spans = years.groupBy(*series).agg(
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
        F.count(F.lit(1)).alias("years_with_data"),
        F.collect_list("year").alias("_years"),
    )
    return spans.where(F.col("year_max") - F.col("year_min") + 1 > F.col("years_with_data")).select(
        *series,
        "year_min",
        "year_max",
        "years_with_data",
        F.array_sort(F.array_except(F.sequence("year_min", "year_max"), "_years")).alias("missing_years"),
    )

# DuckDB statements of the results above, used by the tests as independent oracles.
_VALID = "value_status = 'ok' AND NOT isnan(indicator_value)"
def profile_sql(relation: str) -> str:
    """The thirteen headline metrics over a labelled relation."""
    return f"""
SELECT count(*) AS total_rows,
       count(DISTINCT indicator_code) AS total_indicators,
       count(DISTINCT object_name) FILTER (WHERE object_level = 'Регион') AS total_regions,
       count(DISTINCT section) AS total_sections,
       min(year) AS year_min, max(year) AS year_max,
       count(DISTINCT source) AS source_count,
       count(*) FILTER (WHERE value_status = 'ok') AS rows_ok,
       count(*) FILTER (WHERE value_status = 'no_data') AS rows_no_data,
       count(*) FILTER (WHERE value_status = 'hidden') AS rows_hidden,
       min(indicator_value) FILTER (WHERE {_VALID}) AS valid_value_min,
       max(indicator_value) FILTER (WHERE {_VALID}) AS valid_value_max,
       avg(indicator_value) FILTER (WHERE {_VALID}) AS valid_value_mean
FROM {relation}"""


DATASET_PROFILE_SQL = spec.LABELLED_OBSERVATIONS_SQL + profile_sql("labelled")
DATASET_OVERVIEW_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE value_status = 'ok') AS valid_rows,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE value_status = 'ok')::DOUBLE / count(*) END AS valid_share,
       min(year) AS year_min, max(year) AS year_max
FROM labelled"""
STATUS_DISTRIBUTION_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT value_status, count(*) AS rows,
       row_number() OVER (ORDER BY count(*) DESC, value_status)::INTEGER AS position
FROM labelled WHERE value_status IS NOT NULL GROUP BY value_status"""
NULL_COUNTS_BY_COLUMN_SQL = spec.LABELLED_OBSERVATIONS_SQL + "\n UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + ("count(*) FILTER (WHERE isnan(indicator_value))" if c == "indicator_value" else "0::BIGINT")
    + " AS nans FROM labelled"
    for c in spec.PUBLISHED_COLUMNS
)
SOURCE_EDITION_PROFILE_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT source,
       CAST(nullif(regexp_extract(source, '([0-9]{4})$', 1), '') AS INTEGER) AS edition_year,
       count(*) AS rows,
       count(*) FILTER (WHERE value_status = 'ok') AS rows_ok,
       count(*) FILTER (WHERE value_status = 'no_data') AS rows_no_data,
       count(*) FILTER (WHERE value_status = 'hidden') AS rows_hidden,
       min(year) AS year_min, max(year) AS year_max,
       count(DISTINCT indicator_code) AS indicators
FROM labelled WHERE source IS NOT NULL GROUP BY source"""
INDICATOR_COVERAGE_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT indicator_code, count(*) AS rows,
       count(*) FILTER (WHERE value_status = 'ok') AS rows_ok,
       count(DISTINCT object_name) FILTER (WHERE value_status = 'ok' AND object_level = 'Регион') AS regions,
       count(DISTINCT year) FILTER (WHERE value_status = 'ok') AS years,
       min(year) FILTER (WHERE value_status = 'ok') AS year_min,
       max(year) FILTER (WHERE value_status = 'ok') AS year_max
FROM labelled WHERE indicator_code IS NOT NULL GROUP BY indicator_code"""
TERRITORY_COVERAGE_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT object_name, object_level, count(*) AS rows,
       count(*) FILTER (WHERE value_status = 'ok') AS rows_ok,
       count(*) FILTER (WHERE value_status = 'ok')::DOUBLE / count(*) AS ok_share,
       count(DISTINCT indicator_code) FILTER (WHERE value_status = 'ok') AS indicators,
       min(year) AS year_min, max(year) AS year_max
FROM labelled WHERE object_name IS NOT NULL AND object_level IS NOT NULL
GROUP BY object_name, object_level"""
SERIES_YEAR_GAPS_SQL = spec.LABELLED_OBSERVATIONS_SQL + """,
years AS (
  SELECT DISTINCT indicator_code, subsection, object_name, object_level, object_oktmo, object_okato, year
  FROM labelled WHERE value_status = 'ok' AND NOT isnan(indicator_value) AND indicator_code IS NOT NULL
), spans AS (
  SELECT indicator_code, subsection, object_name, object_level, object_oktmo, object_okato,
         min(year) AS year_min, max(year) AS year_max, count(*) AS years_with_data, list(year) AS ys
  FROM years GROUP BY ALL
)
SELECT indicator_code, subsection, object_name, object_level, object_oktmo, object_okato,
       year_min, year_max, years_with_data,
       list_sort(list_filter(range(year_min, year_max + 1), lambda y: NOT list_contains(ys, y)))::INTEGER[] AS missing_years
FROM spans WHERE year_max - year_min + 1 > years_with_data"""
