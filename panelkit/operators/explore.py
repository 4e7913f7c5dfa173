"""Exploration queries: indicator slices, latest-year rankings, listings, pivots, search.

The rankings look alike but answer different questions when a territory has
several matching rows (a name pattern spans indicators, breakdowns and editions):

* `top_latest_first_row`: each territory's first reported row in the latest year;
* `top_latest_max_row`: each territory's largest value in the latest year;
* `top_latest_rows`: the latest year's largest rows, a territory possibly repeated;
* `top_rows_all_years`: the largest rows over every year.

Each reduces the slice with a partial aggregation or a per-partition top-k before
anything is shuffled, then ranks a result no larger than years x territories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import contains_all, is_nan, is_ok, key_hash, nan_last_desc, nan_to_null, round_half_even
from panelkit.operators.dimensions import catalogue_sql as _catalogue_sql

SEARCH_FIELDS = ("indicator_name", "section", "indicator_code", "primary_unit")
# Case-insensitive by Unicode rules (Ё matches ё), with Unicode \w and \d.
SEARCH_FLAGS = "(?iU)"


def indicator_slice(
    labelled: DataFrame, patterns=spec.PRODUCT_PATTERNS, level: str = spec.LEVEL_REGION, literal: bool = False
) -> DataFrame:
    """Ok rows at one territory level whose indicator_name matches every pattern.

    Patterns are case-sensitive regular expressions found anywhere (plain text with
    `literal`, for names holding parentheses or dots); a null name never matches.
    The level test, and literal patterns, reach the Parquet scan as filters.
    """
    return labelled.where(
        (F.col("object_level") == F.lit(level)) & is_ok() & contains_all("indicator_name", patterns, literal=literal)
    )


def latest_year_rows(slice_df: DataFrame) -> DataFrame:
    """The slice's rows in the largest year of the whole slice.

    The largest year is a one-row aggregate, so broadcasting it is bounded.
    """
    latest = slice_df.agg(F.max("year").alias("year")).where(F.col("year").isNotNull())
    return slice_df.join(F.broadcast(latest), on="year", how="left_semi").select(*slice_df.columns)


def _positions(df: DataFrame, order, k: int, columns) -> DataFrame:
    """The first k rows by `order`, numbered from 1 (the window sorts k rows only)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *columns)


def _in_latest_year(per_year: DataFrame) -> DataFrame:
    """Rows of a per-year pre-aggregate that belong to its largest year.

    The pre-aggregate holds at most years x territories (or years x k) rows, so
    the maximum is taken over it in one window instead of scanning the slice again.
    """
    latest = F.max("year").over(Window.partitionBy())
    return per_year.withColumn("_latest", latest).where(F.col("year") == F.col("_latest")).drop("_latest")


def top_latest_first_row(slice_df: DataFrame, k: int = 10) -> DataFrame:
    """Territories ranked by their first reported row (load order) in the latest year.

    A territory whose first row holds NaN is not ranked.  Ties go to the row loaded
    first.
    """
    firsts = slice_df.groupBy("year", "object_name").agg(
        F.min_by(F.struct("row_seq", "indicator_value", "indicator_unit"), F.col("row_seq")).alias("r")
    )
    rows = _in_latest_year(firsts).select("object_name", "year", "r.*").where(~is_nan("indicator_value"))
    order = [F.col("indicator_value").desc(), F.col("row_seq").asc()]
    return _positions(rows, order, k, ["object_name", "year", "indicator_value", "indicator_unit"])


def top_latest_max_row(slice_df: DataFrame, k: int = 15) -> DataFrame:
    """Territories ranked by their largest value in the latest year.

    NaN counts below every number; ties go to the row loaded first.
    """
    v = F.col("indicator_value")
    best = F.struct(
        F.when(is_nan(), 0).otherwise(1),
        F.when(~is_nan(), v),
        -F.col("row_seq"),
    )
    maxes = slice_df.groupBy("year", "object_name").agg(
        F.max_by(F.struct("row_seq", "indicator_value", "indicator_unit"), best).alias("r")
    )
    rows = _in_latest_year(maxes).select("object_name", "year", "r.*")
    order = nan_last_desc() + [F.col("row_seq").asc()]
    return _positions(rows, order, k, ["object_name", "indicator_value", "indicator_unit", "year"])


def top_latest_rows(slice_df: DataFrame, k: int = 10) -> DataFrame:
    """The latest year's k largest rows, a territory possibly several times.

    A per-year top-k (computed on each map task before the shuffle) keeps at least
    one row of every year, so the latest year is found from the candidates.  NaN
    values are not ranked.
    """
    order = nan_last_desc() + [F.col("row_seq").asc()]
    per_year = slice_df.withColumn("_rn", F.row_number().over(Window.partitionBy("year").orderBy(*order)))
    candidates = per_year.where(F.col("_rn") <= k).drop("_rn")
    rows = _in_latest_year(candidates).where(~is_nan("indicator_value"))
    return _positions(
        rows, order, k, ["row_seq", "object_name", "year", "indicator_value", "indicator_unit"]
    )


def top_rows_all_years(slice_df: DataFrame, k: int = 10) -> DataFrame:
    """The k largest rows over every year, NaN after every number."""
    order = nan_last_desc() + [F.col("row_seq").asc()]
    return _positions(
        slice_df, order, k, ["row_seq", "object_name", "year", "indicator_value", "indicator_unit"]
    )


def series_listing(slice_df: DataFrame, k: int = 12) -> DataFrame:
    """The first k rows of a slice by territory name (nulls last), year and load order."""
    order = [F.col("object_name").asc_nulls_last(), F.col("year").asc(), F.col("row_seq").asc()]
    return _positions(
        slice_df, order, k, ["row_seq", "object_name", "year", "indicator_value", "indicator_unit"]
    )


def slice_years(slice_df: DataFrame, first_year: int) -> list[int]:
    """Distinct years from `first_year` on in a slice (a handful of values)."""
    rows = (
        slice_df.where(F.col("year") >= F.lit(first_year)).select("year").distinct().orderBy("year").collect()
    )
    return [r.year for r in rows]


def mean_pivot_by_year(slice_df: DataFrame, first_year: int = 2015, years=None) -> DataFrame:
    """Territory x year grid of plain means over the slice, rounded to whole numbers.

    One column per year from `first_year` on (named by the year); `years` fixes the
    columns, else the slice's years are used.  Every named territory of the slice
    gets a row, with null cells where it has no value (all null when its data is
    older).  NaN values are skipped; halves round to even.
    """
    if years is None:
        years = slice_years(slice_df, first_year)
    years = [int(y) for y in years if int(y) >= first_year]
    named = slice_df.where(F.col("object_name").isNotNull())
    if not years:
        return named.select("object_name").distinct()
    grid = (
        named.withColumn("_v", nan_to_null("indicator_value"))
        .groupBy("object_name")
        .pivot("year", years)
        .agg(F.avg("_v"))
    )
    return grid.select(
        "object_name", *[round_half_even(F.col(str(y)), 0).alias(str(y)) for y in years]
    )


def district_year_means(labelled: DataFrame) -> DataFrame:
    """Per indicator, federal district and year: ok rows and the plain mean (NaN skipped)."""
    return (
        labelled.where(
            is_ok()
            & (F.col("object_level") == F.lit(spec.LEVEL_DISTRICT))
            & F.col("indicator_code").isNotNull()
            & F.col("object_name").isNotNull()
        )
        .groupBy("indicator_code", "object_name", "year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(nan_to_null("indicator_value")).alias("mean_value"),
        )
    )


def top_latest_every_indicator(labelled: DataFrame, k: int = 10, level: str = spec.LEVEL_REGION) -> DataFrame:
    """Top k territories of every indicator in that indicator's latest year, in one pass.

    Each territory counts with its first row (load order) of that year; NaN values
    are not ranked.  One scan: first rows per (code, year, territory) are reduced
    on the map side, and the per-code ranking sorts at most years x territories rows.
    """
    rows = labelled.where(
        is_ok() & (F.col("object_level") == F.lit(level)) & F.col("indicator_code").isNotNull()
    )
    firsts = (
        rows.withColumn("_key", key_hash("indicator_code", "year", "object_name"))
        .groupBy("_key", "indicator_code", "year", "object_name")
        .agg(F.min_by(F.struct("row_seq", "indicator_value", "indicator_unit"), F.col("row_seq")).alias("r"))
        .drop("_key")
    )
    latest = firsts.withColumn("_latest", F.max("year").over(Window.partitionBy("indicator_code")))
    ranked = (
        latest.where((F.col("year") == F.col("_latest")) & ~is_nan("r.indicator_value"))
        .select("indicator_code", "object_name", "year", "r.*")
        .withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy("indicator_code").orderBy(
                    F.col("indicator_value").desc(), F.col("row_seq").asc()
                )
            ),
        )
    )
    return ranked.where(F.col("position") <= k).select(
        "indicator_code", "position", "object_name", "year", "indicator_value", "indicator_unit"
    )


def latest_year_by_indicator(labelled: DataFrame, level: str = spec.LEVEL_REGION) -> DataFrame:
    """Per indicator with ok rows: its latest year and the regions reporting that year.

    Distinct regions are counted per (code, year) in one aggregation, then the
    latest year's count is picked per code, so the facts are scanned once.
    """
    region = F.when(F.col("object_level") == F.lit(level), F.col("object_name"))
    per_year = (
        labelled.where(is_ok() & F.col("indicator_code").isNotNull())
        .groupBy("indicator_code", "year")
        .agg(F.countDistinct(region).alias("regions"))
    )
    return per_year.groupBy("indicator_code").agg(
        F.max("year").alias("latest_year"),
        F.max_by("regions", "year").alias("regions_latest"),
    )


def search_catalogue(
    catalogue: DataFrame, query: str = "заработная плата", field: str = "indicator_name", literal: bool = False
) -> DataFrame:
    """Catalogue rows whose field matches a regular expression, ignoring case.

    `field` is one of indicator_name, section, indicator_code or primary_unit;
    another is a ValueError.  Null field values never match.  With `literal` the
    query is plain text, so "Малые (семейные)" finds its parentheses.
    """
    if field not in SEARCH_FIELDS:
        raise ValueError(f"unknown search field {field!r}; use one of {SEARCH_FIELDS}")
    return catalogue.where(contains_all(field, [query], SEARCH_FLAGS, literal)).select(*spec.CATALOGUE_COLUMNS)


def _valid_regex(pattern):
    """True where the text compiles as a Java regular expression (checked on the JVM)."""
    return F.expr("try_reflect('java.util.regex.Pattern', 'compile', {})".format(pattern)).isNotNull()


def review_search_requests(requests: DataFrame) -> DataFrame:
    """Every request with the field it searches, its pattern and why it is rejected.

    A null field means indicator_name.  A request is rejected for a field that is
    not exactly a catalogue column, a null query, or a query that is not a valid
    regular expression; `reason` is null for accepted requests.
    """
    field = F.coalesce(F.col("field"), F.lit("indicator_name"))
    reqs = requests.select(
        "request_id",
        "query",
        field.alias("search_field"),
        F.concat(F.lit(SEARCH_FLAGS), F.col("query")).alias("pattern"),
    )
    reason = (
        F.when(~F.col("search_field").isin(*SEARCH_FIELDS), F.concat(F.lit("unknown field: "), F.col("search_field")))
        .when(F.col("query").isNull(), F.lit("no query"))
        .when(~_valid_regex("pattern"), F.lit("not a valid regular expression"))
    )
    return reqs.withColumn("reason", reason)


def search_catalogue_batch(catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every accepted search request against the catalogue at once.

    The catalogue is unpivoted to (field, value) and joined to the requests on the
    field, so each request meets only the values of its own field; the regular
    expression is a JVM filter on the joined pairs.  Each distinct search is
    matched once, then given to all requests that ask it.
    """
    accepted = review_search_requests(requests).where(F.col("reason").isNull())
    long = catalogue.select(
        *spec.CATALOGUE_COLUMNS,
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("search_field"), F.col(f).alias("value")) for f in SEARCH_FIELDS])
        ).alias("kv"),
    ).select(*spec.CATALOGUE_COLUMNS, "kv.search_field", "kv.value")
    searches = accepted.select("search_field", "pattern").distinct()
    matched = long.where(F.col("value").isNotNull()).join(searches, on="search_field")
    answers = matched.where(F.regexp_like(F.col("value"), F.col("pattern")))
    return answers.join(accepted, on=["search_field", "pattern"]).select("request_id", *spec.CATALOGUE_COLUMNS)


# DuckDB statements of the results above, used by the tests as independent oracles.
# Slices use literal patterns, so DuckDB's regular expressions agree with Java's.
def _slice_sql(patterns, level):
    conds = " AND ".join(f"regexp_matches(indicator_name, '{p}')" for p in patterns)
    return (
        spec.LABELLED_OBSERVATIONS_SQL
        + f""", slice AS (
  SELECT * FROM labelled
  WHERE value_status = 'ok' AND object_level = '{level}' AND indicator_name IS NOT NULL AND {conds}
)
"""
    )


_PRODUCT = _slice_sql(spec.PRODUCT_PATTERNS, spec.LEVEL_REGION)
_POPULATION = _slice_sql(spec.POPULATION_PATTERNS, spec.LEVEL_REGION)
_WAGES = _slice_sql(spec.WAGE_PATTERNS, spec.LEVEL_DISTRICT)
_LATEST = "SELECT * FROM slice WHERE year = (SELECT max(year) FROM slice)"

INDICATOR_SLICE_SQL = _PRODUCT + "SELECT * FROM slice"
LATEST_YEAR_ROWS_SQL = _PRODUCT + _LATEST
TOP_LATEST_FIRST_ROW_SQL = _PRODUCT + f"""
SELECT row_number() OVER (ORDER BY indicator_value DESC, row_seq)::INTEGER AS position,
       object_name, year, indicator_value, indicator_unit
FROM ({_LATEST} QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY row_seq) = 1)
WHERE NOT isnan(indicator_value)
ORDER BY indicator_value DESC, row_seq LIMIT 10"""
TOP_LATEST_MAX_ROW_SQL = _POPULATION + f"""
SELECT row_number() OVER (ORDER BY isnan(indicator_value), indicator_value DESC, row_seq)::INTEGER AS position,
       object_name, indicator_value, indicator_unit, year
FROM ({_LATEST}
      QUALIFY row_number() OVER (PARTITION BY object_name
                                 ORDER BY isnan(indicator_value), indicator_value DESC, row_seq) = 1)
ORDER BY isnan(indicator_value), indicator_value DESC, row_seq LIMIT 15"""
TOP_LATEST_ROWS_SQL = _PRODUCT + f"""
SELECT row_number() OVER (ORDER BY indicator_value DESC, row_seq)::INTEGER AS position,
       row_seq, object_name, year, indicator_value, indicator_unit
FROM ({_LATEST}) WHERE NOT isnan(indicator_value)
ORDER BY indicator_value DESC, row_seq LIMIT 10"""
TOP_ROWS_ALL_YEARS_SQL = _PRODUCT + """
SELECT row_number() OVER (ORDER BY isnan(indicator_value), indicator_value DESC, row_seq)::INTEGER AS position,
       row_seq, object_name, year, indicator_value, indicator_unit
FROM slice ORDER BY isnan(indicator_value), indicator_value DESC, row_seq LIMIT 10"""
SERIES_LISTING_SQL = _WAGES + """
SELECT row_number() OVER (ORDER BY object_name NULLS LAST, year, row_seq)::INTEGER AS position,
       row_seq, object_name, year, indicator_value, indicator_unit
FROM slice ORDER BY object_name NULLS LAST, year, row_seq LIMIT 12"""
DISTRICT_YEAR_MEANS_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT indicator_code, object_name, year, count(*) AS rows,
       avg(indicator_value) FILTER (WHERE NOT isnan(indicator_value)) AS mean_value
FROM labelled
WHERE value_status = 'ok' AND object_level = 'Федеральный округ'
  AND indicator_code IS NOT NULL AND object_name IS NOT NULL
GROUP BY indicator_code, object_name, year"""
TOP_LATEST_EVERY_INDICATOR_SQL = spec.LABELLED_OBSERVATIONS_SQL + """,
regional AS (
  SELECT * FROM labelled
  WHERE value_status = 'ok' AND object_level = 'Регион' AND indicator_code IS NOT NULL
  QUALIFY year = max(year) OVER (PARTITION BY indicator_code)
), firsts AS (
  SELECT * FROM regional
  QUALIFY row_number() OVER (PARTITION BY indicator_code, object_name ORDER BY row_seq) = 1
)
SELECT indicator_code,
       row_number() OVER (PARTITION BY indicator_code ORDER BY indicator_value DESC, row_seq)::INTEGER AS position,
       object_name, year, indicator_value, indicator_unit
FROM firsts WHERE NOT isnan(indicator_value)
QUALIFY position <= 10"""
LATEST_YEAR_BY_INDICATOR_SQL = spec.LABELLED_OBSERVATIONS_SQL + """,
ok AS (SELECT * FROM labelled WHERE value_status = 'ok' AND indicator_code IS NOT NULL),
latest AS (SELECT indicator_code, max(year) AS latest_year FROM ok GROUP BY indicator_code)
SELECT l.indicator_code, l.latest_year,
       count(DISTINCT o.object_name) FILTER (WHERE o.object_level = 'Регион' AND o.year = l.latest_year)
         AS regions_latest
FROM latest l JOIN ok o USING (indicator_code)
GROUP BY l.indicator_code, l.latest_year"""
MEAN_PIVOT_BY_YEAR_SQL = _WAGES + "\n".join(
    [
        "SELECT object_name,",
        ",\n".join(
            f"  round_even(avg(indicator_value) FILTER (WHERE year = {y} AND NOT isnan(indicator_value)), 0)"
            f' AS "{y}"'
            for y in range(2015, 2026)
        ),
        "FROM slice WHERE object_name IS NOT NULL GROUP BY object_name",
    ]
)
SEARCH_CATALOGUE_SQL = """
SELECT * FROM (""" + _catalogue_sql("observations") + """)
WHERE regexp_matches(indicator_name, '(?i)заработная плата')"""
