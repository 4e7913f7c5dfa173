"""The panel over time: without gaps, and as it was known at any edition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import edition_year, is_nan, is_ok, key_hash, known_unit
from panelkit.operators.comparison import finite_values
from panelkit.operators.dealing import deal
from panelkit.operators.release import LATEST_EDITION_VALUES_SQL, latest_edition_values

SERIES_YEAR = (*spec.SERIES_COLUMNS, "year")


def balanced_panel(labelled: DataFrame) -> DataFrame:
    """Every year of every series from its first value to its last.

    Reported years keep the latest edition's value and unit.  A year between two reported ones is
    'estimated' on the straight line between them, or 'missing' if their units differ.
    """
    nexts = Window.partitionBy(key_hash(*spec.SERIES_COLUMNS), *spec.SERIES_COLUMNS).orderBy("year")
    values = latest_edition_values(labelled).withColumn("next", F.lead(F.struct("year", "indicator_value", "indicator_unit")).over(nexts))
    gap = F.col("next.year") - F.col("year")
    years = F.when(gap > 1, F.sequence("year", F.col("next.year") - 1)).otherwise(F.array("year"))
    rows = values.withColumn("at", F.explode(years))
    reported = F.col("at").eqNullSafe(F.col("year"))
    same_unit = F.col("indicator_unit").eqNullSafe(F.col("next.indicator_unit"))
    share = (F.col("at") - F.col("year")) / gap
    line = F.col("indicator_value") * (1 - share) + F.col("next.indicator_value") * share
    return rows.select(
        *spec.SERIES_COLUMNS, F.col("at").alias("year"),
        F.when(reported, F.col("indicator_value")).when(same_unit, line).alias("indicator_value"),
        F.when(reported | same_unit, F.col("indicator_unit")).alias("indicator_unit"),
        F.when(reported, "reported").when(same_unit, "estimated").otherwise("missing").alias("status"),
    )


def values_as_of_edition(labelled: DataFrame) -> DataFrame:
    """The history of every value over the editions: from which edition year on it was known, and until which.

    One row per series, year and edition year with a valid value (the one loaded last).  A source that
    names no year counts as known from the start: known_from is null.  `known_at` picks the panel of one edition year.
    """
    found = labelled.where(is_ok() & ~is_nan()).withColumn("known_from", edition_year()).withColumn("key", key_hash(*SERIES_YEAR))
    value = F.max_by(F.struct("source", "indicator_value", "indicator_unit"), spec.ORDER_COL)
    rows = deal(found, *spec.SERIES_COLUMNS, table=labelled).groupBy("key", *SERIES_YEAR, "known_from").agg(F.max(spec.ORDER_COL).alias(spec.ORDER_COL), value.alias("value"))
    later = Window.partitionBy("key", *SERIES_YEAR).orderBy(F.col("known_from").asc_nulls_first())
    return rows.select(*SERIES_YEAR, "known_from", F.lead("known_from").over(later).alias("known_until"), spec.ORDER_COL, "value.*")


def known_at(history: DataFrame, edition: int) -> DataFrame:
    """The panel as it was known at an edition year: at most one value per series and year."""
    known = F.coalesce(F.col("known_from") <= edition, F.lit(True)) & F.coalesce(F.col("known_until") > edition, F.lit(True))
    return history.where(known).drop("known_from", "known_until")


#: Units brought to their base: unit, base, factor.
SCALED_UNITS = (
    ("тысяча рублей", "рубль", 1e3),
    ("миллион рублей", "рубль", 1e6),
    ("миллиард рублей", "рубль", 1e9),
    ("тысяча человек", "человек", 1e3),
    ("тысяча тонн", "тонна", 1e3),
    ("тысяча гектаров", "гектар", 1e3),
)


def comparable_panel(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """The latest edition's values with one name per region and one unit for money, people, weight and area.

    `links` gives a region's usual name (region_name) for each spelling (object_name).  One row per indicator, breakdown,
    territory, level, unit and year, with the value in that unit and its source.
    """
    names = links.where("object_name is not null and region_name is not null").groupBy("object_name").agg(F.min("region_name").alias("region_name"))
    names = names.withColumn("object_level", F.lit(spec.LEVEL_REGION))
    unit, factor = known_unit(), F.lit(1.0)
    for scaled, base, times in SCALED_UNITS:
        own = F.col("indicator_unit") == scaled
        unit, factor = F.when(own, base).otherwise(unit), F.when(own, times).otherwise(factor)
    rows = finite_values(labelled).where("object_name is not null and object_level is not null").join(names, ["object_name", "object_level"], "left")
    key = ["indicator_code", "subsection", "territory", "object_level", "unit", "year"]
    rows = rows.withColumns({"territory": F.coalesce("region_name", "object_name"), "unit": unit, "value": F.col("indicator_value") * factor})
    rank = F.struct(F.coalesce(edition_year(), F.lit(-(2**31))), F.col(spec.ORDER_COL))
    return deal(rows, *key, table=labelled).groupBy(*key).agg(F.max_by(F.struct("value", "source"), rank).alias("r")).select(*key, "r.*")


def _median(values: Column) -> Column:
    """Median of a sorted array; the mean of the middle two if their number is even."""
    middle = lambda shift: F.get(values, F.floor((F.size(values) - shift) / 2).cast("int"))
    return (middle(1) + middle(0)) / 2


def implausible_values(labelled: DataFrame, least_years: int = 5, limit: float = 3.5) -> DataFrame:
    """Values far out of line with the other years of their series, in one unit.

    `score` is the distance from the series' median in units of the median distance (times 0.6745, so that it
    compares with standard deviations); values above the limit are listed.  Where at least half the values
    are equal, every other one is listed, with a null score.
    """
    series = [*spec.SERIES_COLUMNS, "indicator_unit"]
    finite = latest_edition_values(labelled).where(F.abs("indicator_value") < float("inf"))
    rows = F.collect_list(F.struct("year", spec.ORDER_COL, "source", "indicator_value")).alias("rows")
    long = finite.groupBy(*series).agg(rows).where(F.size("rows") >= least_years)
    long = long.withColumn("expected", _median(F.array_sort("rows.indicator_value")))
    long = long.withColumn("spread", _median(F.array_sort(F.transform("rows.indicator_value", lambda v: F.abs(v - F.col("expected"))))))
    values = long.select(*series, F.explode("rows").alias("r"), "expected", "spread").select(*series, "r.*", "expected", "spread")
    distance = F.abs(F.col("indicator_value") - F.col("expected"))
    score = F.when(F.col("spread") > 0, 0.6745 * distance / F.col("spread"))
    return values.withColumn("score", score).where((F.col("score") > limit) | (F.col("score").isNull() & (distance > 0))).drop("spread")


def spliced_series(labelled: DataFrame) -> DataFrame:
    """One long series from all editions: older ones are rescaled to the level of newer ones.

    From the newest edition on, each older one adds the years still lacking, times `factor`: the ratio of both
    sums over the years they share.  Without shared years, or with a value there that isn't positive, its values come
    unchanged and factor is null.
    """
    series = [*spec.SERIES_COLUMNS, "indicator_unit"]
    finite = labelled.where(is_ok() & (F.abs("indicator_value") < float("inf"))).withColumn("edition_year", edition_year())
    values = finite.groupBy(*series, "edition_year", "year").agg(F.max_by("indicator_value", spec.ORDER_COL).alias("value"))
    editions = values.groupBy(*series, "edition_year").agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("rows"))
    newest_first = F.reverse(F.array_sort(F.collect_list(F.struct(F.coalesce("edition_year", F.lit(-(2**31))).alias("rank"), "edition_year", "rows"))))

    def add(result: Column, edition: Column) -> Column:
        has = lambda rows, year: F.exists(rows, lambda x: x["year"] == year)
        total = lambda rows: F.aggregate(rows, F.lit(0.0), lambda s, x: s + x["value"])
        theirs, own = F.filter(result, lambda x: has(edition["rows"], x["year"])), F.filter(edition["rows"], lambda x: has(result, x["year"]))
        positive = (F.size(own) > 0) & F.forall(theirs, lambda x: x["value"] > 0) & F.forall(own, lambda x: x["value"] > 0)
        factor = F.when(F.size(result) == 0, 1.0).when(positive, total(theirs) / total(own))
        new = F.filter(edition["rows"], lambda x: ~has(result, x["year"]))
        scaled = F.transform(F.array(factor), lambda f: F.transform(new, lambda x: F.struct(
            x["year"].alias("year"), (x["value"] * F.coalesce(f, F.lit(1.0))).alias("value"), edition["edition_year"].alias("edition_year"), f.alias("factor"))))[0]
        return F.array_sort(F.concat(result, scaled))

    none = F.array().cast("array<struct<year:int,value:double,edition_year:int,factor:double>>")
    spliced = editions.groupBy(*series).agg(newest_first.alias("editions")).select(*series, F.explode(F.aggregate("editions", none, add)).alias("r"))
    return spliced.select(*series, "r.*")


# DuckDB statements of the same results, for the tests.

_SERIES = ", ".join(spec.SERIES_COLUMNS)

BALANCED_PANEL_SQL = f"""
WITH values_ AS ({LATEST_EDITION_VALUES_SQL}),
steps AS (
  SELECT *, lead(year) OVER s AS next_year, lead(indicator_value) OVER s AS next_value, lead(indicator_unit) OVER s AS next_unit
  FROM values_ WINDOW s AS (PARTITION BY {_SERIES} ORDER BY year)
),
years AS (SELECT *, unnest(range(year, coalesce(next_year, year + 1))) AS y FROM steps)
SELECT {_SERIES}, y::INT AS year,
       CASE WHEN y = year THEN indicator_value
            WHEN indicator_unit IS NOT DISTINCT FROM next_unit THEN indicator_value + (next_value - indicator_value) * (y - year) / (next_year - year) END AS indicator_value,
       CASE WHEN y = year OR indicator_unit IS NOT DISTINCT FROM next_unit THEN indicator_unit END AS indicator_unit,
       CASE WHEN y = year THEN 'reported' WHEN indicator_unit IS NOT DISTINCT FROM next_unit THEN 'estimated' ELSE 'missing' END AS status
FROM years
"""

VALUES_AS_OF_EDITION_SQL = spec.LABELLED_OBSERVATIONS_SQL + f""",
found AS (
  SELECT *, try_cast(nullif(regexp_extract(source, '[0-9]{{4}}$'), '') AS INT) AS known_from
  FROM labelled WHERE value_status = 'ok' AND NOT isnan(indicator_value)
  QUALIFY row_number() OVER (PARTITION BY {_SERIES}, year, known_from ORDER BY row_seq DESC) = 1
)
SELECT {_SERIES}, year, known_from,
       lead(known_from) OVER (PARTITION BY {_SERIES}, year ORDER BY known_from NULLS FIRST) AS known_until,
       row_seq, source, indicator_value, indicator_unit
FROM found
"""

COMPARABLE_PANEL_SQL = spec.LABELLED_OBSERVATIONS_SQL + """,
names AS (SELECT object_name, min(region_name) AS region_name FROM territory_districts WHERE object_name IS NOT NULL AND region_name IS NOT NULL GROUP BY ALL),
units(name, base, factor) AS (VALUES ('тысяча рублей', 'рубль', 1e3), ('миллион рублей', 'рубль', 1e6), ('миллиард рублей', 'рубль', 1e9),
  ('тысяча человек', 'человек', 1e3), ('тысяча тонн', 'тонна', 1e3), ('тысяча гектаров', 'гектар', 1e3)),
rows_ AS (
  SELECT l.*, CASE WHEN object_level = 'Регион' THEN coalesce(region_name, object_name) ELSE object_name END AS territory,
         CASE WHEN indicator_unit NOT IN ('ND', 'CD') THEN coalesce(base, indicator_unit) END AS unit, indicator_value * coalesce(factor, 1) AS value
  FROM labelled l LEFT JOIN names USING (object_name) LEFT JOIN units ON name = indicator_unit
  WHERE value_status = 'ok' AND isfinite(indicator_value) AND indicator_code IS NOT NULL AND object_name IS NOT NULL AND object_level IS NOT NULL
)
SELECT indicator_code, subsection, territory, object_level, unit, year, value, source FROM rows_
QUALIFY row_number() OVER (PARTITION BY indicator_code, subsection, territory, object_level, unit, year
  ORDER BY try_cast(nullif(regexp_extract(source, '[0-9]{4}$'), '') AS INT) DESC NULLS LAST, row_seq DESC) = 1
"""

IMPLAUSIBLE_VALUES_SQL = f"""
WITH values_ AS ({LATEST_EDITION_VALUES_SQL}),
centred AS (
  SELECT *, median(indicator_value) OVER s AS expected, count(*) OVER s AS years FROM values_ WHERE isfinite(indicator_value)
  WINDOW s AS (PARTITION BY {_SERIES}, indicator_unit)
),
spread AS (SELECT *, median(abs(indicator_value - expected)) OVER (PARTITION BY {_SERIES}, indicator_unit) AS spread FROM centred WHERE years >= 5)
SELECT {_SERIES}, indicator_unit, year, row_seq, source, indicator_value, expected,
       CASE WHEN spread > 0 THEN 0.6745 * abs(indicator_value - expected) / spread END AS score
FROM spread WHERE CASE WHEN spread > 0 THEN 0.6745 * abs(indicator_value - expected) / spread > 3.5 ELSE indicator_value <> expected END
"""
