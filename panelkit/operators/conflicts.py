"""Key and naming conflicts that make naive joins or deduplication wrong.

Territory codes are shared, names carry several codes, indicator codes appear under
several names and sections, and units of one indicator differ.  These reports list
each case.  Lists are built from values already made distinct by a partial
aggregation, so their size follows the number of distinct names or units, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import is_nan, is_ok, known_unit
from panelkit.operators.dealing import deal


def duplicate_key_groups(labelled: DataFrame, key=spec.NATURAL_KEY) -> DataFrame:
    """Each natural key carried by two or more rows, with what its rows share.

    territories: distinct (name, level) pairs with both set; sources: distinct
    non-null editions; ok_values: distinct valid values, NaN excluded.
    """
    key = list(key)
    ok_value = F.when(is_ok() & ~is_nan("indicator_value"), F.col("indicator_value"))
    return (
        deal(labelled, *key, table=labelled)
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("object_name", "object_level").alias("territories"),
            F.countDistinct("source").alias("sources"),
            F.countDistinct(ok_value).alias("ok_values"),
        )
        .where(F.col("rows") >= 2)
    )


def territory_code_conflicts(df: DataFrame) -> DataFrame:
    """Territory codes shared by two or more named (name, level) pairs."""
    pairs = (
        df.where(F.col("object_oktmo").isNotNull() & F.col("object_name").isNotNull())
        .select("object_oktmo", "object_name", "object_level")
        .distinct()
    )
    return (
        pairs.groupBy("object_oktmo")
        .agg(
            F.count(F.lit(1)).alias("territories"),
            F.array_sort(F.collect_set("object_name")).alias("names"),
        )
        .where(F.col("territories") >= 2)
    )


def territory_name_conflicts(df: DataFrame) -> DataFrame:
    """Territory names that carry two or more (oktmo, okato) code pairs."""
    pairs = (
        df.where(
            F.col("object_name").isNotNull()
            & F.col("object_oktmo").isNotNull()
            & F.col("object_okato").isNotNull()
        )
        .select("object_name", "object_oktmo", "object_okato")
        .distinct()
    )
    return (
        pairs.groupBy("object_name")
        .agg(
            F.count(F.lit(1)).alias("code_pairs"),
            F.array_sort(F.collect_set("object_oktmo")).alias("oktmo_codes"),
        )
        .where(F.col("code_pairs") >= 2)
    )


def indicator_name_conflicts(df: DataFrame) -> DataFrame:
    """Indicator codes reported under two or more names or two or more sections."""
    return (
        df.where(F.col("indicator_code").isNotNull())
        .groupBy("indicator_code")
        .agg(
            F.array_sort(F.collect_set("indicator_name")).alias("names"),
            F.array_sort(F.collect_set("section")).alias("sections"),
        )
        .where((F.size("names") >= 2) | (F.size("sections") >= 2))
    )


def unit_conflicts(df: DataFrame) -> DataFrame:
    """Indicators measured in two or more real units, with rows per unit."""
    per_unit = (
        df.where(F.col("indicator_code").isNotNull())
        .select("indicator_code", known_unit().alias("unit"))
        .where(F.col("unit").isNotNull())
        .groupBy("indicator_code", "unit")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listed = per_unit.groupBy("indicator_code").agg(
        F.array_sort(F.collect_list(F.struct("unit", "n"))).alias("_u")
    )
    return listed.where(F.size("_u") >= 2).select(
        "indicator_code",
        F.transform("_u", lambda x: x["unit"]).alias("units"),
        F.transform("_u", lambda x: x["n"]).alias("unit_rows"),
    )


#: Columns whose values people write by hand, in several spellings.
SPELLED_COLUMNS = ("section", "indicator_name", "subsection", "object_name", "indicator_unit", "source")


def folded(text: Column) -> Column:
    """A name without the differences that spellings have: case, ё, and spaces at the ends or doubled."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), "ё", "е"), " +", " "))


def spelling_variants(df: DataFrame) -> DataFrame:
    """Names written in two or more ways that differ only in case, spaces or the letter ё.

    One row per column and folded name: its spellings in code-point order, the rows with each, and the
    preferred spelling, the one with the most rows.
    """
    named = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in SPELLED_COLUMNS)))
    counted = df.select(named.alias("v")).select("v.*").where(F.col("spelling").isNotNull()).groupBy("column_name", "spelling").agg(F.count("*").alias("n"))
    listed = counted.groupBy("column_name", folded(F.col("spelling")).alias("folded")).agg(F.array_sort(F.collect_list(F.struct("spelling", "n"))).alias("s")).where(F.size("s") >= 2)
    most = F.array_max(F.transform("s", lambda x: x["n"]))
    return listed.select(
        "column_name", "folded", F.col("s.spelling").alias("spellings"), F.col("s.n").alias("spelling_rows"),
        F.filter("s", lambda x: x["n"] == most)[0]["spelling"].alias("preferred"),
    )


# DuckDB statements of the results above, used by the tests as independent oracles.
SPELLING_VARIANTS_SQL = """
WITH names AS (
  UNPIVOT (SELECT section, indicator_name, subsection, object_name, indicator_unit, source FROM observations)
  ON section, indicator_name, subsection, object_name, indicator_unit, source INTO NAME column_name VALUE spelling
),
counted AS (SELECT column_name, spelling, count(*) AS n FROM names GROUP BY ALL)
SELECT column_name, trim(regexp_replace(replace(lower(spelling), 'ё', 'е'), ' +', ' ', 'g'), ' ') AS folded,
       list(spelling ORDER BY spelling) AS spellings, list(n ORDER BY spelling) AS spelling_rows,
       first(spelling ORDER BY n DESC, spelling) AS preferred
FROM counted GROUP BY 1, 2 HAVING count(*) >= 2"""
DUPLICATE_KEY_GROUPS_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT indicator_code, subsection, object_oktmo, year, count(*) AS rows,
       count(DISTINCT (object_name, object_level))
         FILTER (WHERE object_name IS NOT NULL AND object_level IS NOT NULL) AS territories,
       count(DISTINCT source) AS sources,
       count(DISTINCT indicator_value) FILTER (WHERE value_status = 'ok' AND NOT isnan(indicator_value)) AS ok_values
FROM labelled GROUP BY indicator_code, subsection, object_oktmo, year HAVING count(*) >= 2"""
TERRITORY_CODE_CONFLICTS_SQL = """
SELECT object_oktmo, count(*) AS territories, list_sort(list(DISTINCT object_name)) AS names
FROM (SELECT DISTINCT object_oktmo, object_name, object_level FROM observations
      WHERE object_oktmo IS NOT NULL AND object_name IS NOT NULL)
GROUP BY object_oktmo HAVING count(*) >= 2"""
TERRITORY_NAME_CONFLICTS_SQL = """
SELECT object_name, count(*) AS code_pairs, list_sort(list(DISTINCT object_oktmo)) AS oktmo_codes
FROM (SELECT DISTINCT object_name, object_oktmo, object_okato FROM observations
      WHERE object_name IS NOT NULL AND object_oktmo IS NOT NULL AND object_okato IS NOT NULL)
GROUP BY object_name HAVING count(*) >= 2"""
INDICATOR_NAME_CONFLICTS_SQL = """
SELECT indicator_code,
       list_sort(coalesce(list(DISTINCT indicator_name) FILTER (WHERE indicator_name IS NOT NULL), [])) AS names,
       list_sort(coalesce(list(DISTINCT section) FILTER (WHERE section IS NOT NULL), [])) AS sections
FROM observations WHERE indicator_code IS NOT NULL GROUP BY indicator_code
HAVING count(DISTINCT indicator_name) >= 2 OR count(DISTINCT section) >= 2"""
UNIT_CONFLICTS_SQL = """
SELECT indicator_code, list(indicator_unit ORDER BY indicator_unit) AS units,
       list(n ORDER BY indicator_unit) AS unit_rows
FROM (SELECT indicator_code, indicator_unit, count(*) AS n FROM observations
      WHERE indicator_code IS NOT NULL AND indicator_unit IS NOT NULL AND indicator_unit NOT IN ('ND', 'CD')
      GROUP BY indicator_code, indicator_unit)
GROUP BY indicator_code HAVING count(*) >= 2"""
