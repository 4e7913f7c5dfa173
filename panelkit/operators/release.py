"""Merging a newer upstream release into the facts, and what the release changes.

A release republishes whole editions (the `source` column): every edition it
carries replaces its old rows wholesale, and a release row also replaces any old
row with the same load sequence.  The merge is an anti-join on the (few) editions,
plus an anti-join on load sequence restricted to the release's range of load
sequences, which shuffles only the key column; merging the same release twice
gives the same facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import edition_year, is_nan, is_ok, key_hash, status_of
from panelkit.operators.dealing import deal
from panelkit.operators.dimensions import catalogue_sql, indicator_catalogue
from panelkit.operators.profile import PROFILE_METRICS, dataset_profile, profile_sql
from panelkit.operators.quality import gate_sql, quality_report
from panelkit.sources.workspace import written

# An observation's identity inside an edition; nulls equal nulls, text exact.
RELEASE_IDENTITY = ("source",) + spec.NATURAL_KEY[:2] + spec.TERRITORY_COLUMNS + ("year",)

#: Relative difference below which two metrics count as equal.
SAME_WITHIN = 1e-9


def release_editions(release: DataFrame) -> DataFrame:
    """The non-null editions (source values) a release carries."""
    return release.where(F.col("source").isNotNull()).select("source").distinct()


def clashing_rows(old: DataFrame, release: DataFrame, *columns: str, order_col: str = spec.ORDER_COL) -> DataFrame:
    """The given columns of old rows whose load sequence a release row has too.

    Only old rows inside the release's range of load sequences can clash: the range
    (two numbers) becomes a filter that Parquet statistics use to skip row groups.
    The release may be large, so the join is hinted to sort its keys, never to broadcast them.
    """
    lo, hi = release.agg(F.min(order_col), F.max(order_col)).first()
    within = old.select(order_col, *columns).where(F.col(order_col).between(lo, hi))
    return within.join(release.select(order_col).hint("merge"), on=order_col, how="left_semi")


def apply_release(observations: DataFrame, release: DataFrame, order_col: str = spec.ORDER_COL) -> DataFrame:
    """Merged, relabelled facts: old rows of editions the release does not carry,
    plus every release row, one row per load sequence.

    Rows with a null source are never replaced by edition; a release row replaces
    an old row with the same load sequence.  Repeated content rows stay repeated.
    """
    raw_cols = [c for c in observations.columns if c != spec.STATUS_COL]
    old = observations.select(*raw_cols)
    new = release.select(*raw_cols)
    kept = old.join(written(release_editions(release), "editions"), on="source", how="left_anti")
    # The clashes are written first: they are few or none as a rule, and Spark then
    # knows it and leaves the facts in place.
    clashes = written(clashing_rows(kept, new, order_col=order_col), "clashes")
    kept = kept.join(clashes, on=order_col, how="left_anti")
    merged = kept.select(*raw_cols).unionByName(new)
    return merged.withColumn(spec.STATUS_COL, status_of("indicator_value"))


def release_diff(observations: DataFrame, release: DataFrame) -> DataFrame:
    """Observations a release adds, withdraws or restates within its editions.

    Per identity (edition, indicator, breakdown, territory, year) the old and new
    values are compared as sorted lists (nulls first, NaN last and equal to NaN);
    equal lists are left out.  Values are first counted per identity and value, so
    a list is built only for identities that changed and only from distinct values.
    """
    ident = list(RELEASE_IDENTITY)
    old = observations.join(written(release_editions(release), "editions"), on="source", how="left_semi")
    new = release.where(F.col("source").isNotNull())
    both = old.select(*ident, "indicator_value", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*ident, "indicator_value", F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    per_value = both.groupBy(*ident, "indicator_value").agg(
        F.sum("_old").alias("o"), F.sum("_new").alias("n")
    )
    per_id = (
        per_value.groupBy(*ident)
        .agg(
            F.sum("o").alias("n_old"),
            F.sum("n").alias("n_new"),
            F.max((F.col("o") != F.col("n")).cast("int")).alias("_differs"),
            F.sort_array(F.collect_list(F.struct("indicator_value", "o", "n"))).alias("_vals"),
        )
        .where(F.col("_differs") == 1)
    )

    def expand(count_field: str):
        return F.flatten(
            F.transform("_vals", lambda x: F.array_repeat(x["indicator_value"], x[count_field].cast("int")))
        )

    return per_id.select(
        *ident,
        F.col("n_old").cast("long").alias("n_old"),
        F.col("n_new").cast("long").alias("n_new"),
        expand("o").alias("old_values"),
        expand("n").alias("new_values"),
        F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "withdrawn").otherwise("restated").alias(
            "change"
        ),
    )


def _profile_long(profile: DataFrame, side: str) -> DataFrame:
    structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(side)) for m in PROFILE_METRICS]
    return profile.select(F.inline(F.array(*structs)))


def release_comparison(before: DataFrame, after: DataFrame) -> DataFrame:
    """Profile metrics before and after a merge, and whether each changed.

    `before` and `after` are labelled facts; two nulls count as equal, and so do values
    that differ only in how a mean was rounded.
    """
    b = _profile_long(dataset_profile(before), "before")
    a = _profile_long(dataset_profile(after), "after")
    before, after = F.col("before"), F.col("after")
    close = F.abs(before - after) <= SAME_WITHIN * F.greatest(F.abs(before), F.abs(after))
    same = before.eqNullSafe(after) | F.coalesce(close, F.lit(False))
    return b.join(a, on="metric").select("metric", "before", "after", (~same).alias("changed"))


def catalogue_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Indicator codes added, removed or changed (name, section or unit) between catalogues.

    Codes compare as exact text, the null code included (null-safe join).
    """
    b = before.select(
        F.col("indicator_code").alias("_code_b"),
        F.col("indicator_name").alias("old_name"),
        F.col("section").alias("old_section"),
        F.col("primary_unit").alias("old_unit"),
        F.lit(True).alias("_in_b"),
    )
    a = after.select(
        F.col("indicator_code").alias("_code_a"),
        F.col("indicator_name").alias("new_name"),
        F.col("section").alias("new_section"),
        F.col("primary_unit").alias("new_unit"),
        F.lit(True).alias("_in_a"),
    )
    j = b.join(a, b["_code_b"].eqNullSafe(a["_code_a"]), "full_outer")
    same = (
        F.col("old_name").eqNullSafe(F.col("new_name"))
        & F.col("old_section").eqNullSafe(F.col("new_section"))
        & F.col("old_unit").eqNullSafe(F.col("new_unit"))
    )
    change = (
        F.when(F.col("_in_b").isNull(), "added").when(F.col("_in_a").isNull(), "removed").when(~same, "changed")
    )
    return (
        j.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            F.when(F.col("_in_b"), F.col("_code_b")).otherwise(F.col("_code_a")).alias("indicator_code"),
            "change",
            "old_name",
            "new_name",
            "old_section",
            "new_section",
            "old_unit",
            "new_unit",
        )
    )


def release_catalogue_diff(observations: DataFrame, release: DataFrame) -> DataFrame:
    """How the indicator catalogue changes when the release is merged."""
    return catalogue_diff(indicator_catalogue(observations), indicator_catalogue(apply_release(observations, release)))


def latest_edition_values(labelled: DataFrame, order_col: str = spec.ORDER_COL) -> DataFrame:
    """One valid value per series and year: the one from the latest edition.

    Series key: indicator, breakdown, the four territory columns and year (nulls
    equal).  The edition year is the four digits ending the source; a source
    without them ranks below every year.  Ties go to the row loaded later.  NaN
    values are left out.  Rows are dealt by series, so windows over series need no further shuffle.
    """
    key = list(spec.SERIES_COLUMNS) + ["year"]
    rank = F.struct(F.coalesce(edition_year("source"), F.lit(-(2**31))), F.col(order_col))
    picked = (
        deal(labelled.where(is_ok() & ~is_nan("indicator_value")), *spec.SERIES_COLUMNS, table=labelled)
        .withColumn("_key", key_hash(*key))
        .groupBy("_key", *key)
        .agg(F.max_by(F.struct(order_col, "source", "indicator_value", "indicator_unit"), rank).alias("r"))
    )
    return picked.select(*key, "r.*")


def release_quality_diff(before: DataFrame, after: DataFrame, **check_params) -> DataFrame:
    """The seven quality checks of the facts before and after a merge, side by side.

    `before` and `after` are published facts (labelled, without row_seq).  One row
    per check position, with both outcomes and whether status or metric changed
    (two null metrics count as equal), showing what a release breaks.
    """
    b = quality_report(before, **check_params).select(
        "position",
        F.col("name").alias("name_before"),
        F.col("status").alias("status_before"),
        F.col("metric").alias("metric_before"),
    )
    a = quality_report(after, **check_params).select(
        "position",
        F.col("name").alias("name_after"),
        F.col("status").alias("status_after"),
        F.col("metric").alias("metric_after"),
    )
    changed = ~(F.col("status_before").eqNullSafe(F.col("status_after"))) | ~(
        F.col("metric_before").eqNullSafe(F.col("metric_after"))
    )
    return b.join(a, on="position").select(
        "position",
        "name_before",
        "name_after",
        "status_before",
        "status_after",
        "metric_before",
        "metric_after",
        changed.alias("changed"),
    )

def edition_value_disagreements(labelled: DataFrame) -> DataFrame:
    """Series-years that several editions report with different valid values.

    Key: indicator, breakdown, the four territory columns and year (nulls equal).
    Over ok, non-NaN rows with a named edition: editions (distinct sources),
    distinct_values, and the smallest and largest value with their spread.  Only
    keys with two or more editions and two or more values are listed: these are
    the rows where the choice of edition (see `latest_edition_values`) matters.
    """
    key = list(spec.SERIES_COLUMNS) + ["year"]
    named = labelled.where(is_ok() & ~is_nan("indicator_value") & F.col("source").isNotNull())
    return (
        deal(named, *key, table=labelled)
        .groupBy(*key)
        .agg(
            F.countDistinct("source").alias("editions"),
            F.countDistinct("indicator_value").alias("distinct_values"),
            F.min("indicator_value").alias("value_min"),
            F.max("indicator_value").alias("value_max"),
        )
        .where((F.col("editions") >= 2) & (F.col("distinct_values") >= 2))
        .withColumn("spread", F.col("value_max") - F.col("value_min"))
    )

def series_year_changes(labelled: DataFrame) -> DataFrame:
    """Year-over-year change of each series' latest-edition valid value.

    One row per series and year with a value (see `latest_edition_values`), with
    the previous year that has a value, its value, the change and the change as a
    share of the previous value's magnitude (null when that is zero or absent).
    The window runs over one series' years, never over raw rows.
    """
    series = list(spec.SERIES_COLUMNS)
    by_year = Window.partitionBy(*series).orderBy("year")
    latest = latest_edition_values(labelled)
    prev_value = F.lag("indicator_value").over(by_year)
    return (
        latest.select(
            *series,
            "year",
            "indicator_value",
            F.lag("year").over(by_year).alias("prev_year"),
            prev_value.alias("prev_value"),
        )
        .withColumn("change", F.col("indicator_value") - F.col("prev_value"))
        .withColumn("change_share", F.try_divide(F.col("change"), F.abs(F.col("prev_value"))))
    )


def region_rank_history(labelled: DataFrame, level: str = spec.LEVEL_REGION) -> DataFrame:
    """Each region's rank per indicator breakdown and year, by latest-edition value.

    Ranks run from 1 for the largest value; equal values share a rank.  `regions`
    is the number of ranked territories, so a rank can be read as a position out
    of them.  Territories are named rows at the given level; the window holds one
    breakdown-year's territories.
    """
    latest = latest_edition_values(labelled).where(
        (F.col("object_level") == F.lit(level)) & F.col("indicator_code").isNotNull()
    )
    group = Window.partitionBy("indicator_code", "subsection", "year")
    ranked = group.orderBy(F.col("indicator_value").desc())
    return deal(latest, "indicator_code", "subsection", "year", table=labelled).select(
        "indicator_code",
        "subsection",
        "year",
        "object_name",
        "object_oktmo",
        "object_okato",
        "indicator_value",
        F.rank().over(ranked).alias("rank"),
        F.count(F.lit(1)).over(group).alias("regions"),
    )

# DuckDB statements of the results above, used by the tests as independent oracles.
_LABEL = """CASE WHEN indicator_value = -99999999 THEN 'no_data'
              WHEN indicator_value = -77777777 THEN 'hidden'
              WHEN indicator_value IS NOT NULL THEN 'ok' END"""
MERGED_FACTS_SQL = f"""
WITH merged AS (
  SELECT * FROM observations o
  WHERE (o.source IS NULL OR o.source NOT IN (SELECT source FROM release_update WHERE source IS NOT NULL))
    AND o.row_seq NOT IN (SELECT row_seq FROM release_update)
  UNION ALL
  SELECT * FROM release_update
), merged_labelled AS (
  SELECT *, {_LABEL} AS value_status FROM merged
)
"""
APPLY_RELEASE_SQL = MERGED_FACTS_SQL + "SELECT * FROM merged_labelled"
VALIDATE_RELEASE_SQL = MERGED_FACTS_SQL + gate_sql("merged_labelled")
_IDENTITY = "source, indicator_code, subsection, object_name, object_level, object_oktmo, object_okato, year"
_ID_COLS = _IDENTITY.split(", ")
_ID_MATCH = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in _ID_COLS)
RELEASE_DIFF_SQL = f"""
WITH old AS (
  SELECT {_IDENTITY}, count(*) AS n_old,
         list_sort(list(indicator_value), 'ASC', 'NULLS FIRST') AS old_values
  FROM observations
  WHERE source IN (SELECT source FROM release_update WHERE source IS NOT NULL)
  GROUP BY ALL
), new AS (
  SELECT {_IDENTITY}, count(*) AS n_new,
         list_sort(list(indicator_value), 'ASC', 'NULLS FIRST') AS new_values
  FROM release_update WHERE source IS NOT NULL
  GROUP BY ALL
)
SELECT {", ".join(f"coalesce(o.{c}, n.{c}) AS {c}" for c in _ID_COLS)},
       coalesce(n_old, 0) AS n_old, coalesce(n_new, 0) AS n_new,
       coalesce(old_values, []::DOUBLE[]) AS old_values, coalesce(new_values, []::DOUBLE[]) AS new_values,
       CASE WHEN n_old IS NULL THEN 'added' WHEN n_new IS NULL THEN 'withdrawn' ELSE 'restated' END AS change
FROM old o FULL OUTER JOIN new n ON {_ID_MATCH}
WHERE coalesce(old_values, []::DOUBLE[]) IS DISTINCT FROM coalesce(new_values, []::DOUBLE[])"""
LATEST_EDITION_VALUES_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT indicator_code, subsection, object_name, object_level, object_oktmo, object_okato, year,
       row_seq, source, indicator_value, indicator_unit
FROM labelled WHERE value_status = 'ok' AND NOT isnan(indicator_value)
QUALIFY row_number() OVER (
  PARTITION BY indicator_code, subsection, object_name, object_level, object_oktmo, object_okato, year
  ORDER BY coalesce(CAST(nullif(regexp_extract(source, '([0-9]{4})$', 1), '') AS INTEGER), -2147483648) DESC,
           row_seq DESC) = 1"""
_BEFORE_LABELLED = f""", before_labelled AS (
  SELECT *, {_LABEL} AS value_status FROM observations
)
"""
RELEASE_COMPARISON_SQL = (
    MERGED_FACTS_SQL
    + _BEFORE_LABELLED
    + f""", b AS ({profile_sql("before_labelled")}), a AS ({profile_sql("merged_labelled")})
"""
    + "\nUNION ALL\n".join(
        f"SELECT '{m}' AS metric, b.{m}::DOUBLE AS before, a.{m}::DOUBLE AS after, "
        f"b.{m}::DOUBLE IS DISTINCT FROM a.{m}::DOUBLE AS changed FROM b, a"
        for m in PROFILE_METRICS
    )
)
RELEASE_CATALOGUE_DIFF_SQL = (
    MERGED_FACTS_SQL
    + f""", b AS (SELECT *, true AS in_b FROM ({catalogue_sql("observations")})),
a AS (SELECT *, true AS in_a FROM ({catalogue_sql("merged")})),
j AS (
  SELECT b.indicator_code AS code_b, a.indicator_code AS code_a, in_b, in_a,
         b.indicator_name AS old_name, a.indicator_name AS new_name,
         b.section AS old_section, a.section AS new_section,
         b.primary_unit AS old_unit, a.primary_unit AS new_unit
  FROM b FULL OUTER JOIN a ON b.indicator_code IS NOT DISTINCT FROM a.indicator_code
)
SELECT CASE WHEN in_b THEN code_b ELSE code_a END AS indicator_code,
       CASE WHEN in_b IS NULL THEN 'added' WHEN in_a IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_name, new_name, old_section, new_section, old_unit, new_unit
FROM j
WHERE in_b IS NULL OR in_a IS NULL
   OR old_name IS DISTINCT FROM new_name OR old_section IS DISTINCT FROM new_section
   OR old_unit IS DISTINCT FROM new_unit"""
)
EDITION_VALUE_DISAGREEMENTS_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT indicator_code, subsection, object_name, object_level, object_oktmo, object_okato, year,
       count(DISTINCT source) AS editions, count(DISTINCT indicator_value) AS distinct_values,
       min(indicator_value) AS value_min, max(indicator_value) AS value_max,
       max(indicator_value) - min(indicator_value) AS spread
FROM labelled
WHERE value_status = 'ok' AND NOT isnan(indicator_value) AND source IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT source) >= 2 AND count(DISTINCT indicator_value) >= 2"""
_LATEST_VALUES = LATEST_EDITION_VALUES_SQL.replace(spec.LABELLED_OBSERVATIONS_SQL, "", 1)
SERIES_YEAR_CHANGES_SQL = spec.LABELLED_OBSERVATIONS_SQL + f""", latest AS ({_LATEST_VALUES})
SELECT indicator_code, subsection, object_name, object_level, object_oktmo, object_okato, year, indicator_value,
       lag(year) OVER w AS prev_year, lag(indicator_value) OVER w AS prev_value,
       indicator_value - lag(indicator_value) OVER w AS change,
       CASE WHEN abs(lag(indicator_value) OVER w) > 0
            THEN (indicator_value - lag(indicator_value) OVER w) / abs(lag(indicator_value) OVER w) END AS change_share
FROM latest
WINDOW w AS (PARTITION BY indicator_code, subsection, object_name, object_level, object_oktmo, object_okato
             ORDER BY year)"""
REGION_RANK_HISTORY_SQL = spec.LABELLED_OBSERVATIONS_SQL + f""", latest AS ({_LATEST_VALUES})
SELECT indicator_code, subsection, year, object_name, object_oktmo, object_okato, indicator_value,
       rank() OVER (PARTITION BY indicator_code, subsection, year ORDER BY indicator_value DESC)::INTEGER AS rank,
       count(*) OVER (PARTITION BY indicator_code, subsection, year) AS regions
FROM latest WHERE object_level = 'Регион' AND indicator_code IS NOT NULL"""
