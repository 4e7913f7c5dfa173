"""Comparing indicators, regions and territory levels with each other.

All start from the value that the latest edition reports.  Comparing every pair of indicators or
regions is a product of the value matrix with itself, done block by block: a task gets
the values of two blocks of items and compares them in memory, so no pair of values is ever a row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import edition_year, is_ok, known_unit
from panelkit.operators.dealing import deal
from panelkit.sources.workspace import written

#: Items of a block; a task compares two blocks.
BLOCK_ITEMS = 200


def finite_values(labelled: DataFrame, level: str | None = None, breakdown: bool = True) -> DataFrame:
    """Valid rows with an indicator code and a finite value, of one territory level; without breakdowns on request."""
    value = F.col("indicator_value")
    rows = labelled.where(is_ok() & F.col("indicator_code").isNotNull() & (F.abs(value) < float("inf")))
    rows = rows if level is None else rows.where(F.col("object_level") == level)
    return rows if breakdown else rows.where(F.col("subsection") == spec.PLACEHOLDER_NONE)


def latest_of(rows: DataFrame, *key: str) -> DataFrame:
    """Value and unit from the latest edition for each key; ties go to the row loaded later."""
    rank = F.struct(F.coalesce(edition_year(), F.lit(-(2**31))), F.col(spec.ORDER_COL))
    return rows.groupBy(*key).agg(F.max_by(F.struct("indicator_value", "indicator_unit"), rank).alias("r")).select(*key, "r.*")


def compare_pairs(cells: DataFrame, compare: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]], result: str) -> DataFrame:
    """Compare every two items of a table of cells (item, cell, value) over the cells they share.

    `compare` gets the values of one item, those of others at the same cells (one row each) and
    where the others have a value; it returns the result's columns, one number per other item, of
    which the first is the number of shared cells.  Pairs (a before b in code-point order) that share no cell are left out.
    """
    cells = written(cells.select("item", F.xxhash64("cell").alias("cell"), "value"), "cells")
    blocks = max(1, -(-cells.select("item").distinct().count() // BLOCK_ITEMS))
    own, other = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = cells.withColumn("block", own).withColumn("other", other).select("item", "cell", "value", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    names = [part.split()[0] for part in result.split(", ")]

    def run(part: pa.Table) -> pa.Table:
        items, row = np.unique(np.array(part["item"].to_pylist(), dtype=object), return_inverse=True)
        _, column = np.unique(part["cell"].to_numpy(), return_inverse=True)
        block = np.zeros(len(items), dtype=int)
        block[row] = part["block"].to_numpy()
        values, known = np.zeros((len(items), column.max() + 1)), np.zeros((len(items), column.max() + 1), dtype=bool)
        values[row, column], known[row, column] = part["value"].to_numpy(), True
        within = part["low"][0].as_py() == part["high"][0].as_py()
        found = [[] for _ in range(2 + len(names))]
        for a in range(len(items) - 1):
            others = a + 1 + np.flatnonzero(within | (block[a + 1 :] != block[a]))
            at = np.flatnonzero(known[a])
            others = others[known[np.ix_(others, at)].any(axis=1)]
            if len(others):
                columns = compare(values[a, at], values[np.ix_(others, at)], known[np.ix_(others, at)])
                for out, new in zip(found, [[items[a]] * len(others), items[others], *columns]):
                    out.extend(new)
        kinds = [pa.string(), pa.string(), pa.int64(), *[pa.float64()] * (len(names) - 1)]
        return pa.table([pa.array(c, k, from_pandas=True) for c, k in zip(found, kinds)], names=["a", "b", *names])

    return dealt.groupBy("low", "high").applyInArrow(run, f"a string, b string, {result}")


def indicator_correlations(labelled: DataFrame) -> DataFrame:
    """Pearson's correlation of every two indicators over the regions and years that both cover.

    Region values without breakdown count.  One row per pair with two shared points or more: code_a, code_b, points,
    correlation, which is null where the values of either are all equal, and 0 within 1e-9 of it.
    """

    def correlate(x: np.ndarray, others: np.ndarray, known: np.ndarray) -> list[np.ndarray]:
        n = known.sum(axis=1)
        own = np.where(known, x - (known @ x / n)[:, None], 0)
        theirs = np.where(known, others - ((others * known).sum(axis=1) / n)[:, None], 0)
        flat = np.zeros(len(n), dtype=bool)
        for side in (np.broadcast_to(x, known.shape), others):
            flat |= np.where(known, side, np.inf).min(axis=1) == np.where(known, side, -np.inf).max(axis=1)
        # Each side is brought to a largest value of 1, so that squares stay in range.
        own, theirs = (d / np.maximum(np.abs(d).max(axis=1), 1e-300)[:, None] for d in (own, theirs))
        with np.errstate(invalid="ignore", divide="ignore"):
            r = (own * theirs).sum(axis=1) / np.sqrt((own**2).sum(axis=1) * (theirs**2).sum(axis=1))
        r = np.where(np.abs(r) <= 1e-9, 0, np.clip(r, -1, 1))
        return [n, np.where(flat, np.nan, r)]

    rows = finite_values(labelled, spec.LEVEL_REGION, breakdown=False).where(F.col("object_name").isNotNull())
    cells = latest_of(rows, "indicator_code", "object_name", "year")
    pairs = compare_pairs(cells.select(F.col("indicator_code").alias("item"), F.struct("object_name", "year").alias("cell"), F.col("indicator_value").alias("value")), correlate, "points bigint, correlation double")
    return pairs.where("points >= 2").withColumnsRenamed({"a": "code_a", "b": "code_b"})


def standardised_values(labelled: DataFrame) -> DataFrame:
    """Each region's values (`value`) without breakdown, standardised over the regions of their indicator and year.

    Where all regions' values are equal they say nothing and are left out.
    """
    rows = finite_values(labelled, spec.LEVEL_REGION, breakdown=False).where(F.col("object_name").isNotNull())
    values = written(latest_of(rows, "indicator_code", "object_name", "year"), "latest-values")
    spread = values.groupBy("indicator_code", "year").agg(
        F.avg("indicator_value").alias("mean"), F.stddev_pop("indicator_value").alias("deviation"), F.min("indicator_value").alias("low"), F.max("indicator_value").alias("high")
    ).where("low < high and deviation > 0")
    return values.join(spread, ["indicator_code", "year"]).withColumn("value", (F.col("indicator_value") - F.col("mean")) / F.col("deviation"))


def region_similarity(labelled: DataFrame) -> DataFrame:
    """How far apart every two regions lie over all indicators and years that both report.

    Values without breakdown are standardised over the regions of their indicator and year; where all are equal they say
    nothing and are left out.  One row per pair: region_a, region_b, cells shared, and distance, the root of the
    mean squared difference.
    """

    def distance(x: np.ndarray, others: np.ndarray, known: np.ndarray) -> list[np.ndarray]:
        n = known.sum(axis=1)
        return [n, np.sqrt((np.where(known, others - x, 0) ** 2).sum(axis=1) / n)]

    standard = standardised_values(labelled)
    cells = standard.select(F.col("object_name").alias("item"), F.struct("indicator_code", "year").alias("cell"), "value")
    return compare_pairs(cells, distance, "cells bigint, distance double").withColumnsRenamed({"a": "region_a", "b": "region_b"})


def region_typology(labelled: DataFrame, groups: int = 5, starts: int = 100) -> DataFrame:
    """Groups of regions with similar profiles over all indicators, by k-means.

    A profile holds the mean standardised value of each indicator over the years; one that a region lacks counts as 0,
    the average.  One row per region: object_name, type (numbered by the groups' first names) and distance from its
    group's centre.  With fewer different profiles than `groups`, each gets a type.

    The facts are reduced to profiles by Spark.  One task groups these: they hold one number per region and
    indicator, however many years, breakdowns and editions the facts have.
    """
    profiles = standardised_values(labelled).where(F.abs("value") < float("inf")).groupBy("object_name", "indicator_code").agg(F.avg("value").alias("value"))

    def group(part: pa.Table) -> pa.Table:
        names, row = np.unique(np.array(part["object_name"].to_pylist(), dtype=object), return_inverse=True)
        codes, column = np.unique(np.array(part["indicator_code"].to_pylist(), dtype=object), return_inverse=True)
        matrix = np.zeros((len(names), len(codes)))
        matrix[row, column] = part["value"].to_numpy()
        # Sums of the same values in another order differ in the last digits.
        types, distance = k_means(matrix.round(10), groups, starts)
        return pa.table({"object_name": pa.array(names, pa.string()), "type": pa.array(types + 1, pa.int32()), "distance": distance})

    return profiles.groupBy().applyInArrow(group, "object_name string, type int, distance double")


def k_means(points: np.ndarray, groups: int, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """Group of each point, numbered by first occurrence, and its distance from the group's centre.

    The best of several starts, each of which spreads its first centres (as k-means++ does) and moves points to the nearest
    centre until none moves.  No group is empty; there are fewer only if there are fewer different points.
    """
    different = np.unique(points, axis=0)
    groups = min(groups, len(different))
    best, fewest = None, np.inf
    for start in range(starts):
        draw = np.random.default_rng(start)
        centres = different[draw.integers(len(different))][None]
        while len(centres) < groups:
            far = _squares(different, centres).min(axis=1)
            far[(different[:, None] == centres).all(axis=2).any(axis=1)] = 0
            centres = np.vstack([centres, different[draw.choice(len(different), p=far / far.sum())]])
        own = None
        while True:
            squares = _squares(points, centres)
            nearest = squares.argmin(axis=1)
            if own is not None:
                # Ties stay, so that every change lowers the sum of squares.
                rows = np.arange(len(points))
                nearest = np.where(np.sqrt(squares[rows, nearest]) < np.sqrt(squares[rows, own]) - 1e-8, nearest, own)
            sizes = np.bincount(nearest, minlength=groups)
            for empty in np.flatnonzero(sizes == 0):
                # The point farthest from its centre starts the group again.
                away = np.where(sizes[nearest] > 1, squares[np.arange(len(points)), nearest], -1).argmax()
                sizes[nearest[away]] -= 1
                nearest[away], sizes[empty] = empty, 1
            if own is not None and (nearest == own).all():
                break
            own = nearest
            centres = np.array([points[own == g].mean(axis=0) for g in range(groups)])
        distance = np.sqrt(((points - centres[own]) ** 2).sum(axis=1))
        if (distance**2).sum() < fewest - 1e-9:
            best, fewest = (own, distance), (distance**2).sum()
    own, distance = best
    _, first, place = np.unique(own, return_index=True, return_inverse=True)
    return first.argsort().argsort()[place], distance


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point from each centre."""
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)


def district_region_consistency(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """Each federal district's published value beside the sum and mean of its regions' values.

    `links` names each region's spellings (object_name), its usual name (region_name) and its district
    (district_name); links with a null are ignored, repeated ones count once, and a region of two districts counts in both.
    One row per indicator, breakdown, year and district with values on both levels; `units` counts the
    real units among all values compared, so more than one explains a difference.
    """
    key = ["indicator_code", "subsection", "year"]
    links = links.select("object_name", "region_name", "district_name").dropna()
    names = links.select("object_name", "region_name").distinct()
    districts = links.select("region_name", "district_name").distinct()
    unit: Column = known_unit()
    regions = latest_of(deal(finite_values(labelled, spec.LEVEL_REGION).join(names, "object_name"), *key, "region_name", table=labelled), *key, "region_name")
    sums = regions.withColumn("unit", unit).join(districts, "region_name").groupBy(*key, "district_name").agg(
        F.count("*").alias("regions"), F.sum("indicator_value").alias("region_sum"), F.avg("indicator_value").alias("region_mean"), F.collect_set("unit").alias("region_units")
    )
    own = latest_of(deal(finite_values(labelled, spec.LEVEL_DISTRICT), *key, "object_name", table=labelled), *key, "object_name").select(
        F.col("indicator_code").alias("code"), F.col("subsection").alias("part"), F.col("year").alias("at"), F.col("object_name").alias("district"),
        F.col("indicator_value").alias("district_value"), unit.alias("district_unit"),
    )
    same = (F.col("code") == F.col("indicator_code")) & (F.col("at") == F.col("year")) & (F.col("district") == F.col("district_name")) & F.col("part").eqNullSafe(F.col("subsection"))
    units = F.size(F.array_union("region_units", F.when(F.col("district_unit").isNull(), F.array().cast("array<string>")).otherwise(F.array("district_unit"))))
    return sums.join(own, same).select(*key, "district_name", "district_value", "regions", "region_sum", "region_mean", units.cast("bigint").alias("units"))


# DuckDB statements of the same results, for the tests.

_LATEST_REGION_VALUES_SQL = spec.LABELLED_OBSERVATIONS_SQL + """,
latest AS (
  SELECT indicator_code, object_name, year, indicator_value AS v FROM labelled
  WHERE value_status = 'ok' AND isfinite(indicator_value) AND object_level = 'Регион' AND subsection = 'CD'
    AND indicator_code IS NOT NULL AND object_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY indicator_code, object_name, year
    ORDER BY try_cast(nullif(regexp_extract(source, '[0-9]{4}$'), '') AS INT) DESC NULLS LAST, row_seq DESC) = 1
)
"""

INDICATOR_CORRELATIONS_SQL = _LATEST_REGION_VALUES_SQL + """
SELECT a.indicator_code AS code_a, b.indicator_code AS code_b, count(*) AS points,
       CASE WHEN min(a.v) = max(a.v) OR min(b.v) = max(b.v) THEN NULL
            WHEN abs(corr(a.v, b.v)) <= 1e-9 THEN 0 ELSE corr(a.v, b.v) END AS correlation
FROM latest a JOIN latest b ON a.object_name = b.object_name AND a.year = b.year AND a.indicator_code < b.indicator_code
GROUP BY ALL HAVING count(*) >= 2
"""

REGION_SIMILARITY_SQL = _LATEST_REGION_VALUES_SQL + """,
standard AS (
  SELECT latest.*, (v - avg(v) OVER cell) / stddev_pop(v) OVER cell AS z FROM latest
  WINDOW cell AS (PARTITION BY indicator_code, year)
  QUALIFY min(v) OVER cell < max(v) OVER cell
)
SELECT a.object_name AS region_a, b.object_name AS region_b, count(*) AS cells, sqrt(avg((a.z - b.z) * (a.z - b.z))) AS distance
FROM standard a JOIN standard b ON a.indicator_code = b.indicator_code AND a.year = b.year AND a.object_name < b.object_name
GROUP BY ALL
"""

DISTRICT_REGION_CONSISTENCY_SQL = spec.LABELLED_OBSERVATIONS_SQL + """,
valid AS (
  SELECT *, try_cast(nullif(regexp_extract(source, '[0-9]{4}$'), '') AS INT) AS edition,
         CASE WHEN indicator_unit NOT IN ('ND', 'CD') THEN indicator_unit END AS unit
  FROM labelled WHERE value_status = 'ok' AND isfinite(indicator_value) AND indicator_code IS NOT NULL
),
links AS (SELECT DISTINCT object_name, region_name, district_name FROM territory_districts
          WHERE object_name IS NOT NULL AND region_name IS NOT NULL AND district_name IS NOT NULL),
regions AS (
  SELECT v.*, l.region_name FROM valid v JOIN (SELECT DISTINCT object_name, region_name FROM links) l USING (object_name)
  WHERE object_level = 'Регион'
  QUALIFY row_number() OVER (PARTITION BY indicator_code, subsection, year, region_name ORDER BY edition DESC NULLS LAST, row_seq DESC) = 1
),
districts AS (
  SELECT * FROM valid WHERE object_level = 'Федеральный округ'
  QUALIFY row_number() OVER (PARTITION BY indicator_code, subsection, year, object_name ORDER BY edition DESC NULLS LAST, row_seq DESC) = 1
)
SELECT d.indicator_code, d.subsection, d.year, d.object_name AS district_name, d.indicator_value AS district_value,
       count(*) AS regions, sum(r.indicator_value) AS region_sum, avg(r.indicator_value) AS region_mean,
       len(list_distinct(list_filter(list_append(list(r.unit), d.unit), lambda u: u IS NOT NULL))) AS units
FROM districts d JOIN (SELECT DISTINCT region_name, district_name FROM links) l ON l.district_name = d.object_name
JOIN regions r ON r.region_name = l.region_name AND r.indicator_code = d.indicator_code AND r.year = d.year
  AND r.subsection IS NOT DISTINCT FROM d.subsection
GROUP BY d.indicator_code, d.subsection, d.year, d.object_name, d.indicator_value, d.unit
"""
