"""The next value of every series, expected from its own past and that of its peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import key_hash
from panelkit.operators.release import latest_edition_values
from panelkit.sources.workspace import written

SERIES = (*spec.SERIES_COLUMNS, "indicator_unit")
#: Series that share these are peers: one measure for territories of one level.
PEERS = ("indicator_code", "subsection", "indicator_unit", "object_level")


def series_forecasts(labelled: DataFrame) -> DataFrame:
    """Forecast the year after each series' last one, and its last value from the years before.

    A value is expected to move from the last one towards the series' usual level: the mean of its values so far
    and, as one more, the mean of its peers'.  How far values of an indicator move (0 to 1 of the way) is fitted to
    its earlier years, so a steady series keeps its last value and a noisy one returns to its level.  Only years before the
    expected one are used.

    One row per series (nulls equal) with finite values in two years or more: last_year, last_value, next_year,
    forecast, and backtest, which is what the same method expects for last_year.
    """
    value = F.col("indicator_value")
    values = written(latest_edition_values(labelled).where(F.abs(value) < float("inf")).select(*SERIES, "year", "indicator_value"), "series-values")
    years = Window.partitionBy(key_hash(*SERIES), *SERIES).orderBy("year")
    # Each value starts a step to the next one, or to the year after the last.
    steps = values.select(
        *SERIES, "year", value.alias("last"), F.sum(value).over(years).alias("total"), F.count("*").over(years).alias("n"),
        F.coalesce(F.lead("year").over(years), F.col("year") + 1).alias("target"), F.lead(value).over(years).alias("actual"),
        F.lead("year", 2).over(years).isNull().alias("recent"),
    )
    peers = _by_year(values, PEERS, "year", total=F.sum(value), n=F.count("*"))
    steps = _join(steps, peers, PEERS)
    mean = _before("total") / F.nullif(_before("n"), F.lit(0.0))
    level = F.coalesce((F.col("total") + mean) / (F.col("n") + 1), F.col("total") / F.col("n"))
    steps = written(steps.withColumn("level", level).drop("by_year"), "series-steps")

    # Least squares of the moves against the distances to the level, both relative to the size of the values.
    size = F.nullif(F.abs("level") + F.abs("last"), F.lit(0.0))
    distance, move = (F.col("level") - F.col("last")) / size, (F.col("actual") - F.col("last")) / size
    usable = steps.where((F.abs(distance) < float("inf")) & (F.abs(move) < float("inf")))
    moves = _by_year(usable, ("indicator_code",), "target", both=F.sum(distance * move), own=F.sum(distance * distance))
    # Half the way is assumed until the indicator's own moves say more.
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (_before("both") + 0.5) / (_before("own") + 1)))
    expected = F.col("last") + F.coalesce(share, F.lit(0.5)) * (F.col("level") - F.col("last"))
    expected = F.when(F.abs(expected) < float("inf"), expected).otherwise(F.col("last"))
    recent = _join(steps.where("recent"), moves, ("indicator_code",)).withColumn("expected", expected)

    final = F.col("actual").isNull()
    of_last = lambda column: F.max(F.when(final, F.col(column)))
    found = recent.groupBy(key_hash(*SERIES).alias("key"), *SERIES).agg(
        of_last("year").alias("last_year"), of_last("last").alias("last_value"), of_last("target").alias("next_year"),
        of_last("expected").alias("forecast"), F.max(F.when(~final, F.col("expected"))).alias("backtest"),
    )
    return found.where(F.col("backtest").isNotNull()).drop("key")


def _by_year(rows: DataFrame, key: tuple[str, ...], year: str, **sums: Column) -> DataFrame:
    """Sums per key and year, as one array per key in order of years."""
    yearly = rows.groupBy(*key, F.col(year).alias("at")).agg(*(s.cast("double").alias(name) for name, s in sums.items()))
    return yearly.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("at", *sums))).alias("by_year"))


def _before(name: str) -> Column:
    """Total of one of the sums over the years before the expected one."""
    earlier = F.filter("by_year", lambda y: y["at"] < F.col("target"))
    return F.aggregate(earlier, F.lit(0.0), lambda total, y: total + y[name])


def _join(steps: DataFrame, table: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Add a table's array to the steps with the same key (nulls equal)."""
    table = table.withColumnsRenamed({c: f"_{c}" for c in key})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return steps.join(table, same, "left").drop(*(f"_{c}" for c in key))
