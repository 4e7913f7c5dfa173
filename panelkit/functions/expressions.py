"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit import spec


def status_of(value: Column | str = "indicator_value") -> Column:
    """Status label of a value: exact equality with a sentinel, else 'ok'.

    A null value gets a null label (so a quality check can catch it), while NaN is
    a number and is labelled 'ok'.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v == F.lit(spec.NO_DATA_SENTINEL), F.lit(spec.STATUS_NO_DATA))
        .when(v == F.lit(spec.HIDDEN_SENTINEL), F.lit(spec.STATUS_HIDDEN))
        .when(v.isNotNull(), F.lit(spec.STATUS_OK))
    )


def is_ok(status: str = spec.STATUS_COL) -> Column:
    """True where the row carries a valid value; false (not null) for a null status."""
    return F.coalesce(F.col(status) == F.lit(spec.STATUS_OK), F.lit(False))


def is_nan(value: str = "indicator_value") -> Column:
    """True where the value is NaN; false for null."""
    return F.coalesce(F.isnan(F.col(value)), F.lit(False))


def nan_to_null(value: str = "indicator_value") -> Column:
    """The value with NaN turned into null, so min, max and avg skip it as pandas does."""
    return F.when(~is_nan(value), F.col(value))


def count_where(cond: Column) -> Column:
    """Rows where a condition holds (a null condition counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, null when whole is zero."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def round_half_even(x: Column, digits: int) -> Column:
    """Round to a number of decimals, halves to even.

    Scales by 10**digits and rounds to the nearest integer, as NumPy rounds floats,
    so a value such as 0.12345 rounds the way the scaled double 1234.5 does.
    """
    if digits == 0:
        return F.rint(x)
    scale = F.lit(float(10**digits))
    return F.rint(x * scale) / scale


def percent_text(ratio: Column, digits: int = 1) -> Column:
    """A ratio as a percentage, e.g. 0.0625 -> '6.2%' (halves to even)."""
    return F.concat(F.format_number(ratio * F.lit(100.0), digits), F.lit("%"))


def thousands(x: Column) -> Column:
    """An integer with ',' thousands separators, e.g. 1969010 -> '1,969,010'."""
    return F.format_number(x.cast("long"), 0)


def year_span(lo: Column, hi: Column) -> Column:
    """A year span written with an en dash, e.g. '2001–2024'."""
    return F.concat_ws("–", lo.cast("string"), hi.cast("string"))


def edition_year(source: str = "source") -> Column:
    """The four digits that end a source edition name, as an integer; else null."""
    digits = F.regexp_extract(F.col(source), r"([0-9]{4})\z", 1)
    return F.when(digits != F.lit(""), digits.cast("int"))


def known_unit(unit: str = "indicator_unit") -> Column:
    """The unit where it is a real one (not null and not a placeholder), else null."""
    u = F.col(unit)
    return F.when(u.isNotNull() & ~u.isin(*spec.UNIT_PLACEHOLDERS), u)


def contains_all(text: str, patterns, flags: str = "", literal: bool = False) -> Column:
    """True where the text matches every regular expression, found anywhere.

    A null text never matches.  `flags` is an inline flag group such as "(?iU)".
    With `literal`, patterns are plain text: without flags the test is a substring
    test that Parquet filter pushdown understands, with flags the text is quoted.
    """
    c = F.col(text)
    cond = c.isNotNull()
    for p in patterns:
        if literal and not flags:
            cond = cond & c.contains(p)
        elif literal:
            cond = cond & c.rlike(flags + quote_regex(p))
        else:
            cond = cond & c.rlike(flags + p)
    return F.coalesce(cond, F.lit(False))


def quote_regex(text: str) -> str:
    """A regular expression matching `text` literally (Java \\Q...\\E quoting)."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def nan_last_desc(value: str = "indicator_value") -> list[Column]:
    """Sort keys for 'largest first, NaN after every number'.

    Spark orders NaN above every number, so it would come first in a descending
    sort; the NaN flag goes first to push those rows to the end.
    """
    return [is_nan(value).asc(), F.col(value).desc_nulls_last()]


def key_hash(*columns: str) -> Column:
    """A 64-bit hash of key columns in which a null differs from every value.

    Grouping by this hash first, then by the columns themselves, keeps groups
    exact while letting a sort-based aggregation compare one long instead of
    several strings for almost every pair of rows.
    """
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)
