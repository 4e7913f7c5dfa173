"""Reusable column expressions: status labels, NaN handling, rounding and formats."""

from panelkit.functions.expressions import (
    contains_all,
    count_where,
    edition_year,
    is_nan,
    is_ok,
    key_hash,
    known_unit,
    nan_last_desc,
    nan_to_null,
    percent_text,
    round_half_even,
    share,
    status_of,
    thousands,
    year_span,
)

__all__ = [
    "contains_all",
    "count_where",
    "edition_year",
    "is_nan",
    "is_ok",
    "key_hash",
    "known_unit",
    "nan_last_desc",
    "nan_to_null",
    "percent_text",
    "round_half_even",
    "share",
    "status_of",
    "thousands",
    "year_span",
]
