"""Row-level operators: labelling, filtering and light projections of the facts.

None of them shuffles; they fuse into the scan's whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import is_ok, status_of


def label_value_status(df: DataFrame) -> DataFrame:
    """Append value_status: 'no_data' / 'hidden' for the sentinels, null for a null
    value, else 'ok' (NaN included).  The sentinel stays in indicator_value."""
    return df.withColumn(spec.STATUS_COL, status_of("indicator_value"))


def valid_rows(labelled: DataFrame) -> DataFrame:
    """Keep rows whose value_status is 'ok'; rows with a null status drop out."""
    return labelled.where(is_ok())


def preview_truncate(df: DataFrame, name_chars: int = 60, comment_chars: int = 40) -> DataFrame:
    """A light preview: indicator_name and comment cut to their first characters.

    Lengths count Unicode code points, so a Cyrillic letter counts one.  Nulls and
    shorter values are unchanged, and every column stays in place.
    """
    return df.withColumns(
        {
            "indicator_name": F.substring("indicator_name", 1, name_chars),
            "comment": F.substring("comment", 1, comment_chars),
        }
    )


def known_units(df: DataFrame) -> DataFrame:
    """Catalogue columns of rows with a real unit (not null, 'ND' or 'CD'), any status."""
    cols = [c for c in (spec.ORDER_COL,) if c in df.columns]
    return df.select(*cols, "indicator_code", "indicator_name", "section", "indicator_unit").where(
        F.col("indicator_unit").isNotNull() & ~F.col("indicator_unit").isin(*spec.UNIT_PLACEHOLDERS)
    )


def published_columns(df: DataFrame) -> DataFrame:
    """The fifteen published columns, in order (drops the load-order column)."""
    return df.select(*spec.PUBLISHED_COLUMNS)


# DuckDB statements of the results above, used by the tests as independent oracles.
LABEL_VALUE_STATUS_SQL = spec.LABELLED_OBSERVATIONS_SQL + "SELECT * FROM labelled"
VALID_ROWS_SQL = spec.LABELLED_OBSERVATIONS_SQL + "SELECT * FROM labelled WHERE value_status = 'ok'"
PREVIEW_TRUNCATE_SQL = spec.LABELLED_OBSERVATIONS_SQL + """
SELECT * REPLACE (substring(indicator_name, 1, 60) AS indicator_name, substring(comment, 1, 40) AS comment)
FROM labelled"""
KNOWN_UNITS_SQL = """
SELECT row_seq, indicator_code, indicator_name, section, indicator_unit
FROM observations
WHERE indicator_unit IS NOT NULL AND indicator_unit NOT IN ('ND', 'CD')"""
