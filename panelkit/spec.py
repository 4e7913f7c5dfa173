"""Data model of an indicator panel.

An indicator panel is a long fact table: one row per reported value of a
statistical indicator for one territory and one year.  Missing values are coded
in-band with sentinel numbers, and text placeholders stand for "none".  Every
operator in the package takes its column names and constants from here, so the
whole library follows one model.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sentinel values that code a missing observation inside indicator_value.
NO_DATA_SENTINEL = -99999999.0
HIDDEN_SENTINEL = -77777777.0
SENTINELS = (NO_DATA_SENTINEL, HIDDEN_SENTINEL)

# Labels of value_status.
STATUS_OK = "ok"
STATUS_NO_DATA = "no_data"
STATUS_HIDDEN = "hidden"
KNOWN_STATUSES = (STATUS_OK, STATUS_NO_DATA, STATUS_HIDDEN)

# Text placeholders: "CD" means none (subsection, comment, unit), "ND" an undefined unit.
PLACEHOLDER_NONE = "CD"
PLACEHOLDER_UNDEFINED = "ND"
UNIT_PLACEHOLDERS = (PLACEHOLDER_UNDEFINED, PLACEHOLDER_NONE)

# Territory levels.
LEVEL_REGION = "Регион"
LEVEL_DISTRICT = "Федеральный округ"
LEVEL_COUNTRY = "Страна"

# Load-order column: ascending order is file order ("the first row").
ORDER_COL = "row_seq"

# The fourteen raw columns, in published order.
RAW_COLUMNS = (
    "section",
    "indicator_code",
    "indicator_name",
    "subsection",
    "object_name",
    "object_level",
    "object_oktmo",
    "object_okato",
    "year",
    "indicator_value",
    "indicator_unit",
    "comment",
    "source",
    "version_date",
)
STATUS_COL = "value_status"
# Published columns: the raw ones plus the status label (the order column is not published).
PUBLISHED_COLUMNS = RAW_COLUMNS + (STATUS_COL,)

# The natural key; it is not unique, since several editions report the same value.
NATURAL_KEY = ("indicator_code", "subsection", "object_oktmo", "year")
# A territory needs all four columns: codes are shared and names carry several codes.
TERRITORY_COLUMNS = ("object_name", "object_level", "object_oktmo", "object_okato")
# A series: one indicator breakdown for one territory.
SERIES_COLUMNS = ("indicator_code", "subsection") + TERRITORY_COLUMNS
# Strata of the stratified sample.
STRATA = ("section", "object_level")
# Catalogue columns.
CATALOGUE_COLUMNS = ("indicator_code", "indicator_name", "section", "primary_unit")

_TYPES = {"year": T.IntegerType(), "indicator_value": T.DoubleType()}

RAW_SCHEMA = T.StructType(
    [T.StructField(ORDER_COL, T.LongType())]
    + [T.StructField(c, _TYPES.get(c, T.StringType())) for c in RAW_COLUMNS]
)
LABELLED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(STATUS_COL, T.StringType())])
PUBLISHED_SCHEMA = T.StructType([f for f in LABELLED_SCHEMA.fields if f.name != ORDER_COL])

SEARCH_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("field", T.StringType()),
    ]
)

# Default slices of the stock analyses: indicator-name patterns and a territory level.
PRODUCT_PATTERNS = ("Валовой региональный продукт",)
POPULATION_PATTERNS = ("Численность населения",)
WAGE_PATTERNS = ("Среднемесячная", "заработная плата")

# Quality thresholds.
MIN_FULL_ROWS = 1_900_000
MIN_OK_SHARE = 0.80
YEAR_START_AT_MOST = 2001
YEAR_END_AT_LEAST = 2020

# Sampling defaults.
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42

# DuckDB form of the labelling rule, as a CTE over the raw `observations` view; the
# SQL statements beside the operators start from it to state their results independently.
LABELLED_OBSERVATIONS_SQL = """
WITH labelled AS (
  SELECT *,
         CASE WHEN indicator_value = -99999999 THEN 'no_data'
              WHEN indicator_value = -77777777 THEN 'hidden'
              WHEN indicator_value IS NOT NULL THEN 'ok' END AS value_status
  FROM observations
)
"""
