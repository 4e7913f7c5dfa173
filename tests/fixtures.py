"""Small hand-built panels for edge-case tests.

All rows are made up for the tests; defaults fill the columns a test does not set.
"""

from __future__ import annotations

from panelkit import spec

DEFAULTS = {
    "section": "Население",
    "indicator_code": "0001",
    "indicator_name": "Численность населения",
    "subsection": "CD",
    "object_name": "Область А",
    "object_level": spec.LEVEL_REGION,
    "object_oktmo": "01000000",
    "object_okato": "01000000",
    "year": 2020,
    "indicator_value": 1.0,
    "indicator_unit": "человек",
    "comment": "CD",
    "source": "Сборник 2021",
    "version_date": "2026-03-13",
}


def raw(spark, rows):
    """A raw observations DataFrame; row_seq follows the list order from 1."""
    data = []
    for i, r in enumerate(rows, start=1):
        d = dict(DEFAULTS)
        d.update(r)
        data.append(tuple([d.get("row_seq", i)] + [d[c] for c in spec.RAW_COLUMNS]))
    return spark.createDataFrame(data, spec.RAW_SCHEMA)


def labelled(spark, rows):
    from panelkit.operators import label_value_status

    return label_value_status(raw(spark, rows))
