"""Writers of published tables: compressed Parquet and semicolon CSV.

Each writer replaces an earlier output whole (save mode overwrite), writes one part
per partition in parallel, and has a reader that returns exactly the rows written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Parquet codecs by the names users give them; lz4 is the raw LZ4 block format
# that other Parquet tools read as LZ4.
PARQUET_CODECS = {"zstd": "zstd", "snappy": "snappy", "lz4": "lz4_raw", "none": "none"}
DEFAULT_ZSTD_LEVEL = 3

# CSV dialect of the published files: UTF-8, ';' separators, one header line, quotes
# doubled inside quoted text, and no trimming of edge spaces.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty string is written as "" so that it reads back as empty text, while a
# null is written as an empty field.  On reading, the null marker must differ from
# the empty-text marker; this string cannot occur in UTF-8 text read from a file.
_CSV_WRITE_OPTIONS = {"emptyValue": '""', "nullValue": ""}
_CSV_READ_NULL = "\u0000\u0000null\u0000\u0000"


def write_parquet(
    df: DataFrame,
    path: str,
    codec: str = "zstd",
    level: int | None = DEFAULT_ZSTD_LEVEL,
    partition_by: list[str] | None = None,
) -> str:
    """Write Parquet with a codec ('zstd', 'snappy', 'lz4' or 'none'); return the path.

    The level applies to zstd only.  An unknown codec is a ValueError.
    """
    if codec not in PARQUET_CODECS:
        raise ValueError(f"unknown Parquet codec {codec!r}; use one of {sorted(PARQUET_CODECS)}")
    writer = df.write.mode("overwrite").option("compression", PARQUET_CODECS[codec])
    if codec == "zstd" and level is not None:
        writer = writer.option("parquet.compression.codec.zstd.level", str(int(level)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> str:
    """Write UTF-8 ';'-separated CSV with a header, optionally gzip-compressed."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS, **_CSV_WRITE_OPTIONS)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by `write_csv` with a declared schema (gzip is detected).

    Quoted text may span lines, so the reader parses whole files (multiLine).
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine="true", nullValue=_CSV_READ_NULL, emptyValue="")
        .csv(path)
    )
