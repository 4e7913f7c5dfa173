"""Readers of the panel's tables.

Every reader passes a declared schema, so codes such as `01000000` stay text with
their leading zeros, whatever the file format would infer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import status_of


# DuckDB statement of the stored table, for the tests.
OBSERVATIONS_SQL = "SELECT * FROM observations"


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read Parquet with an optional declared schema; a missing path raises.

    The declared schema selects and types the columns at the scan, so only those
    columns are read and filters above reach the Parquet reader.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The raw observations exactly as stored: row_seq plus the fourteen raw columns.

    Sentinels, nulls, NaN, edge spaces and repeated rows are all kept.  A missing
    path or column is an error, never an empty table or a column of nulls.
    """
    missing = set(spec.RAW_SCHEMA.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks columns: {', '.join(sorted(missing))}")
    return read_parquet(spark, path, spec.RAW_SCHEMA)


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """Raw observations with the value_status label appended."""
    return label(read_observations(spark, path))


def label(df: DataFrame) -> DataFrame:
    """Append value_status (see `panelkit.functions.status_of`); values stay as they are."""
    return df.withColumn(spec.STATUS_COL, status_of("indicator_value"))


def read_search_requests(spark: SparkSession, path: str) -> DataFrame:
    """Stored catalogue search requests: request_id, query, field."""
    return read_parquet(spark, path, spec.SEARCH_REQUEST_SCHEMA)


def read_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """A stored table with its rows' places in the files as load sequence.

    Published facts carry no row_seq, but are written in load order: by number of the part
    file, then by row.  An existing row_seq is kept.  Facts in one folder per year have lost the order
    of rows of different years, so they are refused.
    """
    facts = spark.read.parquet(path)
    if spec.ORDER_COL in facts.columns:
        return facts
    if glob_paths(spark, f"{path.rstrip('/')}/year=*"):
        raise ValueError(f"{path} is partitioned by year and keeps no load order; use the observations or a merged version")
    part = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).try_cast("bigint")
    place = F.coalesce(part, F.lit(0)) * (1 << 40) + F.col("_metadata.row_index")
    return facts.select("*", place.alias(spec.ORDER_COL))


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving a path, and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at the path (one metadata call, no listing)."""
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob, sorted by name (the matches only, not their contents)."""
    fs, jpath = _filesystem(spark, pattern)
    statuses = fs.globStatus(jpath)
    return sorted(str(st.getPath().toString()) for st in statuses) if statuses else []


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create an empty file, in one step that readers see whole or not at all."""
    fs, jpath = _filesystem(spark, path)
    fs.create(jpath).close()


def is_file(spark: SparkSession, path: str) -> bool:
    """True when the path names a single file rather than a folder."""
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def scan_full_or_sample(
    spark: SparkSession, full_path: str, sample_glob: str, schema=spec.PUBLISHED_SCHEMA
) -> tuple[DataFrame, str]:
    """Read the full published facts if present, else the first stored sample by name.

    `sample_glob` names the stored samples (e.g. `.../samples/sample_*.parquet`); the
    lexicographically first match wins.  Returns the table and the path it read, so a
    caller can say which one it was.  With neither present, raises FileNotFoundError.
    Only file-system metadata is consulted to choose, never the tables' contents.
    """
    if path_exists(spark, full_path):
        return read_parquet(spark, full_path, schema), full_path
    samples = glob_paths(spark, sample_glob)
    if samples:
        return read_parquet(spark, samples[0], schema), samples[0]
    raise FileNotFoundError(f"neither {full_path} nor a sample matching {sample_glob} exists")
