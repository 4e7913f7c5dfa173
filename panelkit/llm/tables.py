"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.readers import table_path
from panelkit.sources.workspace import new_run_dir


#: Rows that Python workers get at once, unless the session sets another number than Spark's default: texts can be long.
BATCH_ROWS, _SETTING, _DEFAULT = 1000, "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's batches of rows for Python workers to BATCH_ROWS, so that long texts stay within their memory."""
    if spark.conf.get(_SETTING, _DEFAULT) == _DEFAULT:
        spark.conf.set(_SETTING, str(BATCH_ROWS))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, with the schema stored in it."""
    bound_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared working folder and read it back.

    This cuts the lineage: a lost executor costs its own tasks, not the whole job,
    and a table used twice is computed once.
    """
    bound_batches(df.sparkSession)
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer's vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def fold(id_col: str = "doc_id", parts: int = 5):
    """Fold of a row by the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts
