"""Inventory of published datasets: rows, columns and stored size, or missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources.readers import path_exists

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
        T.StructField("size_mib", T.DoubleType()),
    ]
)
_MIB = float(1 << 20)


def _present(spark: SparkSession, name: str, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    # Rows and bytes per file come from the scan's file metadata; the per-file
    # counts are summed, so no data column is read.
    per_file = df.select(
        F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")
    ).groupBy("f", "s").agg(F.count(F.lit(1)).alias("n"))
    return per_file.agg(
        F.lit(name).alias("dataset"),
        F.lit("present").alias("status"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        (F.coalesce(F.sum("s"), F.lit(0)).cast("double") / F.lit(_MIB)).alias("size_mib"),
    )


def dataset_inventory(spark: SparkSession, datasets: dict[str, str]) -> DataFrame:
    """One row per named Parquet dataset: 'present' with rows, columns and size in
    MiB, or 'missing' with nulls."""
    parts = []
    for name, path in datasets.items():
        if path_exists(spark, path):
            parts.append(_present(spark, name, path))
        else:
            parts.append(spark.createDataFrame([(name, "missing", None, None, None)], INVENTORY_SCHEMA))
    return reduce(DataFrame.unionByName, parts)
