"""Whole rows in load order, without moving the long texts that most of them repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.dealing import TASK_ROWS
from panelkit.sources.workspace import written

#: Columns of long texts that are the same in many rows, as a rule.
LONG_TEXTS = ("section", "indicator_name", "subsection", "object_name", "comment", "source")
#: Characters that a column's distinct texts may have together to be looked up.
LOOKED_UP = 2_000_000


def in_load_order(df: DataFrame, order_col: str = spec.ORDER_COL) -> DataFrame:
    """The rows by ascending load sequence, over tasks of about 250,000 rows.

    A column of long texts with few distinct ones moves as 64-bit hashes; each task then looks its texts up in a
    small table.  A column with many distinct texts, or with two of one hash, moves as it is.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("text")) for c in LONG_TEXTS)))
    distinct = df.select(pairs.alias("p")).select("p.*").where("text is not null").distinct()
    texts = written(distinct.withColumn("hash", F.xxhash64("text")), "texts")
    sizes = texts.groupBy("name").agg(F.sum(F.length("text")).alias("chars"), F.count("*").alias("texts"), F.countDistinct("hash").alias("hashes"))
    few = [r.name for r in sizes.collect() if r.chars <= LOOKED_UP and r.texts == r.hashes]
    rows = df.select(*(F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) if c in few else c for c in df.columns))
    rows = rows.repartitionByRange(max(1, -(-df.count() // TASK_ROWS)), order_col)
    for c in few:
        own = texts.where(F.col("name") == c).select(F.col("hash").alias(c), F.col("text").alias(f"{c}_text"))
        rows = rows.join(F.broadcast(own), c, "left").withColumn(c, F.col(f"{c}_text")).drop(f"{c}_text")
    return rows.select(*df.columns).sortWithinPartitions(order_col)
