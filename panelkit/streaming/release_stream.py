"""Structured Streaming jobs over release rows as they arrive.

Each job keeps its progress (offsets, and state for aggregations) in a checkpoint
folder, so a stop and restart resumes exactly once:

* `stream_label_append` appends labelled rows to a Parquet table through the file
  sink, whose commit log makes every batch land once;
* `stream_status_counts` and `stream_section_coverage` keep running aggregates in
  the state store and rewrite their (small) result table whole on every batch, so
  a replayed batch writes the same table again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit import spec
from panelkit.functions import count_where, is_ok, round_half_even, status_of
from panelkit.sources.readers import is_file
from panelkit.sources.sinks import write_parquet

#: Files up to this much older than the newest one are read; Spark's default drops them after a week.
KEEP_FILES = "36500d"


def read_release_stream(
    spark: SparkSession, path: str, schema=spec.RAW_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Release rows as a stream of Parquet files.

    `path` is a folder that receives files, or one Parquet file; a single file is
    streamed by watching its folder with a file-name filter.  Files count however
    old they are compared with others.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", KEEP_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_label_append(
    rows: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Label streamed rows and append them to a Parquet facts table, exactly once."""
    labelled = rows.withColumn(spec.STATUS_COL, status_of("indicator_value"))
    writer = (
        labelled.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", table_path)
    )
    return _start(writer, available_now, processing_time)


def _overwrite_each_batch(table_path: str, finish=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish is not None else batch
        write_parquet(out, table_path)

    return write


def stream_status_counts(
    rows: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running rows per (source, value_status), both non-null, kept as a table."""
    counts = (
        rows.withColumn(spec.STATUS_COL, status_of("indicator_value"))
        .where(F.col("source").isNotNull() & F.col(spec.STATUS_COL).isNotNull())
        .groupBy("source", spec.STATUS_COL)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_overwrite_each_batch(table_path))
    )
    return _start(writer, available_now, processing_time)


def _coverage_from_partials(partials: DataFrame) -> DataFrame:
    """Section coverage from per-(section, code) running aggregates."""
    return partials.groupBy("section").agg(
        F.sum(F.when(F.col("indicator_code").isNotNull(), F.col("rows"))).alias("row_count"),
        F.count("indicator_code").alias("indicator_count"),
        F.min("year_min").alias("year_min"),
        F.max("year_max").alias("year_max"),
        round_half_even(F.sum("rows_ok") / F.sum("rows"), 4).alias("pct_ok"),
    ).select(
        "section",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.col("indicator_count").cast("long").alias("indicator_count"),
        "year_min",
        "year_max",
        "pct_ok",
    )


def stream_section_coverage(
    rows: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Section coverage maintained over streamed rows.

    The state holds one running aggregate per (section, indicator code), which also
    gives each section's distinct codes; every batch rolls the state up to sections
    and rewrites the coverage table.
    """
    partials = (
        rows.withColumn(spec.STATUS_COL, status_of("indicator_value"))
        .where(F.col("section").isNotNull())
        .groupBy("section", "indicator_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_where(is_ok()).alias("rows_ok"),
            F.min("year").alias("year_min"),
            F.max("year").alias("year_max"),
        )
    )
    writer = (
        partials.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_overwrite_each_batch(table_path, _coverage_from_partials))
    )
    return _start(writer, available_now, processing_time)


def drain(query: StreamingQuery, timeout_sec: float | None = None) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    if timeout_sec is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_sec)
    if query.exception() is not None:
        raise query.exception()


# DuckDB statements of the drained results, used by the tests as independent oracles.
_RELEASE_LABELLED = """
WITH labelled AS (
  SELECT *,
         CASE WHEN indicator_value = -99999999 THEN 'no_data'
              WHEN indicator_value = -77777777 THEN 'hidden'
              WHEN indicator_value IS NOT NULL THEN 'ok' END AS value_status
  FROM release_update
)
"""
STREAM_LABEL_APPEND_SQL = _RELEASE_LABELLED + "SELECT * FROM labelled"
STREAM_STATUS_COUNTS_SQL = _RELEASE_LABELLED + """
SELECT source, value_status, count(*) AS rows FROM labelled
WHERE source IS NOT NULL AND value_status IS NOT NULL GROUP BY source, value_status"""
STREAM_SECTION_COVERAGE_SQL = _RELEASE_LABELLED + """
SELECT section,
       count(indicator_code) AS row_count,
       count(DISTINCT indicator_code) AS indicator_count,
       min(year) AS year_min, max(year) AS year_max,
       round_even(count(*) FILTER (WHERE value_status = 'ok')::DOUBLE / count(*) * 10000, 0) / 10000 AS pct_ok
FROM labelled WHERE section IS NOT NULL GROUP BY section"""
