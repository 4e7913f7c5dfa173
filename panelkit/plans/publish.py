"""Publishing job: a raw observations release becomes the published data set.

Outputs, under one folder:

* `facts.parquet` — labelled facts (fourteen raw columns plus value_status), zstd by default;
* `facts.csv.gz` — the same as gzip CSV, unless switched off;
* `catalogue`, `objects`, `sections` — the reference tables, as `.parquet` and `.csv`;
* `sample.parquet`, `sample.csv` — the stratified sample;
* `preview.csv` — the sample with its heavy text columns cut.

Every output is written in parallel and replaces an earlier one whole, so a rerun
after a stop yields the same data set.  Merged releases are published as versions, each in a
folder of its own that counts once it is complete; the newest publication of either kind is current.  The catalogue and the sample are derived
from the labelled input, because the facts are published without their load order
and both depend on it; territories and sections are derived from the written facts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.dimensions import indicator_catalogue, section_coverage, territory_reference
from panelkit.operators.ordering import in_load_order
from panelkit.operators.release import apply_release
from panelkit.operators.rows import preview_truncate, published_columns
from panelkit.operators.sampling import stratified_sample
from panelkit.sources.inventory import dataset_inventory
from panelkit.plans.validate import validate_facts
from panelkit.sources.readers import glob_paths, mark_complete, path_exists, read_in_file_order, read_labelled, read_observations
from panelkit.sources.sinks import write_csv, write_parquet
from panelkit.sources.workspace import written

#: Empty files that mark a version as complete, and a publication into the folder itself.
COMPLETE, IN_PLACE = "_COMPLETE", "_IN_PLACE"
PUBLISHED = {
    "facts": "facts.parquet",
    "catalogue": "catalogue.parquet",
    "objects": "objects.parquet",
    "sections": "sections.parquet",
    "sample": "sample.parquet",
}


def published_paths(out_dir: str) -> dict[str, str]:
    """Paths of the published Parquet datasets under an output folder."""
    base = out_dir.rstrip("/")
    return {name: f"{base}/{file}" for name, file in PUBLISHED.items()}


def publish_labelled(
    labelled: DataFrame,
    out_dir: str,
    sample_n: int = spec.SAMPLE_SIZE,
    seed: int = spec.SAMPLE_SEED,
    codec: str = "zstd",
    level: int | None = 3,
    csv_gzip: bool = True,
    partition_by_year: bool = False,
) -> dict[str, str]:
    """Write every output of the data set from labelled facts (with row_seq).

    With `partition_by_year` the facts are written in one folder per year, so
    readers filtering on year skip whole folders (the year column then comes last
    when the facts are read back).
    """
    spark = labelled.sparkSession
    base = out_dir.rstrip("/")
    paths = published_paths(base)
    # The facts are written in load order, which their files keep without row_seq.  The
    # CSV copy reads the written Parquet instead of decoding the raw input again.
    write_parquet(
        published_columns(in_load_order(labelled)),
        paths["facts"],
        codec,
        level,
        partition_by=["year"] if partition_by_year else None,
    )
    if csv_gzip:
        write_csv(spark.read.parquet(paths["facts"]), f"{base}/facts.csv.gz", gzip=True)

    # Objects and sections need no load order, so they read the written facts (split
    # into many files); the catalogue's first-seen rule needs row_seq from the input.
    written_facts = spark.read.parquet(paths["facts"])
    tables = {
        "catalogue": indicator_catalogue(labelled).orderBy(F.col("indicator_code").asc_nulls_last()),
        "objects": territory_reference(written_facts).orderBy(
            F.col("object_level").asc_nulls_last(), F.col("object_name").asc_nulls_last()
        ),
        "sections": section_coverage(written_facts).orderBy(F.col("row_count").desc(), F.col("section").asc()),
    }
    for name, table in tables.items():
        write_parquet(table, paths[name], codec, level)
        # The CSV copy reads the small written table rather than the facts again.
        write_csv(spark.read.parquet(paths[name]), f"{base}/{name}.csv")

    sample = published_columns(stratified_sample(labelled, sample_n, seed))
    write_parquet(sample, paths["sample"], codec, level)
    # The sample is read back once written, so the CSV copies match it exactly.
    written = spark.read.parquet(paths["sample"])
    write_csv(written, f"{base}/sample.csv")
    write_csv(preview_truncate(written), f"{base}/preview.csv")
    return paths


def publish_dataset(
    spark: SparkSession,
    observations_path: str,
    out_dir: str,
    sample_n: int = spec.SAMPLE_SIZE,
    seed: int = spec.SAMPLE_SEED,
    codec: str = "zstd",
    level: int | None = 3,
    csv_gzip: bool = True,
    partition_by_year: bool = False,
) -> DataFrame:
    """Publish a raw observations release and list what was written.

    Reads the raw table with its declared schema, labels it, writes every output,
    and returns one row per published dataset as read back: dataset, rows, columns.
    """
    labelled = read_labelled(spark, observations_path)
    paths = publish_labelled(labelled, out_dir, sample_n, seed, codec, level, csv_gzip, partition_by_year)
    mark_complete(spark, f"{new_version(out_dir)}/{IN_PLACE}")
    return dataset_inventory(spark, paths).select("dataset", "rows", "columns")


def new_version(out_dir: str) -> str:
    """A folder for one publication; their names ascend with time."""
    return f"{out_dir.rstrip('/')}/versions/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_merged_release(merged: DataFrame, out_dir: str, codec: str = "zstd", level: int | None = 3, csv_gzip: bool = True) -> str:
    """Publish merged facts (from `apply_release`) as a new version of the data set.

    The version holds everything `publish_labelled` writes, and `working.parquet`, the
    facts with their load sequence for the next merge.  It gets a new folder, so the merge may
    read the current version; `current_version` names the new one only when all of
    it is written, and after a stop still the old one.  Returns the path of the working copy.
    """
    folder = new_version(out_dir)
    working = write_parquet(merged, f"{folder}/working.parquet", codec, level)
    publish_labelled(merged.sparkSession.read.schema(merged.schema).parquet(working), folder, codec=codec, level=level, csv_gzip=csv_gzip)
    mark_complete(merged.sparkSession, f"{folder}/{COMPLETE}")
    return working


def current_version(spark: SparkSession, out_dir: str) -> str:
    """Folder of the newest publication: a complete version, or `out_dir` itself."""
    marks = glob_paths(spark, f"{out_dir.rstrip('/')}/versions/*/_*")
    newest = [m for m in marks if m.endswith((f"/{COMPLETE}", f"/{IN_PLACE}"))][-1:]
    return newest[0].removesuffix(f"/{COMPLETE}") if newest and newest[0].endswith(COMPLETE) else out_dir.rstrip("/")


def mergeable_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current facts with a load sequence, ready for `apply_release`.

    A merged version has a working copy.  Facts published in place carry no sequence: they get their places
    in the files, as negative numbers, so that they stand before every row of a release and clash with none.
    """
    folder = current_version(spark, out_dir)
    if path_exists(spark, f"{folder}/working.parquet"):
        return spark.read.schema(spec.LABELLED_SCHEMA).parquet(f"{folder}/working.parquet")
    facts = read_in_file_order(spark, f"{folder}/facts.parquet")
    return facts.withColumn(spec.ORDER_COL, F.col(spec.ORDER_COL) - (1 << 62)).select(*spec.LABELLED_SCHEMA.names)


def merge_release(spark: SparkSession, release_path: str, out_dir: str, csv_gzip: bool = True) -> DataFrame:
    """Merge a release file into the current facts, publish the result as a new version and list what it holds."""
    publish_merged_release(apply_release(mergeable_facts(spark, out_dir), read_observations(spark, release_path)), out_dir, csv_gzip=csv_gzip)
    return dataset_inventory(spark, published_paths(current_version(spark, out_dir))).select("dataset", "rows", "columns")


def publish_with_quarantine(merged: DataFrame, out_dir: str, csv_gzip: bool = True) -> tuple[DataFrame, bool]:
    """Publish the complete rows of merged facts if they pass the quality gate; set incomplete rows aside.

    A row with a null in any published column goes whole to `quarantine/`, with the names of its null columns
    in `null_columns`, beside the reports of the gate.  If a check fails, the earlier version stays
    current.  Returns the quarantined rows and whether the others were published.
    """
    spark = merged.sparkSession
    merged = written(merged, "merged")
    nulls = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in spec.PUBLISHED_COLUMNS)))
    folder = new_version(out_dir).replace("/versions/", "/quarantine/")
    aside = write_parquet(merged.withColumn("null_columns", nulls).where(F.size("null_columns") > 0), f"{folder}/rows.parquet")
    complete = merged.where(F.size(nulls) == 0)
    passed = validate_facts(published_columns(complete), f"{folder}/reports").first().passed
    if passed:
        publish_merged_release(complete, out_dir, csv_gzip=csv_gzip)
    return spark.read.parquet(aside), passed
