"""Command line for the panel jobs.

    python -m panelkit publish  --input observations.parquet --out published/
    python -m panelkit merge    --release release.parquet --published published/
    python -m panelkit validate --input published/facts.parquet --out reports/ [--sample] [--strict] [--ignore NAME]
    python -m panelkit examples --published published/
    python -m panelkit search   --published published/ --query "заработная плата" [--field section]
    python -m panelkit info     --published published/

Every subcommand runs Spark jobs on the session `SparkSession.builder.getOrCreate()`
returns (use spark-submit options or SPARK_* settings to point it at a cluster).
`validate` exits with 1 when the verdict is a rejection; with `--sample` it validates a
stored sample in sample mode.  Commands with `--published` use the newest publication in that folder, merged or not;
`examples --input` reads raw observations, published facts or a
sample; without row_seq, "first row" means file order.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from panelkit import spec
from panelkit import operators as op
from panelkit.plans.analyses import standard_analyses
from panelkit.plans.publish import current_version, merge_release, mergeable_facts, publish_dataset, published_paths
from panelkit.plans.validate import validate_chosen
from panelkit.sources.inventory import dataset_inventory
from panelkit.sources.readers import label, read_in_file_order, read_parquet


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="panelkit", description="Indicator panel jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    pub = sub.add_parser("publish", help="label a raw release and write the published data set")
    pub.add_argument("--input", required=True)
    pub.add_argument("--out", required=True)
    pub.add_argument("--sample-n", type=int, default=spec.SAMPLE_SIZE)
    pub.add_argument("--seed", type=int, default=spec.SAMPLE_SEED)
    pub.add_argument("--codec", default="zstd", choices=["zstd", "snappy", "lz4", "none"])
    pub.add_argument("--level", type=int, default=3)
    pub.add_argument("--no-csv-gz", action="store_true")
    pub.add_argument("--partition-by-year", action="store_true", help="one facts folder per year")

    merge = sub.add_parser("merge", help="merge a newer release into the published facts, as a new version")
    merge.add_argument("--release", required=True, help="raw release rows (Parquet)")
    merge.add_argument("--published", required=True)
    merge.add_argument("--no-csv-gz", action="store_true")

    val = sub.add_parser("validate", help="write quality reports and give a verdict")
    which = val.add_mutually_exclusive_group(required=True)
    which.add_argument("--input", help="facts or a sample (Parquet)")
    which.add_argument("--published", help="published data set: its facts, or its first sample with --sample")
    val.add_argument("--out", required=True)
    val.add_argument("--sample", action="store_true", help="the input is a sample: row count always passes")
    val.add_argument("--strict", action="store_true", help="reject on any warning not ignored")
    val.add_argument("--ignore", action="append", default=[], help="name of a warning to ignore")

    ex = sub.add_parser("examples", help="show the four stock analyses")
    source = ex.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="observations, published facts or a sample (Parquet)")
    source.add_argument("--published", help="published data set")

    se = sub.add_parser("search", help="search the indicator catalogue")
    where = se.add_mutually_exclusive_group(required=True)
    where.add_argument("--catalogue", help="indicator catalogue (Parquet)")
    where.add_argument("--published", help="published data set")
    se.add_argument("--query", required=True)
    se.add_argument("--field", default="indicator_name", choices=list(op.explore.SEARCH_FIELDS))
    se.add_argument("--literal", action="store_true", help="match the query as plain text")

    info = sub.add_parser("info", help="list the published datasets")
    info.add_argument("--published", required=True)
    return p


def _print(df) -> None:
    """Show every row of a result."""
    df.show(max(1, df.count()), truncate=False)


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"panelkit-{args.command}").getOrCreate()
    if args.command == "publish":
        publish_dataset(
            spark,
            args.input,
            args.out,
            args.sample_n,
            args.seed,
            args.codec,
            args.level,
            not args.no_csv_gz,
            args.partition_by_year,
        ).show(truncate=False)
        return 0
    if args.command == "merge":
        merge_release(spark, args.release, args.published, not args.no_csv_gz).show(truncate=False)
        return 0
    if args.command == "validate":
        published = current_version(spark, args.published or "")
        verdict = validate_chosen(spark, published, args.out, args.input, args.sample, args.strict, args.ignore)
        row = verdict.collect()[0]
        verdict.show(truncate=False)
        return 0 if row.passed else 1
    if args.command == "examples":
        facts = mergeable_facts(spark, args.published) if args.published else read_in_file_order(spark, args.input)
        facts = facts if spec.STATUS_COL in facts.columns else label(facts)
        for name, df in standard_analyses(facts).items():
            print(f"== {name}")
            _print(df)
        return 0
    if args.command == "search":
        catalogue = read_parquet(spark, args.catalogue or published_paths(current_version(spark, args.published))["catalogue"])
        _print(op.search_catalogue(catalogue, args.query, args.field, args.literal))
        return 0
    if args.command == "info":
        paths = published_paths(current_version(spark, args.published))
        names = {
            "Full dataset": paths["facts"],
            "Catalogue": paths["catalogue"],
            "Objects": paths["objects"],
            "Sections": paths["sections"],
            "Sample": paths["sample"],
        }
        dataset_inventory(spark, names).show(truncate=False)
        _print(spark.read.parquet(paths["sections"]))
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
