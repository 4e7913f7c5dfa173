"""Runs of every operator and job over a folder of panel tables.

Each function takes a Spark session and a folder holding `observations.parquet`
(and, where needed, `release_update.parquet` and `search_requests.parquet`), runs
one operator or job over the whole tables with its default parameters, and returns
the result DataFrame.  Jobs that write outputs write them to a fresh folder under
the session's checkpoint directory and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit import operators as op
from panelkit.plans.analyses import analyse_published, analysis_rows, standard_analyses
from panelkit.plans.publish import publish_dataset, publish_merged_release, publish_with_quarantine, published_paths
from panelkit.plans.reference_tables import reference_rows, store_reference_tables, update_reference_tables
from panelkit.plans.search import answer_ranked_requests, answer_search_requests
from panelkit.plans.validate import validate_chosen, validate_facts, validate_sample
from panelkit.sources.inventory import dataset_inventory
from panelkit.sources.readers import (
    label,
    read_observations,
    read_search_requests,
    scan_full_or_sample,
    table_path,
)
from panelkit.sources.sinks import read_csv, write_csv, write_parquet
from panelkit.sources.workspace import new_run_dir, written
from panelkit.streaming.release_stream import (
    drain,
    read_release_stream,
    stream_label_append,
    stream_section_coverage,
    stream_status_counts,
)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, table_path(data_dir, "observations"))


def release_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, table_path(data_dir, "release_update"))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return label(observations(spark, data_dir))


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with the columns that the file has, labelled, without their load sequence.

    The quality checks read these, so that they see a missing or an extra column.
    """
    facts = spark.read.parquet(table_path(data_dir, "observations")).drop(spec.ORDER_COL)
    return label(facts) if "indicator_value" in facts.columns else facts


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.apply_release(observations(spark, data_dir), release_rows(spark, data_dir))


# Sources and sinks ----------------------------------------------------------------


def run_read_observations(spark, data_dir):
    return observations(spark, data_dir)


def run_scan_parquet(spark, data_dir):
    """The observations table with the schema stored in its Parquet footer."""
    return spark.read.parquet(table_path(data_dir, "observations"))


def run_scan_full_or_sample(spark, data_dir):
    """Full observations if present, else the first stored sample; `read_from` says which."""
    df, path = scan_full_or_sample(
        spark,
        table_path(data_dir, "observations"),
        f"{data_dir.rstrip('/')}/observations_sample_*.parquet",
        spec.RAW_SCHEMA,
    )
    kind = "full" if path == table_path(data_dir, "observations") else "sample"
    return df.withColumn("read_from", F.lit(kind))


def run_sink_parquet(spark, data_dir, codec="zstd", level=3):
    path = write_parquet(labelled(spark, data_dir), new_run_dir(spark, "sink_parquet") + "/facts.parquet", codec, level)
    return spark.read.schema(spec.LABELLED_SCHEMA).parquet(path)


def run_sink_csv(spark, data_dir):
    path = write_csv(labelled(spark, data_dir), new_run_dir(spark, "sink_csv") + "/facts.csv")
    return read_csv(spark, path, spec.LABELLED_SCHEMA)


def run_sink_csv_gzip(spark, data_dir):
    path = write_csv(labelled(spark, data_dir), new_run_dir(spark, "sink_csv_gzip") + "/facts.csv.gz", gzip=True)
    return read_csv(spark, path, spec.LABELLED_SCHEMA)


def run_publish_dataset(spark, data_dir):
    return publish_dataset(spark, table_path(data_dir, "observations"), new_run_dir(spark, "publish"))


def run_dataset_inventory(spark, data_dir):
    out = new_run_dir(spark, "inventory")
    publish_dataset(spark, table_path(data_dir, "observations"), out, csv_gzip=False)
    paths = published_paths(out)
    names = {
        "Full dataset": paths["facts"],
        "Catalogue": paths["catalogue"],
        "Objects": paths["objects"],
        "Sections": paths["sections"],
        "Sample": paths["sample"],
    }
    return dataset_inventory(spark, names)


# Row operators ----------------------------------------------------------------------


def run_label_value_status(spark, data_dir):
    return op.label_value_status(observations(spark, data_dir))


def run_valid_rows(spark, data_dir):
    return op.valid_rows(labelled(spark, data_dir))


def run_preview_truncate(spark, data_dir):
    return op.preview_truncate(labelled(spark, data_dir))


def run_known_units(spark, data_dir):
    return op.known_units(observations(spark, data_dir))


# Reference tables -----------------------------------------------------------------


def run_primary_unit(spark, data_dir):
    return op.primary_unit(observations(spark, data_dir))


def run_attach_primary_unit(spark, data_dir):
    return op.attach_primary_unit(labelled(spark, data_dir))


def run_first_row_per_key(spark, data_dir):
    return op.first_row_per_key(labelled(spark, data_dir), ["indicator_code"])


def run_indicator_catalogue(spark, data_dir):
    return op.indicator_catalogue(labelled(spark, data_dir))


def run_territory_reference(spark, data_dir):
    return op.territory_reference(observations(spark, data_dir))


def run_section_coverage(spark, data_dir):
    return op.section_coverage(labelled(spark, data_dir))


def run_section_summary(spark, data_dir):
    return op.section_summary(labelled(spark, data_dir))


def run_territories_by_level(spark, data_dir):
    return op.territories_by_level(op.territory_reference(observations(spark, data_dir)))


def run_catalogue_cardinality(spark, data_dir):
    return op.catalogue_cardinality(op.indicator_catalogue(observations(spark, data_dir)))


# Profiles ---------------------------------------------------------------------------


def run_status_distribution(spark, data_dir):
    return op.status_distribution(labelled(spark, data_dir))


def run_dataset_profile(spark, data_dir):
    return op.dataset_profile(labelled(spark, data_dir))


def run_approx_dataset_profile(spark, data_dir):
    return op.approx_dataset_profile(labelled(spark, data_dir))


def run_profile_metrics(spark, data_dir):
    return op.profile_metrics(op.dataset_profile(labelled(spark, data_dir)))


def run_dataset_overview(spark, data_dir):
    return op.dataset_overview(labelled(spark, data_dir))


def run_valid_rows_by_section(spark, data_dir):
    return op.valid_rows_by_section(labelled(spark, data_dir))


def run_null_counts_by_column(spark, data_dir):
    return op.null_counts_by_column(op.published_columns(labelled(spark, data_dir)))


def run_source_edition_profile(spark, data_dir):
    return op.source_edition_profile(labelled(spark, data_dir))


def run_status_by_section_year(spark, data_dir):
    return op.section_year_status(labelled(spark, data_dir))


def run_indicator_coverage(spark, data_dir):
    return op.indicator_coverage(labelled(spark, data_dir))


def run_territory_coverage(spark, data_dir):
    return op.territory_coverage(labelled(spark, data_dir))


def run_series_year_gaps(spark, data_dir):
    return op.series_year_gaps(labelled(spark, data_dir))


def run_approx_value_quantiles(spark, data_dir):
    return op.approx_value_quantiles(labelled(spark, data_dir))


def run_approx_distinct_series(spark, data_dir):
    return op.approx_distinct_series(observations(spark, data_dir))


# Quality --------------------------------------------------------------------------


def _report(spark, data_dir):
    return op.quality_report(stored_facts(spark, data_dir))


def _check(name):
    def run(spark, data_dir):
        return op.single_check(stored_facts(spark, data_dir), name)

    run.__name__ = f"run_{name}"
    run.__doc__ = f"The {name.removeprefix('check_').replace('_', ' ')} check over the published facts."
    return run


run_check_schema = _check("check_schema")
run_check_row_count = _check("check_row_count")
run_check_value_status = _check("check_value_status")
run_check_year_range = _check("check_year_range")
run_check_sentinel_leakage = _check("check_sentinel_leakage")
run_check_duplicate_key = _check("check_duplicate_key")
run_check_nulls = _check("check_nulls")


def run_quality_report(spark, data_dir):
    return _report(spark, data_dir)


def run_quality_gate(spark, data_dir):
    return op.quality_gate(_report(spark, data_dir))


def run_validate_dataset(spark, data_dir):
    return validate_facts(stored_facts(spark, data_dir), new_run_dir(spark, "validate"))


def run_validate_sample(spark, data_dir):
    return validate_sample(labelled(spark, data_dir), new_run_dir(spark, "validate_sample"))


def run_validate_release(spark, data_dir):
    facts = written(op.published_columns(merged(spark, data_dir)), "merged")
    return validate_facts(facts, new_run_dir(spark, "validate_release"))


# Exploration ------------------------------------------------------------------------


def run_indicator_slice(spark, data_dir):
    return op.indicator_slice(labelled(spark, data_dir))


def run_latest_year_rows(spark, data_dir):
    return op.latest_year_rows(op.indicator_slice(labelled(spark, data_dir)))


def run_top_latest_first_row(spark, data_dir):
    return op.top_latest_first_row(op.indicator_slice(labelled(spark, data_dir), spec.PRODUCT_PATTERNS))


def run_top_latest_max_row(spark, data_dir):
    return op.top_latest_max_row(op.indicator_slice(labelled(spark, data_dir), spec.POPULATION_PATTERNS))


def run_top_latest_rows(spark, data_dir):
    return op.top_latest_rows(op.indicator_slice(labelled(spark, data_dir), spec.PRODUCT_PATTERNS))


def run_top_rows_all_years(spark, data_dir):
    return op.top_rows_all_years(op.indicator_slice(labelled(spark, data_dir), spec.PRODUCT_PATTERNS))


def run_series_listing(spark, data_dir):
    wage = op.indicator_slice(labelled(spark, data_dir), spec.WAGE_PATTERNS, spec.LEVEL_DISTRICT)
    return op.series_listing(wage)


def run_mean_pivot_by_year(spark, data_dir):
    wage = op.indicator_slice(labelled(spark, data_dir), spec.WAGE_PATTERNS, spec.LEVEL_DISTRICT)
    return op.mean_pivot_by_year(wage, 2015)


def run_district_year_means(spark, data_dir):
    return op.district_year_means(labelled(spark, data_dir))


def run_top_latest_every_indicator(spark, data_dir):
    return op.top_latest_every_indicator(labelled(spark, data_dir))


def run_latest_year_by_indicator(spark, data_dir):
    return op.latest_year_by_indicator(labelled(spark, data_dir))


def run_search_catalogue(spark, data_dir):
    return op.search_catalogue(op.indicator_catalogue(observations(spark, data_dir)))


def run_search_catalogue_batch(spark, data_dir):
    """Answer every stored request; rejected ones are written with their reason beside the answers."""
    requests = read_search_requests(spark, table_path(data_dir, "search_requests"))
    catalogue = op.indicator_catalogue(observations(spark, data_dir))
    return answer_search_requests(catalogue, requests, new_run_dir(spark, "search_requests"))


def run_standard_analyses(spark, data_dir):
    return analysis_rows(standard_analyses(labelled(spark, data_dir)))


# Sampling ---------------------------------------------------------------------------


def run_stratum_quotas(spark, data_dir):
    return op.stratum_quotas(labelled(spark, data_dir))


def run_stratified_sample(spark, data_dir):
    return op.stratified_sample(labelled(spark, data_dir))


# Conflicts --------------------------------------------------------------------------


def run_duplicate_key_groups(spark, data_dir):
    return op.duplicate_key_groups(labelled(spark, data_dir))


def run_territory_code_conflicts(spark, data_dir):
    return op.territory_code_conflicts(observations(spark, data_dir))


def run_territory_name_conflicts(spark, data_dir):
    return op.territory_name_conflicts(observations(spark, data_dir))


def run_indicator_name_conflicts(spark, data_dir):
    return op.indicator_name_conflicts(observations(spark, data_dir))


def run_unit_conflicts(spark, data_dir):
    return op.unit_conflicts(observations(spark, data_dir))


def run_published_analyses(spark, data_dir):
    """Publish the observations and analyse the stored facts, which carry no load sequence."""
    out = new_run_dir(spark, "published_analyses")
    publish_dataset(spark, table_path(data_dir, "observations"), out, csv_gzip=False)
    return analysis_rows(analyse_published(spark, out))


def run_validate_chosen_input(spark, data_dir):
    """Validate a release at a path of its own, the published sample and the published facts."""
    out = new_run_dir(spark, "validate_chosen")
    publish_dataset(spark, table_path(data_dir, "observations"), out, csv_gzip=False)
    release = write_parquet(op.published_columns(label(release_rows(spark, data_dir))), f"{out}/release.parquet")
    cases = {"explicit": (release, True), "sample": (None, True), "full": (None, False)}
    verdicts = [
        validate_chosen(spark, out, f"{out}/reports/{name}", path, sample).select(F.lit(name).alias("choice"), "*")
        for name, (path, sample) in cases.items()
    ]
    return verdicts[0].union(verdicts[1]).union(verdicts[2])


def run_spelling_variants(spark, data_dir):
    return op.spelling_variants(observations(spark, data_dir))


# Comparison and the panel over time ---------------------------------------------------


def run_indicator_correlations(spark, data_dir):
    return op.indicator_correlations(labelled(spark, data_dir))


def run_region_similarity(spark, data_dir):
    return op.region_similarity(labelled(spark, data_dir))


def run_region_typology(spark, data_dir):
    return op.region_typology(labelled(spark, data_dir))


def run_series_forecasts(spark, data_dir):
    return op.series_forecasts(labelled(spark, data_dir))


def run_district_region_consistency(spark, data_dir):
    return op.district_region_consistency(labelled(spark, data_dir), spark.read.parquet(table_path(data_dir, "territory_districts")))


def run_balanced_panel(spark, data_dir):
    return op.balanced_panel(labelled(spark, data_dir))


def run_comparable_panel(spark, data_dir):
    return op.comparable_panel(labelled(spark, data_dir), spark.read.parquet(table_path(data_dir, "territory_districts")))


def run_implausible_values(spark, data_dir):
    return op.implausible_values(labelled(spark, data_dir))


def run_spliced_series(spark, data_dir):
    return op.spliced_series(labelled(spark, data_dir))


def run_identifying_columns(spark, data_dir):
    return op.identifying_columns(observations(spark, data_dir))


def run_ranked_catalogue_search(spark, data_dir):
    """Ranked answers to every stored request; rejected ones are written with their reason beside them."""
    requests = read_search_requests(spark, table_path(data_dir, "search_requests"))
    return answer_ranked_requests(op.indicator_catalogue(observations(spark, data_dir)), requests, new_run_dir(spark, "ranked_search"))


def run_update_reference_tables(spark, data_dir):
    """Store the summaries of all editions, then bring them and the tables up to date with the release."""
    out = new_run_dir(spark, "reference_tables")
    store_reference_tables(labelled(spark, data_dir), out)
    return reference_rows(update_reference_tables(observations(spark, data_dir), release_rows(spark, data_dir), out))


def run_values_as_of_edition(spark, data_dir):
    return op.values_as_of_edition(labelled(spark, data_dir))


# Releases ---------------------------------------------------------------------------


def run_release_with_quarantine(spark, data_dir):
    """Merge the release, publish its complete rows and return the incomplete ones."""
    aside, _ = publish_with_quarantine(merged(spark, data_dir), new_run_dir(spark, "quarantine"), csv_gzip=False)
    return aside.select("row_seq", "source", "null_columns")


def run_apply_release(spark, data_dir):
    """Merge the release, write the merged facts and rebuild the reference tables;
    return the merged facts as read back."""
    facts = publish_merged_release(merged(spark, data_dir), new_run_dir(spark, "apply_release"))
    return spark.read.schema(spec.LABELLED_SCHEMA).parquet(facts)


def run_release_comparison(spark, data_dir):
    return op.release_comparison(labelled(spark, data_dir), merged(spark, data_dir))


def run_release_quality_diff(spark, data_dir):
    return op.release_quality_diff(stored_facts(spark, data_dir), written(op.published_columns(merged(spark, data_dir)), "merged"))


def run_release_diff(spark, data_dir):
    return op.release_diff(observations(spark, data_dir), release_rows(spark, data_dir))


def run_release_catalogue_diff(spark, data_dir):
    return op.release_catalogue_diff(observations(spark, data_dir), release_rows(spark, data_dir))


def run_edition_value_disagreements(spark, data_dir):
    return op.edition_value_disagreements(labelled(spark, data_dir))


def run_series_year_changes(spark, data_dir):
    return op.series_year_changes(labelled(spark, data_dir))


def run_region_rank_history(spark, data_dir):
    return op.region_rank_history(labelled(spark, data_dir))


def run_latest_edition_values(spark, data_dir):
    return op.latest_edition_values(labelled(spark, data_dir))


# Streaming --------------------------------------------------------------------------


def _stream_run(spark, data_dir, name, start):
    out = new_run_dir(spark, name)
    rows = read_release_stream(spark, table_path(data_dir, "release_update"))
    drain(start(rows, out + "/table", out + "/checkpoint"))
    return out + "/table"


def run_stream_label_append(spark, data_dir):
    path = _stream_run(spark, data_dir, "stream_label_append", stream_label_append)
    return spark.read.schema(spec.LABELLED_SCHEMA).parquet(path)


def run_stream_status_counts(spark, data_dir):
    return spark.read.parquet(_stream_run(spark, data_dir, "stream_status_counts", stream_status_counts))


def run_stream_section_coverage(spark, data_dir):
    return spark.read.parquet(_stream_run(spark, data_dir, "stream_section_coverage", stream_section_coverage))
