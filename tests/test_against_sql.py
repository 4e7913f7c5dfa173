"""Every query with a SQL statement of its result, checked against DuckDB."""

import os

import pytest

from panelkit.operators import comparison, conflicts, dimensions, explore, panel, profile, quality, release, rows, sampling
from panelkit.plans import runs
from panelkit.sources import readers
from tests.compare import assert_same
from tests.conftest import data_root

CASES = {
    "scan_parquet": (runs.run_scan_parquet, readers.OBSERVATIONS_SQL),
    "read_observations": (runs.run_read_observations, readers.OBSERVATIONS_SQL),
    "label_value_status": (runs.run_label_value_status, rows.LABEL_VALUE_STATUS_SQL),
    "valid_rows": (runs.run_valid_rows, rows.VALID_ROWS_SQL),
    "preview_truncate": (runs.run_preview_truncate, rows.PREVIEW_TRUNCATE_SQL),
    "known_units": (runs.run_known_units, rows.KNOWN_UNITS_SQL),
    "primary_unit": (runs.run_primary_unit, dimensions.PRIMARY_UNIT_SQL),
    "attach_primary_unit": (runs.run_attach_primary_unit, dimensions.ATTACH_PRIMARY_UNIT_SQL),
    "first_row_per_key": (runs.run_first_row_per_key, dimensions.FIRST_ROW_PER_CODE_SQL),
    "indicator_catalogue": (runs.run_indicator_catalogue, dimensions.INDICATOR_CATALOGUE_SQL),
    "territory_reference": (runs.run_territory_reference, dimensions.TERRITORY_REFERENCE_SQL),
    "section_coverage": (runs.run_section_coverage, dimensions.SECTION_COVERAGE_SQL),
    "section_summary": (runs.run_section_summary, dimensions.SECTION_SUMMARY_SQL),
    "territories_by_level": (runs.run_territories_by_level, dimensions.TERRITORIES_BY_LEVEL_SQL),
    "catalogue_cardinality": (runs.run_catalogue_cardinality, dimensions.CATALOGUE_CARDINALITY_SQL),
    "valid_rows_by_section": (runs.run_valid_rows_by_section, dimensions.VALID_ROWS_BY_SECTION_SQL),
    "status_by_section_year": (runs.run_status_by_section_year, dimensions.STATUS_BY_SECTION_YEAR_SQL),
    "dataset_profile": (runs.run_dataset_profile, profile.DATASET_PROFILE_SQL),
    "dataset_overview": (runs.run_dataset_overview, profile.DATASET_OVERVIEW_SQL),
    "status_distribution": (runs.run_status_distribution, profile.STATUS_DISTRIBUTION_SQL),
    "null_counts_by_column": (runs.run_null_counts_by_column, profile.NULL_COUNTS_BY_COLUMN_SQL),
    "source_edition_profile": (runs.run_source_edition_profile, profile.SOURCE_EDITION_PROFILE_SQL),
    "indicator_coverage": (runs.run_indicator_coverage, profile.INDICATOR_COVERAGE_SQL),
    "territory_coverage": (runs.run_territory_coverage, profile.TERRITORY_COVERAGE_SQL),
    "series_year_gaps": (runs.run_series_year_gaps, profile.SERIES_YEAR_GAPS_SQL),
    "indicator_slice": (runs.run_indicator_slice, explore.INDICATOR_SLICE_SQL),
    "latest_year_rows": (runs.run_latest_year_rows, explore.LATEST_YEAR_ROWS_SQL),
    "top_latest_first_row": (runs.run_top_latest_first_row, explore.TOP_LATEST_FIRST_ROW_SQL),
    "top_latest_max_row": (runs.run_top_latest_max_row, explore.TOP_LATEST_MAX_ROW_SQL),
    "top_latest_rows": (runs.run_top_latest_rows, explore.TOP_LATEST_ROWS_SQL),
    "top_rows_all_years": (runs.run_top_rows_all_years, explore.TOP_ROWS_ALL_YEARS_SQL),
    "series_listing": (runs.run_series_listing, explore.SERIES_LISTING_SQL),
    "district_year_means": (runs.run_district_year_means, explore.DISTRICT_YEAR_MEANS_SQL),
    "top_latest_every_indicator": (runs.run_top_latest_every_indicator, explore.TOP_LATEST_EVERY_INDICATOR_SQL),
    "latest_year_by_indicator": (runs.run_latest_year_by_indicator, explore.LATEST_YEAR_BY_INDICATOR_SQL),
    "stratum_quotas": (runs.run_stratum_quotas, sampling.STRATUM_QUOTAS_SQL),
    "duplicate_key_groups": (runs.run_duplicate_key_groups, conflicts.DUPLICATE_KEY_GROUPS_SQL),
    "territory_code_conflicts": (runs.run_territory_code_conflicts, conflicts.TERRITORY_CODE_CONFLICTS_SQL),
    "territory_name_conflicts": (runs.run_territory_name_conflicts, conflicts.TERRITORY_NAME_CONFLICTS_SQL),
    "indicator_name_conflicts": (runs.run_indicator_name_conflicts, conflicts.INDICATOR_NAME_CONFLICTS_SQL),
    "unit_conflicts": (runs.run_unit_conflicts, conflicts.UNIT_CONFLICTS_SQL),
    "spelling_variants": (runs.run_spelling_variants, conflicts.SPELLING_VARIANTS_SQL),
    "indicator_correlations": (runs.run_indicator_correlations, comparison.INDICATOR_CORRELATIONS_SQL),
    "region_similarity": (runs.run_region_similarity, comparison.REGION_SIMILARITY_SQL),
    "district_region_consistency": (runs.run_district_region_consistency, comparison.DISTRICT_REGION_CONSISTENCY_SQL),
    "balanced_panel": (runs.run_balanced_panel, panel.BALANCED_PANEL_SQL),
    "values_as_of_edition": (runs.run_values_as_of_edition, panel.VALUES_AS_OF_EDITION_SQL),
    "comparable_panel": (runs.run_comparable_panel, panel.COMPARABLE_PANEL_SQL),
    "implausible_values": (runs.run_implausible_values, panel.IMPLAUSIBLE_VALUES_SQL),
    "apply_release": (runs.merged, release.APPLY_RELEASE_SQL),
    "release_diff": (runs.run_release_diff, release.RELEASE_DIFF_SQL),
    "latest_edition_values": (runs.run_latest_edition_values, release.LATEST_EDITION_VALUES_SQL),
    "edition_value_disagreements": (runs.run_edition_value_disagreements, release.EDITION_VALUE_DISAGREEMENTS_SQL),
    "series_year_changes": (runs.run_series_year_changes, release.SERIES_YEAR_CHANGES_SQL),
    "region_rank_history": (runs.run_region_rank_history, release.REGION_RANK_HISTORY_SQL),
    "release_comparison": (runs.run_release_comparison, release.RELEASE_COMPARISON_SQL),
    "release_catalogue_diff": (runs.run_release_catalogue_diff, release.RELEASE_CATALOGUE_DIFF_SQL),
    "validate_release": (runs.run_validate_release, release.VALIDATE_RELEASE_SQL),
    "quality_gate": (runs.run_quality_gate, quality.QUALITY_GATE_SQL),
    "validate_dataset": (runs.run_validate_dataset, quality.QUALITY_GATE_SQL),
    "search_catalogue": (runs.run_search_catalogue, explore.SEARCH_CATALOGUE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    assert_same(fn(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mean_pivot_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    df = runs.run_mean_pivot_by_year(spark, data_dir)
    assert_same(df, data_dir, explore.MEAN_PIVOT_BY_YEAR_SQL, columns=df.columns)
