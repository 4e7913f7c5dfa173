"""DataFrame -> DataFrame operators over indicator-panel facts.

Every operator is a plain function of DataFrames, usable with `DataFrame.transform`,
built from Spark's own expressions, but for a few comparisons that run as Arrow functions.
"""

from panelkit.operators.approximate import approx_distinct_series, approx_value_quantiles
from panelkit.operators.comparison import district_region_consistency, indicator_correlations, region_similarity, region_typology
from panelkit.operators.conflicts import (
    duplicate_key_groups,
    indicator_name_conflicts,
    territory_code_conflicts,
    territory_name_conflicts,
    spelling_variants,
    unit_conflicts,
)
from panelkit.operators.dimensions import (
    attach_primary_unit,
    catalogue_cardinality,
    first_row_per_key,
    indicator_catalogue,
    primary_unit,
    section_coverage,
    section_summary,
    section_year_status,
    territories_by_level,
    territory_reference,
    valid_rows_by_section,
)
from panelkit.operators.explore import (
    district_year_means,
    indicator_slice,
    latest_year_by_indicator,
    latest_year_rows,
    mean_pivot_by_year,
    review_search_requests,
    search_catalogue,
    search_catalogue_batch,
    series_listing,
    top_latest_every_indicator,
    top_latest_first_row,
    top_latest_max_row,
    top_latest_rows,
    top_rows_all_years,
)
from panelkit.operators.keys import identifying_columns
from panelkit.operators.forecast import series_forecasts
from panelkit.operators.panel import (
    balanced_panel,
    comparable_panel,
    implausible_values,
    known_at,
    spliced_series,
    values_as_of_edition,
)
from panelkit.operators.profile import (
    approx_dataset_profile,
    dataset_overview,
    dataset_profile,
    indicator_coverage,
    null_counts_by_column,
    profile_metrics,
    series_year_gaps,
    source_edition_profile,
    status_distribution,
    territory_coverage,
)
from panelkit.operators.quality import quality_gate, quality_report, single_check
from panelkit.operators.ranked_search import ranked_catalogue_search, review_ranked_requests
from panelkit.operators.release import (
    apply_release,
    catalogue_diff,
    edition_value_disagreements,
    latest_edition_values,
    region_rank_history,
    release_catalogue_diff,
    release_comparison,
    release_diff,
    release_quality_diff,
    series_year_changes,
)
from panelkit.operators.rows import known_units, label_value_status, preview_truncate, published_columns, valid_rows
from panelkit.operators.sampling import stratified_sample, stratum_quotas

__all__ = [name for name in dir() if not name.startswith("_")]
