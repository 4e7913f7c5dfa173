"""panelkit: Spark-native processing of statistical indicator panels.

An indicator panel is a long table of values by indicator, territory and year, as a
statistics office publishes it.  panelkit labels sentinel-coded missing values,
derives reference tables, draws reproducible stratified samples, checks and profiles
data quality, answers ranking, pivot and catalogue-search queries, merges newer
releases, and publishes Parquet and CSV, all as DataFrame operators and Spark jobs.
"""

__version__ = "0.1.0"
