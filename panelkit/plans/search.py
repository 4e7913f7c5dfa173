"""Catalogue search job: answer every stored search request at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.explore import review_search_requests, search_catalogue_batch
from panelkit.operators.ranked_search import ranked_catalogue_search, review_ranked_requests
from panelkit.sources.sinks import write_parquet


def answer_search_requests(catalogue: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write the answers and the rejected requests, and return the answers read back.

    Outputs: `answers.parquet` (request_id and the matching catalogue rows) and
    `rejected.parquet` (request_id, query, field and the reason it was rejected:
    a field that is not a catalogue column, no query, or an invalid pattern).
    """
    spark = catalogue.sparkSession
    base = out_dir.rstrip("/")
    rejected = (
        review_search_requests(requests)
        .where(F.col("reason").isNotNull())
        .join(requests.select("request_id", "field"), on="request_id")
        .select("request_id", "query", "field", "reason")
    )
    write_parquet(rejected, f"{base}/rejected.parquet")
    answers = write_parquet(search_catalogue_batch(catalogue, requests), f"{base}/answers.parquet")
    return spark.read.parquet(answers)


def answer_ranked_requests(catalogue: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write the ranked answers and the rejected requests with their reasons, and return the answers read back."""
    spark, base = catalogue.sparkSession, out_dir.rstrip("/")
    rejected = review_ranked_requests(requests).where("reason is not null").select("request_id", "query", "field", "reason")
    write_parquet(rejected, f"{base}/rejected.parquet")
    return spark.read.parquet(write_parquet(ranked_catalogue_search(catalogue, requests), f"{base}/answers.parquet"))
