"""The operators with production parameters, each over its whole table.

Every function takes a session and a folder of Parquet tables and returns the full
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import byte_bpe, license_scan, ngram_join, packing, phrase_mining, pivot_index, quality, quality_rules, secret_scan, toxicity
from panelkit.llm.tables import fold, read_table


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE of every document and back: number of tokens, digests of ids and of decoded bytes."""
    ids = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode("text").alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document: one row per document and notice, with its coverage and place."""
    found = read_table(spark, data_dir, "documents").select("doc_id", F.explode(license_scan.license_notices("text")).alias("notice"))
    return found.select("doc_id", "notice.*")


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels outside the held-out fold."""
    return read_table(spark, data_dir, "labels").where(fold() != 0)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, _training_labels(spark, data_dir))
    scored = docs.select("doc_id", (fold() == 0).alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _training_labels(spark, data_dir))
    scored = docs.select("doc_id", (fold() == 0).alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.75 or more of their five-word shingles."""
    return ngram_join.ngram_join(read_table(spark, data_dir, "documents"))


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all tokenized documents in sequences of 4096 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of the same label linked by a cosine of 0.98 or more."""
    return pivot_index.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all findings with their places."""
    text = F.coalesce("text", F.lit(""))
    found = read_table(spark, data_dir, "documents").select(
        "doc_id", secret_scan.base_secrets(text).alias("base"), secret_scan.random_strings(text).alias("random")
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, secret_scan.KINDS), F.sha2(secret_scan.describe("base"), 256).alias("base_sha256"),
        secret_scan.describe(secret_scan.find_secrets("base", "random")).alias("spans"),
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether enough good text is left without the lines that its source repeats."""
    return quality_rules.quality_rules(read_table(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return phrase_mining.mine_phrases(read_table(spark, data_dir, "documents"))
