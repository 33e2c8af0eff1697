"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon.llm import first_fit, html, language, licenses, matrices, packing, quality, repeats, secrets, simhash, tiling
from ledger_recon.llm.tokens import tokenizer_path
from ledger_recon.session import checkpoint_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark items."""
    return tiling.leaked(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.scan(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts, whether it fails the base rules, and whether it passes all rules."""
    return quality.judged(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.packed(_table(spark, data_dir, "documents"), tokenizer_path())


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed binary token matrices."""
    return matrices.matrices(_table(spark, data_dir, "documents"), tokenizer_path())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    docs = _table(spark, data_dir, "documents")
    return licenses.notices(docs, licenses.train(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.predicted(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html.extracted(_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the words that stay."""
    cut = repeats.without_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def first_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences that need no padding."""
    pieces = first_fit.packed(_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
