"""The corpus jobs over the tables of a folder, each a function of a session and that folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import (bpe, decontaminate, factorization, infilling, inner_product_search, license_scan, perplexity,
                         secret_scan, set_join, style_tree, suffix_tree, url_templates, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers and names."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose three-word shingle sets are at least 85 % similar."""
    return set_join.near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return bpe.encode_documents(_table(spark, data_dir, "documents"), with_ids=False)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by base pattern, a digest of the base spans, and all spans."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
                        secret_scan.span_text().alias("spans"),
                        F.coalesce(F.size(F.filter("secrets", lambda s: s["owners"] > secret_scan.MAX_OWNERS)),
                                   F.lit(0)).alias("n_shared"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface counts and the quality verdict of every document."""
    return perplexity.quality_verdicts(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "log_perplexity")


def _held_out(parts: int, rest: int):
    """Whether the checksum of a document's id, as text, has the given remainder."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == rest


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learnt from six sevenths of them."""
    return suffix_tree.score_documents(_table(spark, data_dir, "documents"), _held_out(7, 2))


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learnt quality of every document; a fifth of the labels is held out."""
    return factorization.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), _held_out(5, 0))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, by rule or by its path template."""
    return url_templates.judge_urls(_table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents")).drop("spans")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return style_tree.extract_text(_table(spark, data_dir, "pages"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth embedding."""
    return inner_product_search.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the 16 directions of largest variance, each scaled to variance 1."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    examples = infilling.fill_in_middle(_table(spark, data_dir, "documents")).withColumn(
        "output_sha256", F.sha2("output", 256))
    return infilling.restore_texts(examples).withColumn("restored_sha256", F.sha2("restored", 256)).drop("restored")
