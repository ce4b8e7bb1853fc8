"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact, tokenise.

Each stage takes the documents that the one before kept, does its work on all of
them and returns documents with the same columns; the last returns their tokens.
``run`` writes every stage's result to the session's shared folder, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempora.llm.bpe import encode_documents
from tempora.llm.decontaminate import drop_contaminated
from tempora.llm.frames import kept_table
from tempora.llm.perplexity import keep_good_documents
from tempora.llm.secret_scan import redact_secrets
from tempora.llm.set_join import keep_one_of_each


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their language's perplexity band."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates (five-word shingles, 80 % similar)."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return redact_secrets(docs, length="n_chars")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; the digest of the decoded text shows that nothing is lost."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the token table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = kept_table(stage(spark, docs, sf_dir), "corpus_stage")
    return docs
