"""The corpus pipeline on the tables with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir)
        assert after.columns == docs.columns, name
        after = corpus_pipeline.kept_table(after, "test_stage")
        assert 0.7 * docs.count() <= after.count() <= docs.count(), name
        docs = after
    assert corpus_pipeline.tokens(spark, docs, odd_dir).count() == docs.count()
