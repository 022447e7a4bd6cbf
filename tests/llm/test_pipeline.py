"""The stages of the corpus pipeline, each on what the one before it kept."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, sf001).toArrow())
        assert kept.columns == docs.columns, name
        assert 0.5 * before < kept.count() <= docs.count(), name
        docs = kept
    pieces = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
