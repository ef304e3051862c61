"""The whole pipeline over a small table set."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_pass_documents_on(spark, sf001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = first = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.dtypes == first.dtypes
        docs = spark.createDataFrame(docs.collect(), first.schema)
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0.5 * counts[0]
    packed = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}
