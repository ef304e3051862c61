"""The queries over a small table set: every document once, digests equal to plain computations."""

from __future__ import annotations

import hashlib

from quotebook.llm import queries
from quotebook.llm.personal_data import KINDS, personal_spans


def test_digests(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = {r.doc_id: r for r in queries.personal_data(spark, odd).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans, r = personal_spans(text), found[doc_id]
        assert r.spans == ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        base = [s for s in spans if s[1] < 4]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for _, k, _ in base) for n in range(4)]
    for query in (queries.benchmark_contamination, queries.document_quality):
        assert {r.doc_id for r in query(spark, odd).collect()} == texts.keys()
