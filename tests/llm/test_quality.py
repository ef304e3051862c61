"""Quality model: features against plain counts, accuracy on held-out rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa

from quotebook.llm.quality import FEATURES, QualityModel, drop_low_quality, fit, fit_quality, score_quality, text_features
from quotebook.llm.text_batches import text_blocks
from tests.conftest import data_root
from tests.llm.rows import documents, words


def test_features():
    texts = ["The cat. THE cat cat!\nx\nx", "", None, "a", "é é\n", "1 2 3 | #"]
    _, data, offsets = next(text_blocks(pa.array(texts)))
    rows = [dict(zip(FEATURES, r)) for r in text_features(data, offsets).tolist()]
    for text, row in zip(texts, rows):
        text = text or ""
        own, size = words(text), max(1, len(text.encode()))
        assert np.isclose(row["capitals"], sum(c.isupper() for c in text) / size)
        assert np.isclose(row["word_length"], sum(len(w.encode()) for w in own) / max(1, len(own)))
        assert np.isclose(row["distinct_words"], len(set(own)) / max(1, len(own)))
        assert np.isclose(row["top_word"], max(map(own.count, own), default=0) / max(1, len(own)))
        assert np.isclose(row["repeated_next"], sum(a == b for a, b in zip(own, own[1:])) / max(1, len(own)))
    assert rows[0]["distinct_lines"] == 1 and rows[1]["log_bytes"] == 0


def test_tables_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3)).astype(np.float32)
    labels = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], labels[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == labels[3000:]).mean() > 0.93
    assert QualityModel().score(x[:2]).tolist() == [0.5, 0.5]


def test_held_out_accuracy(spark):
    folder = data_root() / "sf0.1"
    docs, labels = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("documents", "labels"))
    scored = score_quality(docs, fit_quality(docs, labels), ["doc_id"]).select("row.doc_id", "score")
    rows = [r for r in scored.join(labels, "doc_id").collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([g >= 0.3 for g in good]) > 0.98 and np.mean([b < 0.3 for b in bad]) > 0.8


def test_tables_without_labels_or_rows(spark):
    docs = documents(spark, ["fine words here", None, ""])
    labels = spark.createDataFrame([(0, None, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert drop_low_quality(docs, labels).collect() == docs.collect()
    assert drop_low_quality(docs.limit(0), labels.limit(0)).count() == 0
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["ab", "cd", "ef"], k=9)) + (" ###" * 9 if i % 2 else "") for i in range(300)]
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    assert {r.doc_id % 2 for r in drop_low_quality(documents(spark, texts), labels).collect()} == {0}
