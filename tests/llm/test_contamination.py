"""Benchmark passages: the index search against a plain scan of every window."""

from __future__ import annotations

import random

import numpy as np

from quotebook.llm.contamination import FmIndex, contaminated, drop_contaminated, find_passages
from tests.llm.rows import documents, words


def brute(text, items, window=13):
    own = words(text)
    hit, found = set(), set()
    for item, item_text in items:
        phrase = words(item_text)
        size = min(window, len(phrase))
        grams = {tuple(phrase[i:i + size]) for i in range(len(phrase) - size + 1)} if size else set()
        for i in range(len(own) - size + 1 if size else 0):
            if tuple(own[i:i + size]) in grams:
                hit.update(range(i, i + size))
                if item is not None:
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 4, 400)
    index = FmIndex(text)
    phrases = np.array([text[i:i + 3] for i in range(0, 60, 7)] + [[3, 3, 9]])
    which, at = index.search(phrases)
    expected = {(p, i) for p, phrase in enumerate(phrases.tolist()) for i in range(398)
                if text[i:i + 3].tolist() == phrase}
    assert set(zip(which.tolist(), at.tolist())) == expected and len(at) == len(expected)


def test_matches_a_plain_scan(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "Ré", "a", "b7", "End", "日本"]

    def prose(n):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "."]) for _ in range(n))

    items = [(i, prose(rng.choice([3, 12, 13, 14, 30]))) for i in range(20)]
    items += [(20, items[3][1]), (None, items[5][1]), (22, None), (23, "?!"), (24, "solo")]
    texts = [prose(rng.randint(0, 60)) for _ in range(40)]
    texts += [f"{prose(5)} {t} {prose(9)} {t.upper()}" for _, t in items if t]
    texts += [None, "", "...", "solo", "x " * 5000 + items[0][1], items[2][1] * 3, items[2][1] * 3]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(documents(spark, texts).repartition(3), benchmark, ["doc_id"]).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == brute(texts[r.row.doc_id], items), texts[r.row.doc_id]
        assert sum(s.end - s.start for s in r.spans) == r.n_hit
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_only_contaminated_documents_go(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rest = " ".join(f"r{i}" for i in range(247))
    docs = documents(spark, [f"{passage} {rest}", f"{passage} {rest} more", "clean", None])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert find_passages(docs.limit(0), benchmark, ["doc_id"]).filter(contaminated()).count() == 0
