"""Near duplicates: classes against all pairs of a small table."""

from __future__ import annotations

import random

import numpy as np

from quotebook.llm import near_duplicates
from quotebook.llm.near_duplicates import (components, document_frequencies, draw, drop_near_duplicates, inverse_frequencies,
                                           near_duplicate_classes, shingles, weights)
from quotebook.llm.text_batches import mix
from tests.llm.rows import documents, words


def prose(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randint(0, 400)}" for _ in range(n)]


def edited(rng, text, edits):
    text = list(text)
    for at in rng.sample(range(len(text)), edits):
        text[at] = f"z{rng.randint(0, 10 ** 9)}"
    return text


def jaccard(a, b):
    a, b = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (words(a), words(b)))
    return len(a & b) / len(a | b)


def test_classes(spark):
    rng = random.Random(6)
    texts, groups = [], []
    passage = prose(rng, 60)
    for group in range(40):
        base = prose(rng, rng.randint(120, 400)) + (passage if group % 2 else [])
        for _ in range(rng.choice([1, 1, 2, 5, 30])):
            texts.append(" ".join(edited(rng, base, rng.randint(0, 2))))
            groups.append(group)
    odd = [None, "", "...", "...", "one two", "One, two!", "one two three", "x " * 3000, "y"]
    texts += odd
    found = {r.doc_id: r for r in near_duplicate_classes(documents(spark, texts).repartition(4)).collect()}
    assert sorted(found) == list(range(len(texts)))
    n = len(groups)
    for a in range(n):
        for b in range(a):
            same = found[a].class_id == found[b].class_id
            assert same == (groups[a] == groups[b]), (a, b, jaccard(texts[a], texts[b]))
    assert [found[n + i].class_id - n for i in range(len(odd))] == [0, 0, 2, 2, 4, 4, 6, 7, 8]
    assert all(texts[r.copy_of] == texts[i] for i, r in found.items() if texts[i])
    kept = drop_near_duplicates(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {r.class_id for r in found.values()}


def test_large_buckets_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    rng = random.Random(7)
    bases = [prose(rng, 200) for _ in range(3)]
    texts = [" ".join(edited(rng, bases[i % 3], 2)) for i in range(90)]
    found = near_duplicate_classes(documents(spark, texts)).collect()
    assert {(r.doc_id, r.class_id) for r in found} == {(i, i % 3) for i in range(90)}


def pairs_in_a_template(rng, shared, own, pairs, edits):
    """Texts 2i and 2i + 1 are alike; all others have only the template in common."""
    template = prose(rng, shared)
    texts = []
    for _ in range(pairs):
        rest = [f"y{rng.randint(0, 10 ** 9)}" for _ in range(own)]
        texts += [" ".join(template + rest), " ".join(template + edited(rng, rest, edits))]
    return texts


def test_pairs_meet_among_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 40)
    monkeypatch.setattr(near_duplicates, "LEADERS", 1)
    texts = pairs_in_a_template(random.Random(8), 500, 70, 250, 10)
    assert jaccard(texts[0], texts[2]) < 0.79 and jaccard(texts[0], texts[1]) > 0.82
    found = near_duplicate_classes(documents(spark, texts)).collect()
    assert {(r.doc_id, r.class_id) for r in found} == {(i, i - i % 2) for i in range(500)}


def test_pairs_meet_across_blocks_of_unlike_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    monkeypatch.setattr(near_duplicates, "LEADERS", 1000)
    texts = pairs_in_a_template(random.Random(9), 400, 70, 100, 8)
    found = near_duplicate_classes(documents(spark, texts)).collect()
    assert {(r.doc_id, r.class_id) for r in found} == {(i, i - i % 2) for i in range(200)}


def test_no_rows_and_no_links(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
    assert {tuple(r) for r in near_duplicate_classes(documents(spark, ["a b", "c d"])).collect()} == {(0, 0, 0), (1, 1, 1)}


def test_every_shingle_counts_for_the_idf(spark):
    rng = random.Random(10)
    passages = {many: prose(rng, 5) for many in (1, 3, 30, 600)}     # the first stand in under 1 % of the texts
    texts = [" ".join(w for many, passage in passages.items() if i % (600 // many) == 0 for w in [*passage, f"y{i}"]) for i in range(600)]
    counted = document_frequencies(documents(spark, [*texts, None, ""]).repartition(7))
    assert counted.sum() == sum(len({tuple(w[i:i + 5]) for i in range(len(w) - 4)}) for w in map(words, texts))
    idf = inverse_frequencies(counted, 600)
    found = []
    for passage in passages.values():
        data = np.frombuffer(" ".join(passage).encode(), np.uint8)
        found.append(float(weights(*shingles(data, np.array([0, len(data)]))[:2], idf)[0]))
    assert np.allclose(found, [1 + np.log(601 / (1 + many)) for many in passages], atol=0.002)


def test_rare_passages_link_texts_with_different_boilerplate(spark):
    rng = random.Random(11)
    boilerplate = [prose(rng, 30) for _ in range(4)]
    texts = []
    for i in range(200):
        own = [f"y{rng.randint(0, 10 ** 9)}" for _ in range(200)]
        texts += [" ".join(boilerplate[(i + turn) % 4] + own) for turn in (0, 1)]
    assert jaccard(texts[0], texts[1]) < 0.78
    found = near_duplicate_classes(documents(spark, texts)).collect()
    assert {(r.doc_id, r.class_id) for r in found} == {(i, i - i % 2) for i in range(400)}


def test_draws_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(3)
    hashes = np.sort(mix(rng.integers(0, 1 << 62, 900).astype(np.uint64)))
    a, b = rng.choice([1.0, 2.0, 5.0], (2, 900))
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    rates = []
    for seed in range(40):
        own = np.sort(mix(hashes + np.uint64(seed)))
        samples = draw(np.tile(own, 2), np.concatenate([a, b]), np.array([0, 900, 1800]))
        rates.append((samples[0] == samples[1]).mean())
    assert abs(np.mean(rates) - expected) < 0.04


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(50)] + [(101, 100), (102, 100)]
    found = {tuple(r) for r in components(spark.createDataFrame(links, "doc_id long, leader long")).collect()}
    assert found == {(i, 0) for i in range(1, 51)} | {(101, 100), (102, 100)}
