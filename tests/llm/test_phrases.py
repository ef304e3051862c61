"""Collocations against a plain count of every phrase, and the filters that count them."""

from __future__ import annotations

import random
import re
from collections import Counter as Tally

import numpy as np
import pytest

from quotebook.llm.counting_filter import Counter, KeySpace, merge
from quotebook.llm.phrases import collocations

SCHEMA = "text string, lang string, word string, n string"


@pytest.mark.parametrize("bits", [1, 16, 17, 34, 40, 64])
@pytest.mark.parametrize("parts", [1, 7])
def test_merged_filters_hold_every_count(bits, parts):
    rng, space = np.random.default_rng(bits), KeySpace(bits, parts)
    expected, filters = Tally(), []
    for _ in range(3):
        counter = Counter(space, 1000)
        for _ in range(5):
            keys = rng.integers(0, 1 << 63, 300).astype(np.uint64) * np.uint64(2) + np.uint64(1)
            keys = np.concatenate([keys, keys[:200], np.full(400, 5, np.uint64)]) & np.uint64((1 << bits) - 1)
            expected.update(keys.tolist())
            filters += counter.add(keys)
        filters += counter.flush()
    found = [pair for keys, counts in merge(space, iter(sorted(filters, key=lambda f: f[0])), 500)
             for pair in zip(keys.tolist(), counts.tolist())]
    assert len(found) == len(expected) and dict(found) == expected


def plain_collocations(rows, min_count, top):
    counts = {}
    for text, lang in rows:
        tally = counts.setdefault(lang or "und", Tally())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            tally.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, tally in counts.items():
        n = sum(v for k, v in tally.items() if len(k) == 1)
        phrases = {p: a for p, a in tally.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in phrases.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (tally[p[:k]] + tally[p[k:]]), k, tally[p[:k]], tally[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return result


@pytest.mark.parametrize("min_count, top", [(3, 10_000), (6, 25)])
def test_phrases_equal_a_plain_count(spark, min_count, top):
    rng = random.Random(5)
    pool = ["new", "York", "CITY", "é", "É", "a\x00b", "don't", "\xa0", "x", "中文", "a" * 300, "of", "the", "-"]
    ends = [" ", " ", " ", "  ", "\t", " ", ", ", ".", "\n", " \r\n", "\v"]
    rows = [("".join(rng.choice(pool[:rng.randint(1, 14)]) + rng.choice(ends) for _ in range(rng.randint(0, 40))),
             rng.choice(["en", "en", "en", "de", None, "und"])) for _ in range(150)]
    rows += [(None, "en"), ("", "fr"), ("one", "fr"), ("x x x x x x x", "en"), ("New York City " * 300, "de")] + rows[:20]
    docs = spark.createDataFrame([(t, l, "taken", "too") for t, l in rows], SCHEMA).repartition(5)
    found = collocations(docs, min_count=min_count, top=top).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, min_count, top))


def test_nothing_frequent(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([("one two", "en", "", "")], SCHEMA)).count() == 0
