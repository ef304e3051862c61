"""Spelling variants against a comparison of every two words, letter by letter."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotebook.llm.spelling import spelling_variants
from tests.llm.rows import documents


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, every):
    counts = Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            if h % every == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit_apart(v, w)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) if near[w] else None for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else -1) for w in n)


@pytest.mark.parametrize("block", [3, 2000])
def test_variants_equal_comparing_all_words(spark, block):
    rng = random.Random(13)
    base = ["".join(rng.choice("abé") for _ in range(rng.randint(3, 9))) for _ in range(60)] + ["Straße", "a" * 300, "a" * 301, "÷×÷×÷"]
    texts = []
    for _ in range(120):
        words = [rng.choice(base[:rng.randint(1, len(base))]) for _ in range(rng.randint(0, 40))]
        texts.append("".join(w.upper() if rng.random() < 0.1 else w + rng.choice([" ", ", ", "1", "-"]) for w in words))
    texts += ["gardenxxx " * 8] * 12 + ["gardenxxy " * 3] * 9 + ["gardenxyy"] * 8  # a chain of forms
    texts += [None, "", "x", *texts[:9]]
    ids = rng.sample(range(-500, 5000), len(texts))
    docs = documents(spark, texts, ids).withColumn("word", F.lit("taken")).repartition(4)
    found = spelling_variants(docs, misspell_every=7, block=block).collect()
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, -1 if r.form_n is None else r.form_n) for r in found)
    assert got == plain_variants(list(zip(ids, texts)), 7)
    assert [r for r in got if r[1] and r[1] != r[2]]


def test_no_words(spark):
    assert spelling_variants(documents(spark, [])).count() == 0
    assert spelling_variants(documents(spark, [None, "one two", "alone"])).count() == 0
