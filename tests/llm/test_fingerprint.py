"""Fingerprints: definitions checked row by row, and their power to tell edits from other texts."""

from __future__ import annotations

import hashlib
import random

from quotebook.llm.fingerprint import as_text, digest, fingerprint_edits, from_text, likeness
from tests.llm.rows import documents


def prose(rng, n):
    syllables = ["an", "the", "ou", "re", "é", "ti", "on", "sh"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_every_row_meets_its_definition(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(0, 300)) for _ in range(60)] + [None, "", "a", "日本語テ", "same", "same", "x" * 200_000]
    ids = rng.sample(range(-50, 5000), len(texts))
    found = {r.doc_id: r for r in fingerprint_edits(documents(spark, texts, ids).repartition(5)).collect()}
    rows = sorted(zip(ids, [t or "" for t in texts]))
    assert len(found) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        after = rows[(i + 1) % len(rows)][1]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        r = found[doc_id]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == as_text(digest(text.encode()))
        assert r.edited_fingerprint == as_text(digest(edited.encode()))
        assert r.near_next == likeness(from_text(r.fingerprint), digest(after.encode()))
        assert 0 <= r.near_edited <= 1


def test_one_row_and_no_row(spark):
    only = fingerprint_edits(documents(spark, ["abcdefgh"])).first()
    assert only.near_next == 1 and only.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest()
    assert fingerprint_edits(documents(spark, [])).count() == 0


def test_edits_stay_nearer_than_other_texts():
    rng = random.Random(4)
    texts = [prose(rng, 300) for _ in range(80)]
    edits = [likeness(digest(a.encode()), digest((a[:len(a) - len(a) // 4] + b[:len(a) // 4]).encode()))
             for a, b in zip(texts, texts[1:])]
    others = [likeness(digest(a.encode()), digest(b.encode())) for a, b in zip(texts, texts[1:])]
    assert sum(e > o for e in edits for o in others) > 0.98 * len(edits) * len(others)
