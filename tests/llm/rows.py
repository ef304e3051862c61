"""Small document tables for the tests of the text operators."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    """Words as the operators take them: A-Z lowered, runs of digits, letters and non-ASCII."""
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(folded)


def documents(spark, texts: list[str | None], ids: list[int] | None = None):
    """A documents table with the given texts; ids count from 0 unless given."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", None, len(t or "")) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)
