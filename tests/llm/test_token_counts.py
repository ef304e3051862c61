"""Token counts from overlapping chunks equal those of whole texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from quotebook.llm.token_counts import count_in_chunks, count_tokens
from quotebook.llm.tokens import tokenizer_path
from tests.llm.rows import documents
from tests.llm.test_tokens import FILES, ODD, library_ids, noise


@pytest.fixture(scope="module", autouse=True)
def _tokenizers_at_hand():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def odd_texts():
    rng = random.Random(11)
    runs = ["a" * 700, "7" * 500, " " * 600, "é" * 300, "!?" * 200, "word " * 90, "<|endoftext|>" * 40, "\n \n" * 80, "don't " * 50]
    return ODD + [noise(rng, rng.randint(0, 400)) for _ in range(150)] + [
        "".join(rng.choice([*runs, noise(rng, 200)]) for _ in range(rng.randint(1, 6))) for _ in range(60)]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("chunk, overlap", [(64, 16), (100, 40), (1000, 2)])
def test_chunks_give_the_count_of_the_whole_text(name, chunk, overlap):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = odd_texts()
    expected = [len(ids) for ids in library_ids(name, texts)]
    assert [count_in_chunks(tokenizer, t or "", chunk, overlap) for t in texts] == expected


def test_counts_of_a_table(spark):
    texts = odd_texts()
    docs = documents(spark, texts).withColumn("n_tokens", F.lit("taken"))  # a column of that name may exist
    rows = count_tokens(docs, tokenizer_path(FILES[1]), ["doc_id", "n_tokens"], huge=300, chunk=64, overlap=20).collect()
    expected = [len(ids) for ids in library_ids(FILES[1], texts)]
    assert {r.row.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, expected))}
    assert len(rows) == len(texts) and {r.row.n_tokens for r in rows} == {"taken"}
    assert count_tokens(documents(spark, []), tokenizer_path(FILES[1]), ["doc_id"]).count() == 0
