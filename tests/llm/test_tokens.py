"""Token ids: pieces encoded once give the ids of whole texts; files and packing round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quotebook.llm.packing import best_fit, pack_documents, packed_sequences
from quotebook.llm.token_files import TokenFile, encode_file, read_token_files, write_token_files
from quotebook.llm.tokens import PieceEncoder, tokenizer_path
from quotebook.session import new_work_dir
from tests.llm.rows import documents

ODD = ["", "  ", "a  b   c\n\n d", "x\t  y", "\x1c a \x1cb!\x1c", "don't. won't, it's.", "<|endoftext|> a<|startoftext|>", "a  <|endoftext|>  b<|endoftext|>.",
       "é,è. “x”., ÷. ×, a  b  .c", "a ,b .c ..", "word., next ...,", "日本語 テキスト。 한국어", "a .́,́ é. É",
       "Σας ΟΔΟΣ.", "a\r\n b\r\n\r\n  c", "İstanbul, İ.", "x" * 30000, "🙂 ,🙂. a🙂, b", "\n", "a\n", "1,000.5 2, 3.", None]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.fixture(scope="module", autouse=True)
def _tokenizers_at_hand():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def library_ids(name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def noise(rng, n):
    return "".join(rng.choice(["a", "The", "é", " ", "  ", "\n", ".", ",", "'s", "7", " ", "́", "!", "中", "\t"])
                   for _ in range(n))


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_whole_texts(name):
    rng = random.Random(1)
    texts = ODD + [noise(rng, rng.randint(0, 60)) for _ in range(3000)]
    encoder = PieceEncoder(tokenizer_path(name), capacity=500)
    got = [ids[a:b].tolist() for _, ids, offsets in encoder.encode(pa.array(texts)) for a, b in zip(offsets, offsets[1:])]
    assert got == library_ids(name, texts)


def test_files_hold_every_id(spark):
    rng = random.Random(2)
    texts = ODD + [noise(rng, rng.randint(0, 900)) for _ in range(80)]
    ids = rng.sample(range(-9, 10_000), len(texts))
    folder = new_work_dir(spark, "ids")
    files = write_token_files(documents(spark, texts, ids), folder, tokenizer_path(FILES[0]), end_id=0, file_ids=3000)
    found = sorted(read_token_files(files, folder).collect())
    order = sorted(range(len(ids)), key=ids.__getitem__)
    expected, start = [], 0
    for i, own in zip(order, library_ids(FILES[0], [texts[i] for i in order])):
        own = np.array([*own, 0], "<u4")
        expected.append((ids[i], start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert [tuple(r) for r in found] == expected
    empty = new_work_dir(spark, "ids")
    assert read_token_files(write_token_files(documents(spark, []), empty, tokenizer_path(FILES[0])), empty).count() == 0


@pytest.mark.parametrize("n", [0, 1, 1023, 1025, 600_000])
def test_coder_round_trip_and_checksum(n):
    ids = (np.random.default_rng(n).pareto(1, n) * 3 % 50_000).astype(np.uint32)
    data = bytearray(b"".join(encode_file(np.array([4]), np.array([n]), ids)))
    assert (TokenFile(memoryview(bytes(data))).ids() == ids).all()
    if n > 1:
        data[int(TokenFile(memoryview(bytes(data))).offsets[0]) + 2] ^= 2   # deliberately damaged
        with pytest.raises(ValueError, match="damaged"):
            TokenFile(memoryview(bytes(data))).ids()


def test_best_fit_places_every_piece_once():
    rng = random.Random(3)
    counts = {rng.randint(1, 100): rng.randint(1, 40) for _ in range(60)}
    taken = {}
    ranks = {}
    for length, first, many, sequence, each, offset in best_fit(counts, 100):
        assert first == ranks.get(length, 0)
        ranks[length] = first + many
        for i in range(many):
            taken.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert ranks == counts
    for pieces in taken.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 100
    gaps = []   # best fit one piece at a time, longest first
    for length in sorted((k for k, v in counts.items() for _ in range(v)), reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((100 if gap is None else gap) - length)
    assert len(taken) == len(gaps)
    assert best_fit({}, 100) == []


def test_packed_sequences_hold_every_document(spark):
    rng = random.Random(4)
    texts = ODD + [noise(rng, rng.randint(0, 300)) for _ in range(60)]
    docs, path = documents(spark, texts).repartition(4), tokenizer_path(FILES[1])
    packed = pack_documents(docs, path, end_id=1, capacity=64)
    rows = packed.collect()
    sequences = {r.sequence_id: r.ids for r in packed_sequences(docs, packed, path).collect()}
    assert max(map(len, sequences.values())) <= 64
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows)
    for doc_id, ids in enumerate(library_ids(FILES[1], texts)):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        joined = [i for r in own for i in sequences[r.sequence_id][r.offset:r.offset + r.length]]
        assert joined == [*ids, 1]
        assert [r.start for r in own] == list(range(0, len(joined), 64))
        assert all(r.ids_crc32 == zlib.crc32(np.array(joined[r.start:r.start + r.length], "<u4").tobytes()) for r in own)
    assert pack_documents(documents(spark, []), path).count() == 0
