"""Count the tokens of texts of any length, without encoding a huge text in one go.

A huge text is encoded in overlapping chunks.  Where two neighbouring chunks hold the
same word with the same ids at the same place, both go on alike behind that word, so
the chunks are joined there: the tokenizer splits a text from left to right into words
and encodes each by itself.  Words that a chunk's end may have cut don't count as
evidence.  If no word agrees, the overlap is widened until one does; in the end it
covers the earlier chunk, which the later one then replaces.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotebook.llm.text_batches import map_texts
from quotebook.llm.tokens import encoder

CHUNK = 1 << 15     # characters encoded at once
OVERLAP = 256       # characters that neighbouring chunks share at first
HUGE = 1 << 17      # bytes from which a text is encoded in chunks


class _Chunk:
    """The words of one encoded chunk: where each starts in the text and which tokens it has."""

    def __init__(self, tokenizer, text: str, start: int, end: int) -> None:
        encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.start, self.end, self.ids = start, end, encoded.ids
        words = encoded.word_ids
        self.firsts = [i for i in range(len(words)) if not i or words[i] != words[i - 1]]
        offsets = encoded.offsets
        self.places = [start + offsets[i][0] for i in self.firsts]
        self.firsts.append(len(words))

    def word(self, n: int) -> list[int]:
        return self.ids[self.firsts[n]:self.firsts[n + 1]]


def _common_word(left: _Chunk, right: _Chunk, margin: int, counted: int) -> tuple[int, int] | None:
    """Numbers of the first word that both chunks hold alike and that no end of a chunk can have changed."""
    first_word = bisect_left(left.firsts, counted)
    for n in range(max(first_word, bisect_left(left.places, right.start)), len(left.places) - 1):
        if left.places[n + 1] + margin > left.end:
            return None
        m = bisect_left(right.places, left.places[n])
        if m < len(right.places) and right.places[m] == left.places[n] and right.word(m) == left.word(n):
            return n, m
    return None


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, equal to encoding it whole."""
    # A special token's name or a few characters of context may reach across a chunk's end.
    margin = max([8, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
    total, counted = 0, 0     # tokens of the chunks before, and of this chunk by then
    left = _Chunk(tokenizer, text, 0, chunk)
    while left.end < len(text):
        shared, common = overlap, None
        while not common:
            right = _Chunk(tokenizer, text, max(left.start, left.end - shared), left.end + max(chunk - overlap, shared))
            common = _common_word(left, right, margin, counted)
            if right.start == left.start:
                break
            shared *= 2
        if common:
            n, m = common
            total += left.firsts[n + 1] - counted
            counted = right.firsts[m + 1]
        left = right  # without a common word it starts where the chunk before did, and replaces it
    return total + len(left.ids) - counted


def count_tokens(documents: DataFrame, tokenizer: str, carry: list[str], text: str = "text", huge: int = HUGE,
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``row`` with the columns named by ``carry``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    Counts are those of the ``tokenizers`` library for the file ``tokenizer``, without
    tokens added around the text.  A null or empty text has none.  Repeated rows are
    counted each; an empty table gives an empty one.
    """

    def count(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        n_bytes = np.diff(offsets)
        if len(n_bytes) == 1 and n_bytes[0] > huge:  # a block holds one text or many short ones
            whole = data.tobytes().decode("utf-8", "replace")
            many = np.array([count_in_chunks(encoder(tokenizer).tokenizer, whole, chunk, overlap)])
        else:
            many = np.diff(encoder(tokenizer).encode_block(data, offsets)[1])
        return [pa.array(n_bytes), pa.array(many)]

    return map_texts(documents, count, "n_bytes long, n_tokens long", carry, text, block_bytes=huge)
