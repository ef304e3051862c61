"""Vectorised views of the text columns that Arrow hands to Python tasks.

A text column is one buffer of UTF-8 bytes; words, shingles and token units are
found for thousands of texts at once with NumPy, never per character in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts are handled in blocks of about this many bytes, which bounds a task's
# memory; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256).astype(np.uint64)

# Words are runs of digits, ASCII letters (compared in lower case) and any
# character beyond ASCII; 0 marks the bytes between words.
WORD_BYTES = np.zeros(256, np.uint8)
for _b in range(256):
    if _b >= 0x80 or chr(_b).isalnum():
        WORD_BYTES[_b] = ord(chr(_b).lower()) if _b < 0x80 else _b


def text_blocks(column: pa.Array | pa.ChunkedArray,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for consecutive rows; a null text is empty.

    ``offsets`` has one entry more than the block has rows and starts at 0.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string())
        if chunk.null_count:
            chunk = chunk.fill_null("")
        n = len(chunk)
        if not n:
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + n + 1]
        flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < n:
            end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
            end = min(max(end, row + 1), n)
            yield first + row, flat[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
            row = end
        first += n


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown as blocks need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[starts:ends]``; equal bytes give equal hashes."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(folded bytes, starts, ends, word offsets per text)`` of the words of a block.

    ``word_bytes`` gives the folded form of each byte of a word, and 0 for bytes between words.
    """
    folded = word_bytes[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = folded != 0
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = ~inside[1:] & inside[:-1]
    # A text's first word starts afresh even if the text before it ended in a word.
    inner = offsets[1:-1]
    glued = inner[inside[inner] & inside[inner + 1]] if len(data) else inner[:0]
    starts_here[glued] = True
    ends_here[glued] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return folded, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and the offsets of each text's words."""
    folded, starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(folded, starts, ends), bounds


def hash_word(word: str) -> int:
    """The hash that :func:`word_hashes` gives one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_hashes(data, np.array([0, len(data)]))[0][0])


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ``arange(start, start + length)`` of many spans."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def rows_with_text(documents: DataFrame, carry: list[str], text: str) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.Array]]:
    """The columns named by ``carry`` as a struct ``row``, and a function that gives a batch's texts.

    A text that is carried along anyway is sent to the Python tasks once only.
    """
    carried = text in carry and documents.schema[text].dataType == T.StringType()
    row = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row")
    if carried:
        at = carry.index(text)
        return documents.select(row), lambda batch: batch.column(0).field(at)
    return documents.select(row, F.col(f"`{text}`").cast("string").alias("text")), lambda batch: batch.column(1)


def map_texts(documents: DataFrame, per_block: Callable[[np.ndarray, np.ndarray], list[pa.Array]],
              schema: str, carry: list[str], text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Compute columns from the bytes of every text, block by block.

    ``per_block(bytes, offsets)`` returns one array for each column of ``schema``.
    The columns named by ``carry`` come along untouched in a struct ``row``, so
    their names can't clash with the computed ones.
    """
    frame, texts = rows_with_text(documents, carry, text)
    result = T.StructType([frame.schema["row"], *T.StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(texts(batch), block_bytes):
                rows = batch.column(0).slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([rows, *per_block(data, offsets)], result.names)

    return frame.mapInArrow(run, result)
