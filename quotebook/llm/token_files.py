"""Token-id files, entropy coded with range asymmetric numeral systems (rANS).

A file holds the ids of consecutive documents.  One static frequency table in its
head serves all of its blocks.  A block interleaves many coder lanes, so NumPy
steps them together; the block table names where each block starts, with the
checksum of its ids, so any block can be decoded on its own and in parallel.

Layout, little endian: magic, sizes, a compressed index (document ids, ids per
document, symbols, frequencies, blocks), then the blocks: the lanes' end states,
followed by the 32-bit words they gave off.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebook.llm.ordering import in_ranges, range_starts, ranges_for
from quotebook.llm.storage import own_name, read_file, write_file
from quotebook.llm.tokens import encoder
from quotebook.operators.common import materialize

MAGIC = b"TIDRANS1"
SCALE_BITS = 18          # frequencies of a table add up to 2**18
LANES = 1024
BLOCK_IDS = LANES * 256
FILE_IDS = 8 << 20       # a file is closed once it holds this many ids
NO_ID = -(1 << 63)       # stands for a missing document id

_LOW = np.uint64(1 << 31)
_HALF = np.uint64(32)
_HEAD = struct.Struct("<8sQQQQQ")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(symbols, frequencies)`` of the ids; frequencies are at least 1 and add up to the scale."""
    symbols, counts = np.unique(ids, return_counts=True)
    scale = 1 << SCALE_BITS
    if len(symbols) > scale:
        raise ValueError(f"more than {scale} distinct ids in one file")
    if not len(symbols):
        return symbols.astype(np.uint32), counts.astype(np.uint32)
    # One for each symbol, the rest in proportion; what rounding leaves goes to the largest.
    spare = scale - len(symbols)
    freqs = 1 + counts * spare // counts.sum()
    freqs[np.argmax(counts)] += scale - freqs.sum()
    return symbols.astype(np.uint32), freqs.astype(np.uint32)


@dataclass
class Coder:
    """Encodes and decodes blocks with one frequency table."""

    symbols: np.ndarray
    freqs: np.ndarray

    def __post_init__(self) -> None:
        self.wide = self.freqs.astype(np.uint64)
        self.below = np.cumsum(self.wide) - self.wide

    def encode(self, ids: np.ndarray) -> bytes:
        """One block; the last step may leave lanes without an id."""
        at = np.searchsorted(self.symbols, ids)
        freq, below = self.wide[at], self.below[at]
        state = np.full(LANES, _LOW, np.uint64)
        limit_shift, scale = np.uint64(63 - SCALE_BITS), np.uint64(SCALE_BITS)
        words = []
        for start in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            f, b = freq[start:start + LANES], below[start:start + LANES]
            x = state[:len(f)]
            full = x >= (f << limit_shift)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _HALF, x)
            times, rest = np.divmod(x, f)
            state[:len(f)] = (times << scale) + rest + b
        return state.tobytes() + b"".join(w.tobytes() for w in reversed(words))

    def decode(self, block: memoryview, n: int) -> np.ndarray:
        """The ``n`` ids of a block."""
        if not hasattr(self, "slots"):
            self.slots = np.repeat(np.arange(len(self.symbols), dtype=np.int32), self.freqs)
        state = np.frombuffer(block, np.uint64, LANES).copy()
        words = np.frombuffer(block, np.uint32, offset=8 * LANES)
        found = np.empty(n, np.int32)
        mask, scale, read = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), 0
        for start in range(0, n, LANES):
            x = state[:min(LANES, n - start)]
            slot = x & mask
            at = self.slots[slot.astype(np.int64)]
            found[start:start + len(at)] = at
            x = self.wide[at] * (x >> scale) + slot - self.below[at]
            low = np.flatnonzero(x < _LOW)
            if read + len(low) > len(words):
                raise ValueError("a damaged block ends early")
            x[low] = (x[low] << _HALF) | words[read:read + len(low)]
            read += len(low)
            state[:len(x)] = x
        return self.symbols[found]


def encode_file(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """The parts of a file that holds ``counts[i]`` ids of document ``doc_ids[i]``."""
    symbols, freqs = frequency_table(ids)
    coder = Coder(symbols, freqs)
    blocks, table = [], []
    for start in range(0, len(ids), BLOCK_IDS):
        part = ids[start:start + BLOCK_IDS]
        blocks.append(coder.encode(part))
        table.append((len(part), len(blocks[-1]), zlib.crc32(part.astype("<u4").tobytes())))
    index = zlib.compress(b"".join([
        doc_ids.astype("<i8").tobytes(), counts.astype("<i8").tobytes(), symbols.astype("<u4").tobytes(),
        freqs.astype("<u4").tobytes(), np.array(table, "<i8").reshape(-1, 3).tobytes()]), 1)
    return [_HEAD.pack(MAGIC, len(doc_ids), len(ids), len(symbols), len(blocks), len(index)), index, *blocks]


class TokenFile:
    """A file read back: ``doc_ids``, ``counts`` and any block's ids."""

    def __init__(self, data: memoryview) -> None:
        magic, docs, self.n_ids, symbols, blocks, size = _HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        index = zlib.decompress(data[_HEAD.size:_HEAD.size + size])
        at = 0

        def take(n: int, kind: str) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(index, kind, n, at)
            at += found.nbytes
            return found

        self.doc_ids, self.counts = take(docs, "<i8"), take(docs, "<i8")
        self.coder = Coder(take(symbols, "<u4"), take(symbols, "<u4"))
        self.table = take(3 * blocks, "<i8").reshape(-1, 3)
        self.offsets = _HEAD.size + size + np.cumsum(self.table[:, 1]) - self.table[:, 1]
        self.data = data

    def block(self, i: int) -> np.ndarray:
        """The ids of block ``i``; raises when they don't match their checksum."""
        n, size, crc = self.table[i].tolist()
        start = int(self.offsets[i])
        ids = self.coder.decode(self.data[start:start + size], n)
        if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
            raise ValueError(f"block {i} is damaged")
        return ids

    def ids(self) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint32), *map(self.block, range(len(self.table)))])


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      key: str = "doc_id", text: str = "text", file_ids: int = FILE_IDS) -> DataFrame:
    """Write the token ids of every text, in ascending ``key`` order, to files in ``folder``.

    Each document's ids are followed by ``end_id``; a null text has no others.
    Documents without a key come first.  Returns one row per file: ``name``,
    ``n_docs``, ``n_ids`` and ``start``, the number of ids in the files before it.
    """
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("key"),
                            F.col(text).cast("string").alias("text"))
    starts = range_starts(rows, "key", ranges_for(rows))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        keys: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            nonlocal number
            name = own_name(f"part-{part:06d}-{number:06d}.tids")
            n = np.concatenate(counts)
            write_file(folder, name, encode_file(np.concatenate(keys), n, np.concatenate(ids)))
            done = pa.RecordBatch.from_pylist([{"part": part, "number": number, "name": name,
                                                "n_docs": len(n), "n_ids": int(n.sum())}])
            number += 1
            for kept in (keys, counts, ids):
                kept.clear()
            return done

        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, found, offsets in encoder(tokenizer).encode(batch.column(1)):
                keys.append(doc_ids[first:first + len(offsets) - 1])
                counts.append(np.diff(offsets) + 1)
                ids.append(np.insert(found, offsets[1:], end_id).astype(np.uint32))
                if sum(map(len, ids)) >= file_ids:
                    yield close()
        if keys:
            yield close()

    files = materialize(
        in_ranges(rows, "key", starts).select("key", "text")
        .mapInArrow(write, "part long, number long, name string, n_docs long, n_ids long"), "token-file-list")
    # Sums within a part, then over the parts, of which there are as many as write tasks.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before_part"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (files.withColumn("in_part", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
            .join(parts, "part")
            .select("name", "n_docs", "n_ids", (F.col("before_part") + F.col("in_part")).alias("start")))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Decode files and return one row per document, from the files alone.

    ``files`` is what :func:`write_token_files` returned.  Columns: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``,
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(read_file(folder, name))
                ends = np.cumsum(file.counts)
                begins = ends - file.counts
                raw = memoryview(file.ids().astype("<u4").tobytes())
                crcs = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, mask=file.doc_ids == NO_ID), pa.array(begins + start),
                     pa.array(file.counts), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.select("name", "start").repartition(ranges_for(files))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
