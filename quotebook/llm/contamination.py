"""Find benchmark passages in training documents with an FM-index per shard.

A shard is the words of some documents.  Words that no phrase holds can't be part of
an occurrence, so only runs of the phrases' words are indexed.  Phrases are searched
backwards, all at once, through the ranks of a wavelet matrix over the shard's
Burrows-Wheeler transform; sampled suffix positions say where they occur, and
overlapping occurrences merge into the spans to remove.

Phrases lie in files of bounded size in the shared work folder.  Tasks read them one
after another, so neither the driver nor a task holds the whole benchmark.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.llm.storage import own_name, read_file, write_file
from quotebook.llm.text_batches import map_texts, ragged_index, text_blocks, word_hashes
from quotebook.llm.worker_memory import kept
from quotebook.session import new_work_dir

WINDOW = 13                   # words of a phrase; a shorter item is one phrase
SHARD_BYTES = 1 << 20
PHRASE_FILE_BYTES = 8 << 20   # benchmark text whose phrases share a file
SAMPLE_EVERY = 8


class FmIndex:
    """Backward search over an array of symbols above 0."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0)      # the end sorts before everything
        n = len(text)
        order = self._suffix_array(text)
        self.transform = text[order - 1]
        top = int(text.max()) if n else 0
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        sampled = order % SAMPLE_EVERY == 0
        self.sampled, self.samples = sampled, order[sampled]
        self.sample_rank = np.cumsum(sampled) - 1
        # Wavelet matrix: one level a bit, from the highest; zeros move to the front.
        self.levels = []
        left = self.transform
        for shift in range(max(1, top.bit_length()) - 1, -1, -1):
            ones = (left >> shift & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((shift, zeros))
            left = np.concatenate([left[~ones], left[ones]])
        self.n = n

    @staticmethod
    def _suffix_array(text: np.ndarray) -> np.ndarray:
        """Sort by 1, 2, 4, ... symbols until all suffixes differ."""
        rank, step, n = text.astype(np.int64), 1, len(text)
        while True:
            after = np.zeros(n, np.int64)
            if step < n:
                after[:n - step] = rank[step:] + 1
            pair = rank * (max(int(after.max()), 0) + 1) + after
            order = np.argsort(pair, kind="stable")
            ranked = pair[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
            if rank[order[-1]] == n - 1:
                return order
            step *= 2

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        start, end = np.zeros_like(row), row
        for shift, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase number, place)`` of every occurrence; phrases are rows of equal length."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for at in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[which, at]
            known = symbol < len(self.first) - 1
            which, symbol, low, high = which[known], symbol[known], low[known], high[known]
            low = self.first[symbol] + self.rank(symbol, low)
            high = self.first[symbol] + self.rank(symbol, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        rows = ragged_index(low, high - low)
        return np.repeat(which, high - low), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places of the suffixes in the given rows: walk back to the next sampled one."""
        places, walking, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            here = self.sampled[rows]
            places[walking[here]] = self.samples[self.sample_rank[rows[here]]] + steps
            walking, rows, steps = walking[~here], rows[~here], steps + 1
            symbol = self.transform[rows]
            rows = self.first[symbol] + self.rank(symbol, rows)
        return places


class Phrases:
    """The distinct phrases of some benchmark items, grouped by length."""

    def __init__(self, names: list[str | None], words: np.ndarray, offsets: np.ndarray, window: int) -> None:
        self.names = names
        self.vocabulary = np.unique(words)
        symbols = np.searchsorted(self.vocabulary, words) + 2   # 1 parts the runs of a shard
        sizes = np.diff(offsets)
        self.groups = []
        for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
            items = np.flatnonzero(sizes >= window if length == window else sizes == length)
            many = sizes[items] - length + 1
            starts = ragged_index(offsets[items], many)
            rows, back = np.unique(symbols[starts[:, None] + np.arange(length)], axis=0, return_inverse=True)
            owned = np.unique(np.stack([back.ravel(), np.repeat(items, many)], 1), axis=0)
            bounds = np.searchsorted(owned[:, 0], np.arange(len(rows) + 1))
            self.groups.append((length, rows, owned[:, 1], bounds))


def _phrases(folder: str, name: str, window: int) -> Phrases:
    with np.load(io.BytesIO(read_file(folder, name))) as file:
        return Phrases(json.loads(file["names"].tobytes()), file["words"], file["offsets"], window)


def write_phrase_files(benchmark: DataFrame, folder: str, item: str = "item_id", text: str = "text") -> list[str]:
    """Write the items' words to files in ``folder``; returns the file names."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1), PHRASE_FILE_BYTES):
                words, bounds = word_hashes(data, offsets)
                names = json.dumps(batch.column(0).slice(first, len(bounds) - 1).to_pylist()).encode()
                out = io.BytesIO()
                np.savez(out, names=np.frombuffer(names, np.uint8), words=words, offsets=bounds)
                name = own_name(f"phrases-{part:06d}-{number:06d}.npz")
                write_file(folder, name, [out.getvalue()])
                number += 1
                yield pa.RecordBatch.from_pydict({"name": [name]})

    files = items.repartition(size // PHRASE_FILE_BYTES + 1).mapInArrow(write, "name string")
    return sorted(row.name for row in files.collect())


def find_passages(documents: DataFrame, benchmark: DataFrame, carry: list[str], window: int = WINDOW,
                  text: str = "text", item: str = "item_id", benchmark_text: str = "text") -> DataFrame:
    """Find every benchmark phrase of ``window`` words in every document.

    Words are compared in lower case; an item shorter than ``window`` is one phrase,
    and a null or empty text has no words.  Returns for each document ``row`` (the
    columns named by ``carry``), ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (distinct ids of the items found, sorted as strings; items without an
    id count towards ``n_hit`` only) and ``spans``, the merged occurrences as pairs of
    word numbers, end exclusive.
    """
    folder = new_work_dir(documents.sparkSession, "phrases")
    names = write_phrase_files(benchmark, folder, item, benchmark_text)

    def search(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        words, bounds = word_hashes(data, offsets)
        depth = np.zeros(len(words) + 1, np.int64)
        found: list[set[str]] = [set() for _ in range(len(offsets) - 1)]
        prepared = kept("benchmark phrases", "files", lambda: lru_cache(maxsize=2)(_phrases))
        for name in names:
            phrases = prepared(folder, name, window)
            if len(phrases.vocabulary):
                _search_shard(words, bounds, phrases, depth, found)
        hit = np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]])
        total = np.concatenate([[0], np.cumsum(hit[1:-1])])
        # A span ends where its document ends, even if the next one starts with a hit.
        edge = np.zeros(len(words) + 1, bool)
        edge[bounds] = True
        starts = np.flatnonzero(hit[1:] & (~hit[:-1] | edge))
        ends = np.flatnonzero(hit[:-1] & (~hit[1:] | edge))
        first = np.searchsorted(starts, bounds)
        base = np.repeat(bounds[:-1], np.diff(first))
        spans = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
        return [pa.array(np.diff(bounds)), pa.array(np.diff(total[bounds])),
                pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), spans)]

    return map_texts(documents, search, "n_words long, n_hit long, items array<string>, "
                     "spans array<struct<start:long,end:long>>", carry, text, SHARD_BYTES)


def _search_shard(words: np.ndarray, bounds: np.ndarray, phrases: Phrases,
                  depth: np.ndarray, found: list[set[str]]) -> None:
    """Add one phrase file's occurrences to ``depth`` (+1 at starts, -1 at ends) and ``found``."""
    place = np.minimum(np.searchsorted(phrases.vocabulary, words), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[place] == words
    # Runs of known words within one document that are long enough for a phrase.
    edge = np.zeros(len(words) + 1, bool)
    edge[bounds] = True
    padded = np.concatenate([[False], known, [False]])
    starts = np.flatnonzero(padded[1:] & (~padded[:-1] | edge))
    sizes = np.flatnonzero(padded[:-1] & (~padded[1:] | edge)) - starts
    long = sizes >= min(length for length, *_ in phrases.groups)
    starts, sizes = starts[long], sizes[long]
    if not len(starts):
        return
    # Each run is followed by a parting symbol, whose origin is never looked up.
    origin = ragged_index(starts, sizes + 1)
    symbols = np.ones(len(origin), np.int64)
    inside = np.ones(len(origin), bool)
    inside[np.cumsum(sizes + 1) - 1] = False
    symbols[inside] = place[origin[inside]] + 2
    index = FmIndex(symbols)
    for length, rows, owners, owner_bounds in phrases.groups:
        which, at = index.search(rows)
        if not len(which):
            continue
        at = origin[at]
        np.add.at(depth, at, 1)
        np.add.at(depth, at + length, -1)
        doc = np.searchsorted(bounds, at, side="right") - 1
        pairs = np.unique(np.stack([doc, which], 1), axis=0)
        many = np.diff(owner_bounds)[pairs[:, 1]]
        items = owners[ragged_index(owner_bounds[pairs[:, 1]], many)]
        for d, i in zip(np.repeat(pairs[:, 0], many).tolist(), items.tolist()):
            if phrases.names[i] is not None:
                found[d].add(phrases.names[i])


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """A document is contaminated if at least a twentieth of its words lie in benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, unchanged, with the same columns."""
    found = find_passages(documents, benchmark, documents.columns)
    return found.filter(~contaminated()).select("row.*")
