"""Pack documents into fixed-length training sequences by bulk-synchronous best fit.

Sizes are whole numbers up to the sequence length, so equal pieces and equal gaps
are handled as classes with counts.  Rounds run from the longest pieces to the
shortest: all pieces of one size are matched with the smallest gaps that hold them
(the successors in the sorted gaps), by rank where several ask for one gap; the gaps
shrink, and the next round begins.  The classes are bounded by the sequence length,
whatever the corpus holds; pieces themselves are ranked and placed where they lie.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebook.llm.text_batches import ragged_index
from quotebook.llm.tokens import encoder
from quotebook.operators.common import materialize

PIECES = "part int, nth long, doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of every length into sequences of ``capacity``.

    Returns runs ``(length, first rank, pieces, first sequence, pieces in each
    sequence, offset)``: the piece of rank ``first + i`` lies in sequence
    ``first sequence + i // each`` at ``offset + i % each * length``.
    """
    gaps: list[int] = []                          # ascending sizes of open gaps
    open_runs: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, how many)
    placed, sequences = [], 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in open_runs:
                bisect.insort(gaps, gap)
                open_runs[gap] = []
            open_runs[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, many = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap], gaps[at]
            else:
                gap, first, many = capacity, sequences, -(-left // (capacity // length))
                sequences += many
            each = gap // length
            taken = min(left, many * each)
            placed.append((length, rank, taken, first, each, capacity - gap))
            full, rest = divmod(taken, each)
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, bool(rest))
            leave(gap, first + full + bool(rest), many - full - bool(rest))
            rank, left = rank + taken, left - taken
    return placed


def document_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token counts and checksums of every document, cut into pieces of ``capacity`` ids.

    ``part`` and ``nth`` number the pieces of each length within each task's rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            doc_ids = batch.column(0)
            for first, ids, offsets in encoder(tokenizer).encode(batch.column(1)):
                sizes = np.diff(offsets) + 1
                raw = memoryview(np.insert(ids, offsets[1:], end_id).astype("<u4").tobytes())
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = ragged_index(np.zeros(len(sizes), np.int64), pieces)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                at = (np.cumsum(sizes) - sizes)[row] + start
                crcs = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                # Number equal lengths in order, going on from the batches before.
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), part, np.int32)), pa.array(nth),
                     doc_ids.slice(first, len(sizes)).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length), pa.array(crcs, pa.int64())],
                    ["part", "nth", "doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` ids.

    A document is its text's ids, none for a null text, followed by ``end_id``.
    Only documents longer than ``capacity`` are cut.  Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``, its place in the sequence.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    pieces = materialize(document_pieces(rows, tokenizer, end_id, capacity), "pieces")
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("many"))
    counts = {r.length: r.many for r in sizes.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    runs = np.array(best_fit(counts, capacity), np.int64).reshape(-1, 6)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    # Lengths lie in order, and ranks within them: one search finds a piece's run.
    bases = np.zeros(capacity + 2, np.int64)
    bases[1:] = np.cumsum(np.bincount(runs[:, 0], runs[:, 2], capacity + 1).astype(np.int64))
    run_starts = bases[runs[:, 0]] + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            run = runs[np.searchsorted(run_starts, bases[length] + rank, side="right") - 1]
            nth = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 3] + nth // run[:, 4]),
                 pa.array(run[:, 5] + nth % run[:, 4] * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("many").over(before), F.lit(0)).alias("before"))
    return (pieces.join(firsts, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
            .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                               "sequence_id long, offset long"))


def packed_sequences(documents: DataFrame, packed: DataFrame, tokenizer: str, end_id: int = 1,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """The sequences themselves: ``sequence_id`` and ``ids``, from :func:`pack_documents`' result.

    Document ids must be unique.  A sequence gathers no more than its capacity.
    """

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, length = (batch.column(i).to_numpy() for i in (1, 2))
            for first, ids, offsets in encoder(tokenizer).encode(batch.column(0)):
                ids = np.insert(ids, offsets[1:], end_id)
                begins = offsets[:-1] + np.arange(len(offsets) - 1)
                here = slice(first, first + len(begins))
                cut = [ids[a:a + n].astype(np.int32) for a, n in zip(begins + start[here], length[here])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, len(begins)) for i in (3, 4)), pa.array(cut, pa.list_(pa.int32()))],
                    ["sequence_id", "offset", "ids"])

    texts = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    cut = (packed.join(texts, "doc_id").select("text", "start", "length", "sequence_id", "offset")
           .mapInArrow(slices, "sequence_id long, offset long, ids array<int>"))
    return cut.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])).alias("ids"))
