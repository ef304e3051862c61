"""Locality-sensitive fingerprints of documents: quartiles of hashed byte triplets.

A window slides over the text's bytes; triplets taken from it are hashed into
buckets.  The digest holds, for every bucket, in which quarter of all bucket
counts its own count lies (two bits), and the text's length on a log scale.  Small
edits move few buckets, so two digests are compared bucket by bucket.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.llm.ordering import in_ranges_with_next, range_starts, ranges_for

BUCKETS = 512
WINDOW = 12
# Places of each triplet's bytes in the window: all triplets span the whole window.
TRIPLETS = ((0, 4, 11), (0, 6, 11), (0, 8, 11))
LENGTH_STEP = 1.25       # texts whose lengths differ by this factor are one step apart
LENGTH_WEIGHT = 24       # score of one step; a bucket's worst score is 6
MOST_STEPS = 16
WORST = 6 * BUCKETS + LENGTH_WEIGHT * MOST_STEPS

_TABLES = np.random.default_rng(7).integers(0, BUCKETS, (len(TRIPLETS), 3, 256)).astype(np.int16)
_COST = np.array([0, 1, 2, 6])  # opposite quarters count more than twice as much as neighbours


def digest(text: bytes) -> np.ndarray:
    """Quarter of each bucket (0 to 3), then the length step.  An empty text has all zeros."""
    data = np.frombuffer(b"\0" * (WINDOW - 1) + text, np.uint8)
    n = len(text)
    counts = np.zeros(BUCKETS, np.int64)
    for (i, j, k), (a, b, c) in zip(TRIPLETS, _TABLES):
        counts += np.bincount(a[data[i:i + n]] ^ b[data[j:j + n]] ^ c[data[k:k + n]], minlength=BUCKETS)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    step = round(math.log(n + 1, LENGTH_STEP))
    return np.append((counts > cuts[0]).astype(np.uint8) + (counts > cuts[1]) + (counts > cuts[2]), np.uint8(step))


def as_text(found: np.ndarray) -> str:
    """The digest as hexadecimal text: length step, then four buckets to a byte."""
    quarters = found[:-1].reshape(-1, 4)
    packed = quarters[:, 0] << 6 | quarters[:, 1] << 4 | quarters[:, 2] << 2 | quarters[:, 3]
    return bytes([int(found[-1])]).hex() + packed.astype(np.uint8).tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(bytes.fromhex(fingerprint), np.uint8)
    quarters = (raw[1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3
    return np.append(quarters.ravel(), raw[0])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, 0 for the largest difference there can be."""
    apart = np.abs(a.astype(np.int16) - b)
    return 1 - (int(_COST[apart[:-1]].sum()) + LENGTH_WEIGHT * min(int(apart[-1]), MOST_STEPS)) / WORST


def fingerprint_edits(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare neighbours.

    The edited text swaps the last quarter of the characters for as many (or all)
    from the start of the next document in ``key`` order; after the last comes the
    first.  A null text is empty; rows need distinct keys.  Columns: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.
    """
    lowest = F.lit(-(1 << 63))
    rows = documents.select(F.coalesce(F.col(key).cast("long"), lowest).alias("key"),
                            F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    starts = range_starts(rows, "key", ranges_for(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, found = batch.slice(at, 500), []
                for doc_id, here, guest in zip(*(column.to_pylist() for column in part.columns)):
                    own = digest(here.encode())
                    if last:
                        before, old, old_digest = last
                        keep = len(old) - len(old) // 4
                        edited = (old[:keep] + here[:len(old) // 4]).encode()
                        new = digest(edited)
                        found.append((before, len(old), hashlib.sha256(edited).hexdigest(), as_text(old_digest),
                                      as_text(new), likeness(old_digest, new), likeness(old_digest, own)))
                    last = None if guest else (doc_id, here, own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[i] for row in found], kind) for i, kind in enumerate(
                        [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2])],
                    ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    found = (in_ranges_with_next(rows, "key", starts).select("key", "text", "is_guest")
             .mapInArrow(run, "key long, n_chars long, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double"))
    return found.select(F.when(F.col("key") != lowest, F.col("key")).alias("doc_id"), *found.columns[1:])
