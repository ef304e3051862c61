"""Quality score of documents: an additive model of binned text features and feature pairs.

Shallow trees are boosted in turn on one feature at a time, then on pairs, and summed
into one lookup table per feature and pair.  A score is the sum of one entry from each
table, looked up for all documents of a block at once, and every table can be read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebook.llm.text_batches import map_texts, mix, span_hashes, word_spans
from quotebook.llm.worker_memory import start_operator

TRAINING_ROWS = 40_000       # labelled documents that the model is fitted on, at most
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 120, 60, 10
RATE = 0.15
ACCEPT = 0.3                 # scores from here on count as good quality

_KINDS = {"capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "stops": ".,;:'?", "shouts": "!",
          "symbols": "#$%&*+=<>|\\/^_~{}[]@", "spaces": " \t", "lines": "\n"}
_CLASS = np.zeros(256, np.uint8)
for _n, _chars in enumerate(_KINDS.values(), 1):
    _CLASS[[ord(c) for c in _chars]] = _n
_CLASS[128:] = len(_KINDS) + 1

FEATURES = ["log_bytes", *_KINDS, "beyond_ascii", "word_length", "long_words", "distinct_words", "top_word",
            "repeated_next", "words_a_line", "distinct_lines"]


def _distinct(keys: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each row, and how often its most frequent one occurs."""
    ranked = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (keys >> np.uint64(24)))
    firsts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, np.int64)
    of = (ranked[firsts] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(n)
    np.maximum.at(most, of, np.diff(np.append(firsts, len(ranked))))
    return np.bincount(of, minlength=n), most


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES` for each text; all zeros but for the shares of an empty one."""
    n, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    kinds = np.bincount(row * 16 + _CLASS[data], minlength=16 * n).reshape(n, 16)[:, 1:len(_KINDS) + 2]
    folded, starts, ends, bounds = word_spans(data, offsets)
    words = np.diff(bounds)
    of, hashes, length = np.repeat(np.arange(n), words), span_hashes(folded, starts, ends), ends - starts
    distinct, top = _distinct(hashes, of, n)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])) + 1
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    line_of = np.searchsorted(offsets, breaks[:-1], side="right") - 1
    lines = np.bincount(line_of, minlength=n)[:n]
    distinct_lines, _ = _distinct(mix(span_hashes(data, breaks[:-1], breaks[1:])), line_of, n)
    some, any_words = np.maximum(size, 1)[:, None], np.maximum(words, 1)
    return np.column_stack([
        np.log1p(size), kinds / some, np.bincount(of, length, n) / any_words, np.bincount(of[length > 14], minlength=n) / any_words,
        distinct / any_words, top / any_words, np.bincount(of[same], minlength=n) / any_words,
        words / np.maximum(lines, 1), distinct_lines / np.maximum(lines, 1)]).astype(np.float32)


@dataclass
class QualityModel:
    """Cuts that bin each feature, and what each bin, and each pair of coarse bins, adds to the score."""

    base: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS)))
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: np.ndarray = field(default_factory=lambda: np.zeros((0, PAIR_BINS, PAIR_BINS)))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of features."""
        total = np.full(len(features), self.base)
        for table, binned in zip(self.tables, _binned(features, self.cuts)):
            total += table[binned]
        coarse = _binned(features, self.pair_cuts)
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _cuts(features: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in features.T]


def _binned(features: np.ndarray, cuts: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(c, features[:, i], side="right") for i, c in enumerate(cuts)]


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + 1)


def _tree(gradient: np.ndarray, weight: np.ndarray, splits: int = 2) -> np.ndarray:
    """Step of a tree with at most ``splits + 1`` leaves over the bins of one feature."""
    edges = [0, len(gradient)]
    g, w = (np.concatenate([[0], np.cumsum(x)]) for x in (gradient, weight))
    for _ in range(splits):
        best = (1e-9, 0)
        for a, b in zip(edges, edges[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                gains = (_gain(g[at] - g[a], w[at] - w[a]) + _gain(g[b] - g[at], w[b] - w[at]) - _gain(g[b] - g[a], w[b] - w[a]))
                best = max(best, (float(gains.max()), int(at[gains.argmax()])))
        if not best[1]:
            break
        edges = sorted({*edges, best[1]})
    leaf = [(g[b] - g[a]) / (w[b] - w[a] + 1) for a, b in zip(edges, edges[1:])]
    return np.repeat(leaf, np.diff(edges))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and step of the best tree that cuts each feature of a pair once."""
    g, w = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (gradient, weight))

    def quarters(x: np.ndarray) -> np.ndarray:
        low, left, top = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1]
        return np.stack([low, left - low, top - low, x[-1, -1] - left - top + low])

    values, sizes = quarters(g), quarters(w)
    gains = _gain(values, sizes).sum(0) - _gain(g[-1, -1], w[-1, -1])
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    a, b, c, d = values[:, i, j] / (sizes[:, i, j] + 1)
    step = np.full(gradient.shape, d)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1] = a, b, c
    return float(gains[i, j]), step


def fit(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost the tables on features and labels of 0 or 1; without rows every score is 0.5."""
    good = float(labels.sum())
    model = QualityModel(base=float(np.log((good + 1) / (len(labels) - good + 1))))
    if not 0 < good < len(labels):
        return model
    model.cuts, model.pair_cuts = _cuts(features, BINS), _cuts(features, PAIR_BINS)
    model.tables = np.zeros((len(model.cuts), BINS))
    fine, coarse = _binned(features, model.cuts), _binned(features, model.pair_cuts)
    total = np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, bins in enumerate(fine):
            gradient, weight = (np.bincount(bins, x, BINS) for x in slopes())
            step = RATE * _tree(gradient, weight)
            model.tables[i] += step
            total += step[bins]

    def pair_sums(i: int, j: int) -> list[np.ndarray]:
        both = coarse[i] * PAIR_BINS + coarse[j]
        return [np.bincount(both, x, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for x in slopes()]

    # The pairs that could still improve the fit most.
    gains = {pair: _pair_tree(*pair_sums(*pair))[0] for pair in combinations(range(len(fine)), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for n, (i, j) in enumerate(model.pairs):
            step = RATE * _pair_tree(*pair_sums(i, j))[1]
            model.pair_tables[n] += step
            total += step[coarse[i], coarse[j]]
    return model


def is_held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never used for fitting."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, label: str = "quality",
                key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit a model on at most ``rows`` labelled documents, chosen by the hash of their ids.

    Held-out documents and labels that are null are never used.
    """
    known = labels.select(F.col(key).alias("labelled"), F.col(label).cast("int").alias("label")).filter(
        F.col("label").isNotNull() & F.col("labelled").isNotNull() & ~is_held_out("labelled"))
    chosen = known.orderBy(F.xxhash64("labelled"), "labelled").limit(rows)   # bounded, so it can be broadcast
    joined = documents.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("labelled"))

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.array(list(text_features(data, offsets)), pa.list_(pa.float32()))]

    found = map_texts(joined, compute, "features array<float>", ["labelled", "label"], text).select(
        "row.labelled", "row.label", "features").toPandas().sort_values("labelled", kind="stable")
    features = np.stack(found["features"]) if len(found) else np.zeros((0, len(FEATURES)), np.float32)
    return fit(features, found["label"].to_numpy(np.float64))


def score_quality(documents: DataFrame, model: QualityModel, carry: list[str], text: str = "text") -> DataFrame:
    """``row`` (the columns named by ``carry``) and ``score``, 0 to 1, for every document; a null text is empty."""
    def score(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        start_operator("quality")
        return [pa.array(model.score(text_features(data, offsets)))]

    return map_texts(documents, score, "score double", carry, text)


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least :data:`ACCEPT`, unchanged, by a model fitted on those with labels."""
    scored = score_quality(documents, fit_quality(documents, labels), documents.columns)
    return scored.filter(F.col("score") >= ACCEPT).select("row.*")
