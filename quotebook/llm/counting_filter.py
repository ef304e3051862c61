"""Counting quotient filters: exact, compact counts of packed keys that merge across tasks.

A key of ``bits`` bits is permuted by an invertible mixing of its bits, so permuted keys
spread evenly over their range.  The leading bits, the quotient, say where an entry
stands; only the rest, the full remainder, is stored with its count.  No two keys share
an entry, and every key can be read back.  Entries stand in order of their permuted
keys, so filters of different tasks merge like sorted runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

QUOTIENT_BITS = 16
_ODD = 0x9E3779B97F4A7C15
_WIDE = 255     # counts from here on are stored apart

Filter = tuple[int, bytes, bytes, bytes, bytes]
FILTER_COLUMNS = "part int, runs binary, remainders binary, counts binary, wide binary"


def add_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts (1 each unless given)."""
    order = np.argsort(keys, kind="stable") if counts is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[firsts], np.diff(np.append(firsts, len(keys)))
    return keys[firsts], np.add.reduceat(counts[order], firsts) if len(keys) else counts


class KeySpace:
    """Keys of at most ``bits`` bits (up to 64), dealt into ``parts`` by their quotients."""

    def __init__(self, bits: int, parts: int) -> None:
        if not 0 < bits <= 64:
            raise ValueError("a key has 1 to 64 bits")
        self.bits, self.mask = max(bits, QUOTIENT_BITS), np.uint64((1 << max(bits, QUOTIENT_BITS)) - 1)
        self.half = np.uint64((self.bits + 1) // 2)
        self.remainder_bits = self.bits - QUOTIENT_BITS
        self.width = -(-self.remainder_bits // 8)
        # First quotient of each part.
        self.firsts = np.arange(parts + 1) * (1 << QUOTIENT_BITS) // parts

    def permute(self, keys: np.ndarray) -> np.ndarray:
        keys = keys * np.uint64(_ODD) & self.mask
        return (keys ^ keys >> self.half) * np.uint64(_ODD) & self.mask

    def invert(self, keys: np.ndarray) -> np.ndarray:
        back = np.uint64(pow(_ODD, -1, 1 << 64))
        keys = keys * back & self.mask
        return (keys ^ keys >> self.half) * back & self.mask

    def pack(self, permuted: np.ndarray, counts: np.ndarray) -> Iterator[Filter]:
        """Filters, one for each part that has entries, from distinct permuted keys in order."""
        quotients = (permuted >> np.uint64(self.remainder_bits)).astype(np.int64)
        bounds = np.searchsorted(quotients, self.firsts)
        remainders = permuted & np.uint64((1 << self.remainder_bits) - 1)
        remainders = remainders.astype("<u8").view(np.uint8).reshape(-1, 8)
        small = np.minimum(counts, _WIDE).astype(np.uint8)
        for part in np.flatnonzero(np.diff(bounds)).tolist():
            here = slice(bounds[part], bounds[part + 1])
            first, last = self.firsts[part], self.firsts[part + 1]
            runs = np.bincount(quotients[here] - first, minlength=last - first).astype("<u4")
            wide = counts[here][small[here] == _WIDE].astype("<i8")
            yield (part, runs.tobytes(), remainders[here, :self.width].tobytes(), small[here].tobytes(), wide.tobytes())

    def unpack(self, packed: Filter) -> tuple[np.ndarray, np.ndarray]:
        """Permuted keys, in order, and counts of one filter."""
        part, runs, remainders, small, wide = packed
        runs = np.frombuffer(runs, "<u4")
        counts = np.frombuffer(small, np.uint8).astype(np.int64)
        counts[counts == _WIDE] = np.frombuffer(wide, "<i8")
        keys = np.zeros((len(counts), 8), np.uint8)
        keys[:, :self.width] = np.frombuffer(remainders, np.uint8).reshape(len(counts), self.width)
        quotients = np.repeat(np.arange(len(runs), dtype=np.uint64) + np.uint64(self.firsts[part]), runs)
        return keys.view("<u8").ravel() | quotients << np.uint64(self.remainder_bits), counts


class Counter:
    """Collects permuted keys of a task and gives out filters when it is full."""

    def __init__(self, space: KeySpace, capacity: int = 1 << 22) -> None:
        self.space, self.capacity = space, capacity
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting, self.many = [], 0

    def _settle(self) -> None:
        new, counts = add_up(np.concatenate([*self.waiting, np.zeros(0, np.uint64)]))
        self.keys, self.counts = add_up(np.concatenate([self.keys, new]), np.concatenate([self.counts, counts]))
        self.waiting, self.many = [], 0

    def add(self, keys: np.ndarray) -> Iterator[Filter]:
        self.waiting.append(self.space.permute(keys))
        self.many += len(keys)
        if self.many >= self.capacity // 2:
            self._settle()
            if len(self.keys) >= self.capacity // 2:
                yield from self.flush()

    def flush(self) -> Iterator[Filter]:
        self._settle()
        yield from self.space.pack(self.keys, self.counts)
        self.keys, self.counts = self.keys[:0], self.counts[:0]


def merge(space: KeySpace, filters: Iterator[Filter], most: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and their total counts, from the filters of many tasks, sorted by part; one part at a time."""
    part, keys, counts, many = None, [], [], 0
    for packed in filters:
        if packed[0] != part and keys:
            total = add_up(np.concatenate(keys), np.concatenate(counts))
            yield space.invert(total[0]), total[1]
            keys, counts, many = [], [], 0
        part = packed[0]
        new = space.unpack(packed)
        keys.append(new[0])
        counts.append(new[1])
        many += len(new[0])
        if many > most:  # what is held grows with the distinct keys, not with the tasks
            total = add_up(np.concatenate(keys), np.concatenate(counts))
            keys, counts = [total[0]], [total[1]]
            many = 0
    if keys:
        total = add_up(np.concatenate(keys), np.concatenate(counts))
        yield space.invert(total[0]), total[1]
