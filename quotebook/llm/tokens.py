"""Token ids of whole text columns, from a tokenizer file of the ``tokenizers`` library.

Most words of a corpus repeat.  Texts are cut where no token can reach across,
each distinct piece is encoded once by the library, and its ids are reused, so
the result equals encoding every whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from quotebook.llm.text_batches import ragged_index, span_hashes, text_blocks
from quotebook.llm.worker_memory import kept

_SPACE, _MARK, _LETTER, _OTHER = 1, 2, 4, 8
_KIND = np.zeros(256, np.uint8)
for _b in range(0x21, 0x7F):
    _KIND[_b] = _LETTER if chr(_b).isalpha() else _OTHER
for _c in " \n":
    _KIND[ord(_c)] = _SPACE
for _c in ".,":
    _KIND[ord(_c)] |= _MARK


class PieceEncoder:
    """Encodes text columns; keeps the ids of at most ``capacity`` distinct pieces.

    Tokens never span the place before a space or line break that follows a
    visible character, nor the place between a letter and a full stop or comma.
    The names of special tokens in a text get the ids that the library gives them.
    """

    def __init__(self, path: str, capacity: int = 1_000_000, slots: int = 1 << 20) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.capacity = capacity
        self.slots = slots
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(1, np.uint64)
        self.order = np.zeros(1, np.int64)
        self.sorted_keys = np.zeros(1, np.uint64)
        self.starts = np.zeros(1, np.int64)
        self.lengths = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.direct = np.zeros(self.slots, np.int32)

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = _KIND[data]
        # Latin letters with accents: two bytes, the first C3; D7 and F7 (x and :) are no letters.
        second = np.flatnonzero(data[:-1] == 0xC3) + 1
        kind[second] = np.where((data[second] == 0x97) | (data[second] == 0xB7), _OTHER, _LETTER)
        before, here = kind[:-1], kind[1:]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (((here & _SPACE) != 0) & ((before & (_LETTER | _OTHER)) != 0)
                     | ((here & _MARK) != 0) & ((before & _LETTER) != 0))
        cut[offsets] = True
        places = np.flatnonzero(cut)
        return places[:-1], places[1:]

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter((i for ids in lists for i in ids), np.uint32, int(lengths.sum()))
        at = len(self.ids) + np.cumsum(lengths) - lengths
        new = np.arange(len(self.keys), len(self.keys) + len(keys))
        self.keys = np.concatenate([self.keys, keys])
        self.starts = np.concatenate([self.starts, at])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.direct[(keys & np.uint64(self.slots - 1)).astype(np.int64)] = new
        # Both sides are sorted, so one merge keeps the index in order.
        place = np.searchsorted(self.sorted_keys, keys)
        self.sorted_keys = np.insert(self.sorted_keys, place, keys)
        self.order = np.insert(self.order, place, new)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Entry of each sorted key, 0 where there is none."""
        place = np.minimum(np.searchsorted(self.sorted_keys, keys), len(self.sorted_keys) - 1)
        return np.where(self.sorted_keys[place] == keys, self.order[place], 0)

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, id offsets per text)`` of one block of texts."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.keys) > self.capacity:
            self._clear()
        starts, ends = self._cut(data, offsets)
        keys = span_hashes(data, starts, ends)
        entry = self.direct[(keys & np.uint64(self.slots - 1)).astype(np.int64)].astype(np.int64)
        rest = np.flatnonzero(self.keys[entry] != keys)
        if len(rest):
            distinct, first, back = np.unique(keys[rest], return_index=True, return_inverse=True)
            found = self._find(distinct)
            new = np.flatnonzero(found == 0)
            if len(new):
                at = rest[first[new]]
                found[new] = np.arange(len(self.keys), len(self.keys) + len(new))
                self._learn(data, distinct[new], starts[at], ends[at])
            entry[rest] = found[back]
        lengths = self.lengths[entry]
        ids = self.ids[ragged_index(self.starts[entry], lengths)]
        counted = np.concatenate([[0], np.cumsum(lengths)])
        return ids, counted[np.searchsorted(starts, offsets)]

    def encode(self, column: pa.Array):
        """Yield ``(first row, ids, id offsets)`` for blocks of rows; a null text has no ids."""
        for first, data, offsets in text_blocks(column):
            yield first, *self.encode_block(data, offsets)


def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    return kept("token ids", path, lambda: PieceEncoder(path))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
