"""Numbered sets of 64-bit keys that tasks look up, stored as sorted files in the shared folder.

A key's number is its rank, so nothing but the keys is stored.  Tasks keep the keys in
memory while they are few enough and otherwise read one file after the other.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quotebook.llm.storage import open_folder
from quotebook.llm.worker_memory import kept
from quotebook.session import new_work_dir

FILE_KEYS = 1 << 22
KEPT_KEYS = 1 << 25     # 256 MB in a task


def save_keys(table: DataFrame, many: int, name: str) -> str:
    """Write ``table``, whose column ``key`` holds ``many`` distinct longs, in key order; return its folder."""
    folder = new_work_dir(table.sparkSession, name)
    table.repartitionByRange(max(1, -(-many // FILE_KEYS)), "key").sortWithinPartitions("key").write.parquet(folder)
    return folder


class SortedKeys:
    """The keys of a folder written by :func:`save_keys`."""

    def __init__(self, folder: str) -> None:
        from pyarrow import fs

        self.system, path = open_folder(folder)
        names = [f.path for f in self.system.get_file_info(fs.FileSelector(path)) if re.search(r"part-\d+[^/]*\.parquet$", f.path)]
        self.files = sorted(names, key=lambda name: int(re.findall(r"part-(\d+)", name)[-1]))
        self.kept: dict[str, np.ndarray] = {}
        self.room = KEPT_KEYS

    def _load(self, name: str) -> np.ndarray:
        if name in self.kept:
            return self.kept[name]
        with self.system.open_input_file(name) as file:
            keys = pq.read_table(file, columns=["key"]).column(0).to_numpy()
        if len(keys) <= self.room:
            self.kept[name], self.room = keys, self.room - len(keys)
        return keys

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of every key, -1 where it isn't in the set."""
        keys, found, before = keys.view(np.int64), np.full(len(keys), -1, np.int64), 0
        for name in self.files:
            stored = self._load(name)
            if len(stored):
                place = np.minimum(np.searchsorted(stored, keys), len(stored) - 1)
                found = np.where(stored[place] == keys, place + before, found)
            before += len(stored)
        return found


def sorted_keys(folder: str) -> SortedKeys:
    """The keys of ``folder``, opened once in this Python worker; only the last two folders are kept."""
    opened = kept("sorted keys", "folders", dict)
    if folder not in opened:
        while len(opened) > 1:
            del opened[next(iter(opened))]
        opened[folder] = SortedKeys(folder)
    return opened[folder]
