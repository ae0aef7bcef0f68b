"""Minimal perfect hash of a fixed set of 64-bit keys, looked up with numpy.

Keys that land alone in a bit array keep that bit; the others move on to the
next, smaller array.  A key's index is the number of bits before its own, so n
keys get the numbers 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

from polarity.llm.words import mix64

_ROOM = 2.0


class PerfectHash:
    """Index of each key in ``keys`` (distinct uint64); other keys get -1."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, used = keys, 0
        while len(left):
            size = int(len(left) * _ROOM) + 1
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append((alone, used + np.cumsum(alone) - 1))
            used += int(alone.sum())
            left = left[~alone[place]]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._index(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix64(keys + np.uint64(level * 0x632BE59BD9B4E019 & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)

    def _index(self, keys: np.ndarray) -> np.ndarray:
        index, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(keys[open_], level, len(alone))
            found = alone[place]
            index[open_[found]] = rank[place[found]]
            open_ = open_[~found]
        return index

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Indexes of ``keys``, -1 for those outside the set."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        index = self._index(keys)
        return np.where((index >= 0) & (self.keys[index] == keys), index, -1)
