"""Minimal perfect hashing of distinct 64-bit keys: n keys get the places 0 to n - 1."""

from __future__ import annotations

import numpy as np


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A hash function without collisions among the keys it was built for.

    Every level has a row of cells. A key that is alone in its cell stays there;
    the others go on to the next, smaller level. A key's place is the number of
    taken cells before its own. A key that was not built in gets any place or -1,
    so callers compare the key that they keep at the place."""

    def __init__(self, taken: list[np.ndarray]):
        self.taken, self.places, before = taken, [], 0
        for cells in taken:
            ranks = np.cumsum(cells, dtype=np.int32) + np.int32(before - 1)
            self.places.append(np.where(cells, ranks, np.int32(-1)))
            before += int(cells.sum())

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The function for distinct ``keys``; none are needed."""
        taken: list[np.ndarray] = []
        while len(keys):
            cells = _mixed(keys, len(taken)) % np.uint64(2 * len(keys))
            alone = np.bincount(cells.astype(np.int64), minlength=2 * len(keys)) == 1
            taken.append(alone)
            keys = keys[~alone[cells]]
        return cls(taken)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int32)
        open_ = np.arange(len(keys))
        for level, places in enumerate(self.places):
            if not len(open_):
                break
            found[open_] = places[_mixed(keys[open_], level) % np.uint64(len(places))]
            open_ = open_[found[open_] < 0]
        return found
