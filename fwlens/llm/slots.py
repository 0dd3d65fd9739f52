"""Minimal perfect hashing: every one of n distinct digests gets a number of its own below n."""

from __future__ import annotations

import numpy as np

from fwlens.llm.fingerprints import mixed


def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each key (two 64-bit numbers); other levels give other places."""
    return (mixed(keys[:, 0] ^ mixed(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)


class SlotTable:
    """Slots 0 .. n-1 for n distinct 128-bit keys, given as rows of two unsigned 64-bit numbers.

    Keys that are alone in their place take the next free slots. Those that
    collide go on to the next level, until all are placed. Each slot remembers
    its key, so a key that was never added is noticed.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, taken = keys, 0
        while len(left):
            size = 2 * len(left)
            place = places(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append(np.where(alone, taken + np.cumsum(alone) - 1, -1))
            left, taken = left[~alone[place]], taken + int(alone.sum())
        self.keys = np.zeros_like(keys)
        self.keys[self._find(keys)] = keys

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, slot_at in enumerate(self.levels):
            slots[left] = slot_at[places(keys[left], level, len(slot_at))]
            left = left[slots[left] < 0]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; fails if one of them is not in the table."""
        slots = self._find(keys)
        if len(keys) and ((slots < 0).any() or (self.keys[slots] != keys).any()):
            raise KeyError("a key is not in the table")
        return slots
