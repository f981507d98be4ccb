"""Minimal perfect hashing: n known keys get the numbers 0 to n - 1, at about four bits a key.

Every key is dealt to one of twice as many cells as there are keys. Keys alone in
their cell stay there; the others are dealt anew on the next level, by another
hash. A key's number is how many cells are taken before its own. The keys are kept
in the order of their numbers, so that a key from outside is told from the others.
"""

from __future__ import annotations

import numpy as np

from .arrays import mix


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        """``keys``: distinct whole numbers that are not negative."""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rest, taken = keys.astype(np.uint64), 0
        while len(rest):
            words = 2 * len(rest) // 64 + 1
            cell = self._cells(rest, len(self.levels), words)
            alone = np.bincount(cell, minlength=words * 64) == 1
            packed = np.packbits(alone, bitorder="little").view(np.uint64)
            before = taken + np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((packed, before.astype(np.uint32)))
            taken += int(alone.sum())
            rest = rest[~alone[cell]]
        self.keys = np.zeros(len(keys), keys.dtype)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _cells(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(words * 64)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        rest, left = keys.astype(np.uint64), np.arange(len(keys))
        for level, (packed, before) in enumerate(self.levels):
            cell = self._cells(rest, level, len(packed))
            word, bit = cell >> 6, (cell & 63).astype(np.uint64)
            bits = packed[word] >> bit
            here = (bits & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(packed[word[here]] & ((np.uint64(1) << bit[here]) - np.uint64(1)))
            out[left[here]] = before[word[here]] + lower
            rest, left = rest[~here], left[~here]
        return out

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys that were not given at the start."""
        found = self._numbers(keys)
        return np.where((found >= 0) & (self.keys[found] == keys), found, -1) if len(self.keys) else found
