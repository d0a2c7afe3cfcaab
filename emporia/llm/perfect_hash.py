"""Minimal perfect hashing of 64-bit keys, for keyed access to stored entries.

Keys are hashed into a bit array twice their number; those that land alone
keep their place, the others go on to a smaller array, until none is left. A
key's number is the count of set bits before its own, so n keys get the
numbers 0 to n - 1. A lookup reads a few bits, however many keys there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emporia.llm.words import mix


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ mix(np.full(1, level + 1, dtype=np.uint64))) % np.uint64(size)).astype(np.int64)


def key_print(keys: np.ndarray) -> np.ndarray:
    """A 32-bit fingerprint per key, which tells strangers from stored keys."""
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    """``sizes`` are the bit counts of the levels, ``bits`` all levels' bits."""

    sizes: list[int]
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct keys."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = _place(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little"))
            left = left[~alone[at]]
        return cls(sizes, np.concatenate(levels) if levels else np.empty(0, np.uint8))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 or any number for a key that was not built in."""
        before = np.r_[0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)]
        found, open_, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _place(keys[open_], level, size) + base
            byte, bit = self.bits[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 == 1
            lower = np.bitwise_count(byte & ((1 << bit.astype(np.uint16)) - 1).astype(np.uint8))
            found[open_[hit]] = (before[at >> 3] + lower)[hit]
            open_, base = open_[~hit], base + size
        return found
