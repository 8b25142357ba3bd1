"""A minimal perfect hash over 64-bit keys, held in flat numpy arrays."""

from __future__ import annotations

import numpy as np

_WORD = np.uint64(64)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well mixed 64-bit hashes of uint64 keys."""
    with np.errstate(over="ignore"):
        h = keys + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Gives each of n distinct keys its own slot from 0 to n - 1.

    Every level is a bit array of twice as many bits as keys are left. A key
    that is alone on its bit takes it; the others go to the next level. A
    key's slot is the number of set bits before its own. About three bits are
    kept for each key, and a lookup reads one or two levels.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.starts = np.r_[0, np.cumsum(sizes)].astype(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct uint64."""
        levels, left = [], keys
        while len(left):
            words = -(-len(left) * 2 // 64)
            place = mixed(left, len(levels)) % np.uint64(words * 64)
            alone = np.bincount(place.astype(np.int64), minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[place.astype(np.int64)]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, "<u8"), np.array([len(level) for level in levels], "<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The keys' slots. A key that was not built in gets -1 or any slot; a
        fingerprint stored in the slot tells."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            place = mixed(keys[left], level) % np.uint64(size * _WORD)
            word, bit = (self.starts[level] + place // _WORD).astype(np.int64), place % _WORD
            own = self.bits[word]
            here = (own >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(own & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self.before[word] + below)[here]
            left = left[~here]
        return found
