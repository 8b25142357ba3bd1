"""Sorted numpy arrays of keys with their counts and values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def looked_up(files: Sequence[Sequence[np.ndarray]], wanted: np.ndarray, values: int) -> np.ndarray:
    """Values of keys in files of (sorted keys, ``values`` arrays), 0 where there is none.

    The first row of the result is the key's place over all files, from 1;
    the others are its values, added up where several files have the key.
    """
    keys, back = np.unique(wanted, return_inverse=True)
    found, offset = np.zeros((values + 1, len(keys)), np.int64), 1
    for own, *columns in files:
        if len(own):
            low, high = np.searchsorted(keys, own[0]), np.searchsorted(keys, own[-1], "right")
            at = np.searchsorted(own, keys[low:high])
            hit = np.flatnonzero(own[at] == keys[low:high])
            found[0, low + hit] = at[hit] + offset
            for row, value in zip(found[1:], columns):
                row[low + hit] += value[at[hit]]
        offset += len(own)
    return found[:, back]


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with their counts added up."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def packed(numbers: np.ndarray, rising: bool = False) -> bytes:
    """64-bit integers byte by byte, so that compression finds the zeros; rising ones as differences."""
    numbers = np.diff(numbers, prepend=numbers.dtype.type(0)) if rising else numbers
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes, rising: bool = False) -> np.ndarray:
    numbers = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()
    return np.cumsum(numbers, dtype=np.uint64) if rising else numbers
