"""Rolling hashes of byte strings and the content-chosen positions (minimizers) that equal windows share.

A window hash is a polynomial over random 64-bit byte codes, taken from a running sum, so all windows of a block of
text cost a few array operations however long they are. Two equal windows always hash alike, wherever they stand.
"""

from __future__ import annotations

import numpy as np

_SEED = 0x5EED
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(_SEED).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, grown by doubling and kept for the next block."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value, so that any part of them serves as a hash."""
    x = x ^ (x >> np.uint64(32))
    x *= _ODD
    x ^= x >> np.uint64(29)
    x *= _MIX
    x ^= x >> np.uint64(32)
    return x


class RollingHash:
    """Hashes of substrings of one block of bytes."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data] * _power_table(_BASE, n), out=self.total[1:])
        self.down = _power_table(_INVERSE, n + 1)

    def all_windows(self, width: int) -> np.ndarray:
        """Hash of data[i:i+width] for every i."""
        n = len(self.total) - width
        x = self.total[width:] - self.total[:n]
        x *= self.down[:n]
        return mix(x)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of data[start:end] for each pair; the length takes part."""
        return mix((self.total[end] - self.total[start]) * self.down[start] + (end - start).astype(np.uint64))


def leftmost_minima(values: np.ndarray, span: int) -> np.ndarray:
    """For every i, the position of the smallest of values[i:i+span], the leftmost of equal ones.

    Values are compared by their upper 40 bits; the position fills the lower 24, so a block holds at most 2**24 values.
    """
    if len(values) > 1 << 24:
        raise ValueError(f"{len(values)} values, but positions have only 24 bits")
    n = len(values) - span + 1
    low = np.uint64((1 << 24) - 1)
    rows = -(-len(values) // span)
    packed = np.full(rows * span, np.iinfo(np.uint64).max, np.uint64)
    packed[: len(values)] = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    grid = packed.reshape(rows, span)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(back[:n], ahead[span - 1 : span - 1 + n]) & low).astype(np.int64)
