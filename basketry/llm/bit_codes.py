"""One-bit codes of rotated vectors, and inner products bounded from such codes alone.

A vector is turned by a fixed random rotation, and the signs of its components are its code. Its alignment, the product with
that code's direction, is stored beside it. What code and alignment leave over is coded again, a few times; the length of the
last rest is stored as well. A query's product with a code is a few bit counts. By Cauchy-Schwarz, the rest can add no more
than its length times that of the query, so the true product lies within a known interval, always.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Codes of each vector. One leaves 0.6 of its length over, each further one about 0.6 of that.
LEVELS = 5

_PLANES = 8

#: Share of both lengths that covers rounding in floating-point sums.
_ROUNDING = 1e-9


@lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def encode(vectors: np.ndarray, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, alignments, rests) of each row and level; codes take one word for every 64 dimensions."""
    rest = vectors @ rotation(vectors.shape[1])
    unit = 1 / np.sqrt(vectors.shape[1])
    codes, alignments, rests = [], [], []
    for _ in range(levels):
        signs = rest > 0
        alignment = np.abs(rest).sum(1) * unit
        rest = rest - np.where(signs, unit, -unit) * alignment[:, None]
        codes.append(_words(signs))
        alignments.append(alignment)
        rests.append(np.linalg.norm(rest, axis=1))
    return np.stack(codes, 1), np.stack(alignments, 1), np.stack(rests, 1)


class CodedQuery:
    """A query whose rotated components are rounded to eight bits, so that bit counts give its product with a code."""

    def __init__(self, vector: np.ndarray):
        turned = vector @ rotation(len(vector))
        self.length = float(np.linalg.norm(turned))
        self.low, high = turned.min(), turned.max()
        self.step = (high - self.low) / (2**_PLANES - 1) or 1.0
        rounded = np.rint((turned - self.low) / self.step).astype(np.uint8)
        self.planes = _words(rounded >> np.arange(_PLANES, dtype=np.uint8)[:, None] & 1)
        known = self.low + self.step * rounded
        self.total = known.sum()
        self.error = float(np.linalg.norm(turned - known))
        self.unit = 1 / np.sqrt(len(vector))

    def products(self, codes: np.ndarray) -> np.ndarray:
        """Products with the directions of codes, right to within `error`."""
        ones, weighed = np.zeros(len(codes), np.int32), np.zeros(len(codes), np.int32)
        for words, planes in zip(np.ascontiguousarray(codes.T), self.planes.T, strict=True):
            ones += np.bitwise_count(words)
            for bit, plane in enumerate(planes):
                weighed += np.left_shift(np.bitwise_count(words & plane), bit, dtype=np.int32)
        return (2 * (self.low * ones + self.step * weighed) - self.total) * self.unit

    def intervals(self, codes: np.ndarray, alignments: np.ndarray, rests: np.ndarray):
        """Yield (low, high) for each row's product, level by level; send back which rows to go on with."""
        rows = np.arange(len(codes))
        middle, blur = np.zeros(len(rows)), np.zeros(len(rows))
        for level in range(codes.shape[1]):
            along = self.products(codes[rows, level])
            middle = middle + alignments[rows, level] * along
            blur = blur + alignments[rows, level] * (self.error + _ROUNDING * self.length)
            across = np.sqrt(np.maximum(self.length**2 - np.maximum(np.abs(along) - self.error, 0) ** 2, 0))
            reach = rests[rows, level] * (across + _ROUNDING * self.length) + blur
            go_on = yield middle - reach, middle + reach
            rows, middle, blur = rows[go_on], middle[go_on], blur[go_on]
