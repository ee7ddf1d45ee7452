"""Hashes of words and word shingles over whole columns of text, without a step per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.llm.blocks import bytes_of
from basketry.llm.rolling import RollingHash, mix

#: What divides words beyond ASCII, and letters of scripts that put no spaces between words: each is a word of its own.
_DIVIDER = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_OWN_WORD = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"

#: Bytes that words consist of: ASCII letters and digits, and every byte of other characters once dividers are spaces.
_WORD = np.array([chr(x).isalnum() or x >= 128 for x in range(256)])
_PLACE = np.uint64(0xD6E8FEB86659FD93)


def lower_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case, with a space wherever words part that ASCII alone would not part."""
    parted = pc.replace_substring_regex(pc.replace_substring_regex(column, _DIVIDER, " "), _OWN_WORD, r" \1 ")
    return bytes_of(pc.utf8_lower(parted))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the offsets that cut them into rows. `offsets` starts at 0."""
    inside = _WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    start, end = edges[:-1], edges[1:]
    word = inside[start]
    start, end = start[word], end[word]
    return RollingHash(data).between(start, end), np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words within a row, and the offsets that cut them into rows."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    total = words[:count].copy()
    for i in range(1, size):
        total *= _PLACE
        total += words[i : i + count]
    sizes = np.maximum(np.diff(offsets) - size + 1, 0)
    ends = np.cumsum(sizes)
    inside = np.repeat(offsets[:-1] - (ends - sizes), sizes) + np.arange(ends[-1])
    return mix(total[inside]), np.append(0, ends)
