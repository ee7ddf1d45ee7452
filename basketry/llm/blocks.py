"""Shared steps of the text operators: ids that may be NULL, and reading Arrow batches in small blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands for a NULL id inside an operator, so that such rows still meet in joins; it sorts before all others.
NO_ID = -(1 << 63)

BLOCK_BYTES = 1 << 18


def known_id(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def given_id(column: str) -> Column:
    return F.when(F.col(column) != NO_ID, F.col(column))


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column without NULLs, and the offsets that cut them into rows."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive ranges of about `size` bytes; a longer row stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def group_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    if not len(values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def later_in_batch(name: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Marks rows whose name also stands at a smaller (doc, start) of the same batch.

    This is the map-side half of finding later copies: each batch passes on one row of a frequent name.
    """
    late = np.zeros(len(name), bool)
    order = np.argsort(name, kind="stable")
    heads = group_starts(name[order])
    sizes = np.diff(np.append(heads, len(order)))
    rows = order[np.repeat(sizes > 1, sizes)]
    if len(rows):
        rows = rows[np.lexsort((start[rows], doc[rows], name[rows]))]
        heads = group_starts(name[rows])
        sizes = np.diff(np.append(heads, len(rows)))
        first = rows[np.repeat(heads, sizes)]
        late[rows] = (doc[rows] != doc[first]) | (start[rows] != start[first])
    return late


def covered_ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching ranges."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
    return start[new], reach[np.append(new[1:], len(reach)) - 1]
