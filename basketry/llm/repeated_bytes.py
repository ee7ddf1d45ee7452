"""Removal of byte strings that already occurred, by a depth-limited radix sort of suffixes.

Only suffixes through the first `width` bytes are told apart, in passes from the most significant digit:

1. The first digit is a 40-byte block. Of all suffixes, those at content-chosen positions (minimizers) are dealt out by
   it; equal windows choose equal positions, so a suffix alone in its digit rules out repeats for its whole stretch.
2. Suffixes that share a digit are told apart by the whole stretch of text in which their position was chosen. Later
   copies of an equal stretch are repeated throughout.
3. What remains, the edges of repeated passages, is sorted at every byte through `width` bytes. Equal groups are exactly
   the repeated windows, and all but the earliest member of each are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.blocks import bytes_of, covered_ranges, given_id, group_starts, known_id, later_in_batch, row_blocks
from basketry.llm.repeats import STRETCHES, is_later, later_copies, place_range, places, ranges_by_document, stretch_batch
from basketry.llm.rolling import RollingHash, leftmost_minima, mix
from basketry.sources.intermediate import kept

WIDTH = 100
DIGIT = 40

#: Longer texts are read in blocks of so many bytes that overlap by all but one byte of a window, so each window is whole
#: in exactly one of them. Minimizers can be chosen among 2**24 bytes at most.
LONGEST_BLOCK = 1 << 22

#: A digit that this many different stretches of one batch share is passed on by two of them only.
FREQUENT = 64

#: A stretch of window starts by its first and last; 0 for `stretch` says that its windows are to be told apart anyway.
_SUFFIXES = "digit long, stretch long, doc long, place long"
_RESULT = "doc long, n_bytes long, kept binary, removed array<struct<start:int,end:int>>"


def _chosen(data: np.ndarray, offsets: np.ndarray, width: int, digit: int) -> tuple[np.ndarray, ...]:
    """Stretches of window starts that choose the same position: digit, stretch name, row, first and last start."""
    hashed = RollingHash(data)
    digits = hashed.all_windows(digit)
    chosen = leftmost_minima(digits, width - digit + 1)
    sizes = np.diff(offsets)
    inside = np.zeros(len(chosen) + 1, np.int32)
    long_enough = sizes >= width
    np.add.at(inside, offsets[:-1][long_enough], 1)
    np.add.at(inside, offsets[1:][long_enough] - width + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    change = np.ones(len(chosen) + 1, bool)
    change[1:-1] = (chosen[1:] != chosen[:-1]) | ~inside[1:] | ~inside[:-1]
    first = np.flatnonzero(change[:-1] & inside)
    last = np.flatnonzero(change[1:] & inside)
    row = np.searchsorted(offsets, first, "right") - 1
    return digits[chosen[first]], hashed.between(first, last + width), row, first - offsets[row], last - offsets[row]


def _suffixes(width: int, digit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = bytes_of(batch.column(1))
            parts = []
            for a, b in row_blocks(offsets):
                for low in range(offsets[a], offsets[b] - width + 1, LONGEST_BLOCK - width + 1):
                    high = min(low + LONGEST_BLOCK, offsets[b])
                    digits, names, row, first, last = _chosen(data[low:high], np.clip(offsets[a : b + 1], low, high) - low, width, digit)
                    before = low - offsets[a]
                    parts.append((digits, names, ids[a:b][row], first + before, last + before))
            if not parts:
                continue
            digits, names, doc, first, last = (np.concatenate(x) for x in zip(*parts, strict=True))
            repeated = later_in_batch(names, doc, first)
            rest = np.flatnonzero(~repeated)
            rest = rest[np.lexsort((names[rest], digits[rest]))]
            heads = group_starts(digits[rest])
            sizes = np.diff(np.append(heads, len(rest)))
            order = np.arange(len(rest)) - np.repeat(heads, sizes)
            split = rest[(np.repeat(sizes, sizes) >= FREQUENT) & (order > 1)]
            decided = repeated.copy()
            decided[split] = True
            digits[decided] = mix(names[decided] + np.arange(decided.sum(), dtype=np.uint64))
            names[split] = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(digits.view(np.int64)), pa.array(names.view(np.int64)), pa.array(doc), places(first, last, repeated)],
                names=["digit", "stretch", "doc", "place"],
            )

    return run


def _edge_windows(width: int):
    """Every window that starts in the listed ranges (last start included), named by its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(2)))
            if not len(batch):
                continue
            ids = batch.column(0).to_numpy()
            data, offsets = bytes_of(batch.column(1))
            cuts = batch.column(2).offsets.to_numpy()
            low, high = (batch.column(2).values.field(x).to_numpy() for x in ("start", "end"))
            parts = []
            for row in range(len(batch)):
                text = data[offsets[row] : offsets[row + 1]]
                a, b = (x[cuts[row] : cuts[row + 1]].astype(np.int64) for x in (low, high + 1))
                near = b <= len(text) - width + 1  # rows that share an id may differ in length
                a, b = a[near], b[near]
                if not len(a):
                    continue
                starts = np.unique(np.repeat(a - np.cumsum(np.append(0, (b - a)[:-1])), b - a) + np.arange((b - a).sum()))
                parts.append((RollingHash(text).between(starts, starts + width), np.full(len(starts), ids[row]), starts))
            if parts:
                name, doc, start = (np.concatenate(x) for x in zip(*parts, strict=True))
                yield stretch_batch(name, doc, start, start + width)

    return run


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text outside its ranges."""
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        lists = batch.column(2)
        cuts = lists.offsets.to_numpy()
        low, high = (lists.values.field(x).to_numpy() for x in ("start", "end"))
        sizes, rest, removed = [], [], []
        for row, text in enumerate(texts):
            text = text.as_buffer()
            a, b = covered_ranges(low[cuts[row] : cuts[row + 1]], np.minimum(high[cuts[row] : cuts[row + 1]], text.size))
            a, b = a[a < b].tolist(), b[a < b].tolist()
            view = memoryview(text)
            sizes.append(text.size)
            rest.append(b"".join(view[x:y] for x, y in zip([0, *b], [*a, text.size], strict=True)))
            removed.append([{"start": x, "end": y} for x, y in zip(a, b, strict=True)])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(rest, pa.binary()), pa.array(removed, kind)], names=["doc", "n_bytes", "kept", "removed"]
        )


def remove_repeated_bytes(docs: DataFrame, width: int = WIDTH, digit: int = DIGIT) -> DataFrame:
    """Per document (doc_id, n_bytes, kept, removed): its UTF-8 text without bytes of strings seen before.

    A byte goes if it lies in a `width`-byte string that also starts earlier: in a document of smaller id, or earlier in
    the same one. Copies may overlap. They are judged on the texts as given, and none crosses documents. `removed` lists
    the maximal removed ranges (end exclusive); `kept` holds bytes, since a cut may split a character.

    NULL texts count as empty; texts shorter than `width` lose nothing. A NULL id sorts first. Rows that repeat an id are
    taken as one document: what is removed from one is removed from all, as far as each reaches.
    """
    texts = docs.select(known_id("doc_id").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    whole = Window.partitionBy("digit", "stretch")
    alike = Window.partitionBy("digit")
    found = kept(
        texts.mapInArrow(_suffixes(width, digit), _SUFFIXES)
        .repartition("digit")
        .withColumn("first", F.min(F.struct("doc", "place")).over(whole))
        .withColumn("several", F.min("stretch").over(alike) != F.max("stretch").over(alike))
        .withColumn("repeated", is_later(F.col("first")))
        .where(F.col("repeated") | F.col("several") | (F.col("stretch") == 0))
        .select("doc", place_range(F.col("place")).alias("range"), "repeated")
    )
    edges = ranges_by_document(found.where(~F.col("repeated")))
    windows = texts.join(edges, "doc", "left").mapInArrow(_edge_windows(width), STRETCHES)
    reach = F.struct(F.col("range.start").alias("start"), (F.col("range.end") + width).alias("end"))
    ranges = ranges_by_document(found.where("repeated").select("doc", reach.alias("range")).union(later_copies(windows)))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return (
        texts.join(ranges, "doc", "left")
        .select("doc", "text", F.coalesce("ranges", none).alias("ranges"))
        .mapInArrow(_without_ranges, _RESULT)
        .select(given_id("doc").alias("doc_id"), "n_bytes", "kept", "removed")
    )
