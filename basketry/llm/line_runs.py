"""Removal of line runs that already occurred, by hashed runs of a threshold length.

Every line gets an id, and prefix doubling names all blocks of 1, 2, 4, 8, ... lines from the names of their halves. Two
overlapping blocks then name a run of any length without reading its lines again. The length that matters is the
threshold: the fewest lines that hold `min_words` words. Of runs with equal names, all but the earliest are later copies.
Their stretches, overlapped, are exactly the maximal repeated runs; longer runs add no line to them. This takes the place
of a suffix array: no suffixes are sorted, and neither ranks nor common prefixes are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.blocks import covered_ranges, known_id
from basketry.llm.repeats import STRETCHES, later_copies, ranges_by_document, stretch_batch
from basketry.llm.rolling import mix

MIN_WORDS = 10


def block_names(ids: np.ndarray) -> list[np.ndarray]:
    """names[k][i] names lines i .. i + 2**k - 1; each level joins two names of the one before."""
    names = [ids]
    size = 1
    while 2 * size <= len(ids):
        last = names[-1]
        names.append(mix(mix(last[:-size]) + last[size:]))
        size *= 2
    return names


def run_names(names: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Name of lines start .. end - 1, from the two largest blocks that cover them."""
    length = end - start
    level = np.frexp(length.astype(np.float64))[1] - 1
    out = np.empty(len(start), np.uint64)
    for k in np.unique(level):
        at = level == k
        out[at] = mix(mix(names[k][start[at]]) + names[k][end[at] - (1 << k)] + length[at].astype(np.uint64))
    return out


def threshold_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """From each line on, and up to each line, the shortest run with `min_words` words."""
    total = np.append(0, np.cumsum(words))
    n = len(words)
    end = np.searchsorted(total, total[:-1] + min_words, "left")
    start = np.searchsorted(total, total[1:] - min_words, "right") - 1
    forward, backward = end <= n, start >= 0
    lines = np.arange(n)
    starts = np.concatenate([lines[forward], start[backward]])
    ends = np.concatenate([end[forward], lines[backward] + 1])
    pairs = np.unique(starts * (n + 1) + ends)
    return pairs // (n + 1), pairs % (n + 1)


def _runs(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text in zip(batch.column(0).to_numpy(), batch.column(1), strict=True):
                lines = text.as_py().encode().split(b"\n")
                words = np.fromiter((len(x.split()) for x in lines), np.int64, len(lines))
                if words.sum() < min_words:
                    continue
                ids = np.fromiter((xxhash.xxh3_64_intdigest(x) for x in lines), np.uint64, len(lines))
                start, end = threshold_runs(words, min_words)
                parts.append((run_names(block_names(ids), start, end), np.full(len(start), doc), start, end))
            if parts:
                yield stretch_batch(*(np.concatenate(x) for x in zip(*parts, strict=True)))

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its ranges of lines; the other columns pass through."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        texts, removed, counts = [], [], []
        for text, ranges in zip(batch.column(0), batch.column(1), strict=True):
            text, pairs = text.as_py(), []
            counts.append(text.count("\n") + 1)
            if ranges.is_valid:
                found, lines, rest, at = ranges.values, text.split("\n"), [], 0
                start, end = covered_ranges(found.field("start").to_numpy(), np.minimum(found.field("end").to_numpy(), len(lines)))
                pairs = [(a, b) for a, b in zip(start.tolist(), end.tolist(), strict=True) if a < b]
                for a, b in pairs:
                    rest += lines[at:a]
                    at = b
                text = "\n".join(rest + lines[at:])
            texts.append(text)
            removed.append([{"start": a, "end": b} for a, b in pairs])
        arrays = [pa.array(texts, pa.string()), pa.array(removed, kind), pa.array(counts, pa.int32()), batch.column(2)]
        yield pa.RecordBatch.from_arrays(arrays, names=["text", "removed", "n_lines", "row"])


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document (text, removed, n_lines, row): what is left without line runs seen before; `row` has other columns.

    A run is one or more whole lines, divided by line feeds, with `min_words` words or more in all. It goes where the
    same lines also stand in a document of smaller id, or earlier in the same one. `removed` lists ranges of line numbers
    (from 0, end exclusive) of the `n_lines` lines that the text had.

    NULL texts count as empty. Empty and short lines go only within a longer run. A NULL id sorts first. Rows that repeat
    an id are taken as one document: lines removed from one are removed from all, as far as each reaches.
    """
    text, doc = F.coalesce("text", F.lit("")).alias("text"), known_id("doc_id").alias("doc")
    ranges = ranges_by_document(later_copies(docs.select(doc, text).mapInArrow(_runs(min_words), STRETCHES)))
    rows = docs.select(doc, text, F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text")).alias("row"))
    joined = rows.join(ranges, "doc", "left").select("text", "ranges", "row")
    kinds = f"text string, removed array<struct<start:int,end:int>>, n_lines int, row {joined.schema['row'].dataType.simpleString()}"
    return joined.mapInArrow(_cut, kinds)
