"""Benchmark items inside training documents, by size-partitioned MinHash containment search.

A test item of thirty words hardly shows in the MinHash of a document of twenty thousand. So items are partitioned by
size, and for each partition documents are cut into blocks of that size. Three neighbouring blocks hold any passage as
long as an item of the partition, and are so short that an item inside them makes up a quarter or more of their
shingles. One equal minimum among the signature's then brings up the pair, and exact shingle containment decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.blocks import given_id, known_id, row_blocks
from basketry.llm.shingles import lower_bytes, shingle_hashes, word_hashes

SHINGLE = 5
CONTAINMENT = 0.8

#: Minima per signature. A pair at the threshold holds a quarter of a window's shingles: it is missed once in 10**6.
MINIMA = 48

#: Most item shingles that are sent to all tasks at once; larger item sets take several scans of the documents.
SHINGLES_AT_ONCE = 2_000_000

_PAIRS = "doc long, item long, n_shingles int, n_shared int"
_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _item_shingles(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = lower_bytes(batch.column(1))
            data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            found, cuts = shingle_hashes(*word_hashes(data, offsets), shingle)
            lists = pa.LargeListArray.from_arrays(cuts, found.view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["item", "shingles"])

    return run


class ItemIndex:
    """Items by size: for each power of two, the minima of the items that are as long, and whose they are."""

    def __init__(self, ids: list[int], shingles: list[np.ndarray]):
        self.ids = np.array(ids, np.int64)
        self.sets = [np.unique(x) for x in shingles]
        self.minima: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        level = np.array([len(x).bit_length() - 1 for x in shingles])
        for k in np.unique(level).tolist():
            rows = np.flatnonzero(level == k)
            signature = np.stack([(self.sets[i][:, None] * _FACTORS).min(axis=0) for i in rows])
            order = np.argsort(signature, axis=0)
            self.minima[k] = [(signature[order[:, f], f], rows[order[:, f]]) for f in range(MINIMA)]

    def candidates(self, found: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Pairs of row and item that share a minimum, each as row * number of items + item."""
        pairs = []
        for f in range(MINIMA):
            values, width, starts = found * _FACTORS[f], 1, cuts[:-1]
            for k, minima in self.minima.items():
                if 1 << k > width:  # blocks of this size, from those of the last
                    sizes = np.diff(np.append(starts, len(values)))
                    step = (1 << k) // width
                    blocks = -(-sizes // step)
                    ends = np.cumsum(blocks)
                    at = np.repeat(starts - step * (ends - blocks), blocks) + step * np.arange(ends[-1])
                    values, width, starts = np.minimum.reduceat(values, at), 1 << k, ends - blocks
                near = values.copy()
                near[:-1] = np.minimum(near[:-1], values[1:])
                near[:-2] = np.minimum(near[:-2], values[2:])
                known, whose = minima[f]
                low = np.searchsorted(known, near, "left")
                hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == near)
                if len(hit):
                    low, high = low[hit], np.searchsorted(known, near[hit], "right")
                    item = np.repeat(low - np.cumsum(np.append(0, (high - low)[:-1])), high - low) + np.arange((high - low).sum())
                    row = np.searchsorted(starts, hit, "right") - 1
                    pairs.append(np.repeat(row, high - low) * len(self.ids) + whose[item])
        return np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)


def _search(index, shingle: int, containment: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            docs = batch.column(0).to_numpy()
            data, offsets = lower_bytes(batch.column(1))
            for a, b in row_blocks(offsets):
                found, cuts = shingle_hashes(*word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]), shingle)
                rows = np.flatnonzero(np.diff(cuts))
                if not len(rows):
                    continue
                rest = np.append(cuts[:-1][rows], len(found))
                out, last, sorted_row = [], -1, None
                for pair in items.candidates(found, rest).tolist():
                    row, item = divmod(pair, len(items.ids))
                    if row != last:
                        last, sorted_row = row, np.sort(found[rest[row] : rest[row + 1]])
                    wanted = items.sets[item]
                    at = np.minimum(np.searchsorted(sorted_row, wanted), len(sorted_row) - 1)
                    shared = int((sorted_row[at] == wanted).sum())
                    if shared >= containment * len(wanted):
                        out.append((docs[a + rows[row]], items.ids[item], len(wanted), shared))
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
                    columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc", "item", "n_shingles", "n_shared"])

    return run


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = SHINGLE, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared, containment): items of which a document holds enough.

    `items` has item_id and text. Words are runs of letters and digits in lower case, and single characters in scripts
    without spaces between words, such as Chinese. An item's containment is the share of its distinct runs of `shingle`
    words that the document has too, wherever they stand. Items are looked up in the whole text of every document.

    Items and documents with fewer than `shingle` words have no shingles and match nothing, as do NULL texts. Every row
    of a repeated id is searched; equal findings are reported once.
    """
    spark = docs.sparkSession
    texts = docs.select(known_id("doc_id").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    wanted = items.select(known_id("item_id").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    wanted = wanted.mapInArrow(_item_shingles(shingle), "item long, shingles array<long>").where(F.size("shingles") > 0)
    total = wanted.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = -(-total // SHINGLES_AT_ONCE)
    found = []
    for i in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item", "shingles"), F.lit(blocks)) == i).collect()
        index = ItemIndex([x.item for x in part], [np.array(x.shingles, np.int64).view(np.uint64) for x in part])
        found.append(texts.mapInArrow(_search(spark.sparkContext.broadcast(index), shingle, containment), _PAIRS))
    pairs = reduce(DataFrame.union, found) if found else spark.createDataFrame([], _PAIRS)
    return pairs.distinct().select(
        given_id("doc").alias("doc_id"),
        given_id("item").alias("item_id"),
        "n_shingles",
        "n_shared",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
    )
