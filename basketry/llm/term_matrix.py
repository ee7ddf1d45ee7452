"""A sparse document-term matrix in compressed rows, with one numbering of words for the whole corpus.

Each task first codes the words of some dozens of megabytes of text by itself. The distinct words of such a segment are then
dealt into buckets by their hash, numbered bucket by bucket, and the numbers go back to the segment. Words travel in lists, never
as rows of their own, and no step holds more than a few segments or one bucket, however large the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.blocks import bytes_of, group_starts, row_blocks
from basketry.sources.intermediate import kept

#: Text in one shard of the matrix, and in one segment, whose shards share a numbering.
SHARD_BYTES = 1 << 22
SEGMENT_BYTES = 1 << 25

#: Buckets of words. A word's number is its bucket, shifted, and its place there.
BUCKETS = 1 << 12

_WORDS_AT_ONCE = 1 << 20
#: Shards are megabytes each, and Spark reads the rows of a Parquet row group at once.
_ROWS_IN_GROUP = 4


def _shard(rows: pa.Array, texts: pa.Array, known: defaultdict[str, int]) -> dict[str, pa.Array]:
    """Documents as compressed rows; `known` gives each word its code, and new words the next one."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    codes = np.fromiter(map(known.__getitem__, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))[coded.indices.to_numpy()]
    doc = np.repeat(np.arange(len(rows)), words.value_lengths().to_numpy())
    entries, counts = np.unique((doc << 32 | codes)[codes != known[""]], return_counts=True)
    starts = np.searchsorted(entries >> 32, np.arange(len(rows) + 1))
    numbers = {"starts": starts, "codes": entries & 0xFFFFFFFF, "counts": counts}
    return {"rows": rows} | {name: pa.array(x.astype(np.int32)) for name, x in numbers.items()}


def _coded(docs: DataFrame) -> DataFrame:
    """Shards with the codes that their segment gives its words, and further rows that list those words from `first` on."""
    numbers = ("starts", "codes", "counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(values: dict[str, pa.Array], first: int | None = None) -> pa.RecordBatch:
            given = {name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for name, x in values.items()}
            columns = [given.get(name, pa.nulls(1, kind)) for name, kind in kinds.items()]
            return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([first], pa.int32()), *columns], names=["number", "first", *kinds])

        def listed() -> Iterator[pa.RecordBatch]:
            words = list(known)
            for first in range(0, len(words), _WORDS_AT_ONCE):
                yield row({"words": pa.array(words[first : first + _WORDS_AT_ONCE], pa.string())}, first)

        segment, size, kinds, known = 0, 0, {}, defaultdict(count().__next__)
        for batch in batches:
            rows, texts = batch["row"], batch["text"]
            kinds = {"rows": pa.list_(rows.type)} | dict.fromkeys(numbers, pa.list_(pa.int32())) | {"words": pa.list_(pa.string())}
            _, offsets = bytes_of(texts)
            for a, b in row_blocks(offsets, SHARD_BYTES):
                yield row(_shard(rows.slice(a, b - a), texts.slice(a, b - a), known))
                size += int(offsets[b] - offsets[a])
                if size >= SEGMENT_BYTES:
                    yield from listed()
                    segment, size, known = segment + 1, 0, defaultdict(count().__next__)
        yield from listed()

    lists = {"rows": docs.schema["row"].dataType} | dict.fromkeys(numbers, T.IntegerType()) | {"words": T.StringType()}
    fields = [T.StructField("number", T.IntegerType()), T.StructField("first", T.IntegerType()), *(T.StructField(name, T.ArrayType(kind)) for name, kind in lists.items())]
    return docs.select("row", "text").mapInArrow(run, T.StructType(fields))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _dealt(listed: DataFrame) -> DataFrame:
    """The words of every segment by bucket, with the codes that the segment gave them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words = batch["words"][i].values.cast(pa.binary())
                if len(words):
                    hashes = np.fromiter(map(crc32, words.to_pylist()), np.uint32, len(words)) % BUCKETS
                    order = np.argsort(hashes, kind="stable")
                    heads = group_starts(hashes[order])
                    sizes = np.diff(np.append(heads, len(order)))
                    yield pa.RecordBatch.from_pydict({
                        "segment": pa.array(np.full(len(heads), batch["segment"][i].as_py())),
                        "bucket": pa.array(hashes[order[heads]].astype(np.int32)),
                        "codes": _lists((order + batch["first"][i].as_py()).astype(np.int32), sizes),
                        "words": pa.ListArray.from_arrays(pa.array(np.append(heads, len(order)), pa.int32()), words.take(pa.array(order))),
                    })

    return listed.select("segment", "first", "words").mapInArrow(run, "segment long, bucket int, codes array<int>, words array<binary>")


def _numbered(dealt: DataFrame) -> DataFrame:
    """(segment, codes, terms): the number of each word in place of the word, the same in every segment."""

    def numbers(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        bucket = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        places = bucket["words"].flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        terms = _lists(places + (bucket["bucket"][0].as_py() << 40), bucket["words"].value_lengths().to_numpy())
        return pa.RecordBatch.from_arrays([bucket["segment"], bucket["codes"], terms], names=["segment", "codes", "terms"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, parts = None, []
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            heads = group_starts(buckets)
            for a, b in zip(heads, np.append(heads[1:], len(buckets)), strict=True):
                if parts and buckets[a] != last:
                    yield numbers(parts)
                    parts = []
                last = buckets[a]
                parts.append(batch.slice(a, b - a))
        if parts:
            yield numbers(parts)

    alike = dealt.repartition("bucket").sortWithinPartitions("bucket")
    return alike.mapInArrow(run, "segment long, codes array<int>, terms array<long>")


def _with_terms(shards: pa.Table, numbers: pa.Table) -> pa.Table:
    """The shards of one segment with the numbers of their words in place of the segment's codes."""
    flat = lambda column: pc.list_flatten(column).to_numpy()
    codes = flat(numbers["codes"])
    terms = np.empty(len(codes), np.int64)
    terms[codes] = flat(numbers["terms"])
    sizes = pc.list_value_length(shards["codes"]).to_numpy()
    found = _lists(terms[flat(shards["codes"])], sizes)
    return pa.table({"rows": shards["rows"], "starts": shards["starts"], "terms": found, "counts": shards["counts"]})


def term_matrix(docs: DataFrame) -> DataFrame:
    """The words of all documents as shards of a sparse matrix, in compressed rows.

    `docs` holds `text` and `row`, a struct that stands for the document. A shard has its documents in `rows`; document i has
    the entries from starts[i] up to starts[i + 1] in `terms`, numbers of words that are the same in every shard, and in
    `counts`, how often the document holds each. Words are what stands between ASCII white space, exactly as written. NULL and
    empty texts are rows without entries. A shard holds about four megabytes of text, or one longer document.
    """
    coded = _coded(docs.withColumn("text", F.coalesce("text", F.lit(""))))
    segment = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("number")
    coded = kept(coded.select(segment.alias("segment"), *coded.columns[1:]), {"parquet.block.row.count.limit": _ROWS_IN_GROUP})
    shards = coded.where("rows is not null").select("segment", "rows", "starts", "codes", "counts")
    numbers = _numbered(_dealt(coded.where("words is not null")))
    fields = [shards.schema["rows"], shards.schema["starts"], T.StructField("terms", T.ArrayType(T.LongType())), shards.schema["counts"]]
    return shards.groupBy("segment").cogroup(numbers.groupBy("segment")).applyInArrow(_with_terms, T.StructType(fields))


def row_totals(matrix: DataFrame) -> DataFrame:
    """(row, n_words, n_terms): the sum and the number of entries of every row of the matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                starts = batch["starts"][i].values.to_numpy()
                sums = np.append(0, np.cumsum(batch["counts"][i].values.to_numpy(), dtype=np.int64))
                totals = [np.diff(sums[starts]), np.diff(starts).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([batch["rows"][i].values, *map(pa.array, totals)], names=["row", "n_words", "n_terms"])

    row = T.StructField("row", matrix.schema["rows"].dataType.elementType)
    totals = [T.StructField("n_words", T.LongType()), T.StructField("n_terms", T.LongType())]
    return matrix.select("rows", "starts", "counts").mapInArrow(run, T.StructType([row, *totals]))
