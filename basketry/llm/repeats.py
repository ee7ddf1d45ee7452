"""Finding later copies: of equally named stretches of text, all but the earliest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.blocks import later_in_batch
from basketry.llm.rolling import mix

#: One row per stretch: its name (equal text, equal name), document and place. The place holds start and end in 32 bits
#: each, so places sort by start; the complement of that stands where an earlier copy is known already.
STRETCHES = "name long, doc long, place long"


def places(start: np.ndarray, end: np.ndarray, repeated: np.ndarray) -> pa.Array:
    place = (start.astype(np.int64) << 32) | end.astype(np.int64)
    return pa.array(np.where(repeated, ~place, place))


def place_range(place: Column) -> Column:
    """(start, end) of a place, known to be repeated or not."""
    place = F.when(place < 0, F.bitwise_not(place)).otherwise(place)
    return F.struct(F.shiftright(place, 32).cast("int").alias("start"), place.bitwiseAND(0x7FFFFFFF).cast("int").alias("end"))


def is_later(first: Column) -> Column:
    """Whether a stretch is a later copy, where `first` is the earliest (doc, place) of its name."""
    return (F.col("place") < 0) | (F.struct("doc", "place") > first)


def stretch_batch(name: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Rows of STRETCHES; those with an earlier copy in the batch get a name of their own and so spread evenly."""
    late = later_in_batch(name, doc, start)
    name = name.copy()
    name[late] = mix(name[late] + np.arange(late.sum(), dtype=np.uint64))
    return pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(doc), places(start, end, late)], names=["name", "doc", "place"])


def later_copies(stretches: DataFrame) -> DataFrame:
    """(doc, range) of every stretch that also stands in an earlier document, or earlier in its own.

    A name held by many documents costs one row per input batch here, however many rows hold it.
    """
    first = F.min(F.struct("doc", "place")).over(Window.partitionBy("name"))
    return stretches.withColumn("first", first).where(is_later(F.col("first"))).select("doc", place_range(F.col("place")).alias("range"))


def ranges_by_document(ranges: DataFrame) -> DataFrame:
    """One row per document with the list of its ranges; the list is no longer than the document."""
    return ranges.groupBy("doc").agg(F.collect_list("range").alias("ranges"))
