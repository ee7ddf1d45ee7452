"""Telling the stored rows that load rows cannot concern from those they may, without shuffling either."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schema import KEY_COLUMNS

# 16 MB of bits. More keys than that make more rows pass as touched, which costs time but changes no result.
_BITS = 2**27


def _mark() -> Column:
    return F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(_BITS))


def _may_be_in(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """``stored`` with ``__touched``: false only where the row's key is surely not among ``keys``."""
    marks = keys.select(_mark().alias("m")).groupBy(F.bitmap_bucket_number("m").alias("__bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("m")).alias("__bits"))
    place = F.bitmap_bit_position(_mark())
    byte = F.conv(F.hex(F.substring("__bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = stored.withColumn("__bucket", F.bitmap_bucket_number(_mark())).join(F.broadcast(marks), "__bucket", "left")
    return found.select(*stored.columns, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)).alias("__touched"))


def rows_with_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored rows whose (country, id) is among ``keys``; only they, and few others, are shuffled."""
    candidates = _may_be_in(stored, keys).where("__touched").drop("__touched")
    return candidates.join(keys.select(*KEY_COLUMNS), KEY_COLUMNS, "left_semi").select(*stored.columns)


def parts_without_keys(stored: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored rows whose (country, id) is not among ``keys``: a few that were shuffled, and all others, which were not."""
    marked = _may_be_in(stored, keys)
    candidates = marked.where("__touched").drop("__touched")
    shuffled = candidates.join(keys.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti").select(*stored.columns)
    return shuffled, marked.where("not __touched").drop("__touched")


def rows_without_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored rows whose (country, id) is not among ``keys``; nearly all stay where they were read."""
    shuffled, unmoved = parts_without_keys(stored, keys)
    return shuffled.unionByName(unmoved)
