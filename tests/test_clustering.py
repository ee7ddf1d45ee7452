"""Tables laid out for filters on several columns."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from basketry.sources.clustering import curve_position
from basketry.sources.tables import read_user_history

SMALL_FILES = {"maxRecordsPerFile": "200"}


def _row_groups_read(table: str, column: str, low: int, high: int) -> float:
    """Share of row groups whose range of ``column`` meets the filter's, by the statistics in the files."""
    met = []
    for path in glob.glob(f"{table}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        at = meta.schema.names.index(column)
        for i in range(meta.num_row_groups):
            stats = meta.row_group(i).column(at).statistics
            met.append(stats.has_min_max and stats.min <= high and stats.max >= low)
    assert len(met) > 40
    return sum(met) / len(met)


def test_places_follow_every_column(spark):
    grid = spark.range(64).select((F.col("id") % 8).alias("a"), F.floor(F.col("id") / 8).alias("b"))
    places = {(r.a, r.b): r.place for r in grid.withColumn("place", curve_position(grid, ["a", "b"], 3)).collect()}
    assert sorted(places.values()) == list(range(64))
    assert {k for k, place in places.items() if place < 16} == {(a, b) for a in range(4) for b in range(4)}


def test_missing_and_equal_values_have_a_place(spark):
    rows = spark.createDataFrame([(None, 5), (None, 5), (3, 5)], "a int, b int")
    assert {r.place for r in rows.select(curve_position(rows, ["a", "b"]).alias("place")).collect()} != {None}
    assert rows.limit(0).select(curve_position(rows.limit(0), ["a", "b"])).count() == 0
