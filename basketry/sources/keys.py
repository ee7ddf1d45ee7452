"""Key tables for lookups, built from a list held by the caller."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def key_table(spark: SparkSession, countries: Iterable[str | None]) -> DataFrame:
    """A one-column ``country`` table of the given keys, repeats and NULLs kept.

    Meant for short, hand-written key lists; key lists that live in a table
    are read with :func:`basketry.operators.lookup.country_key_table`.
    """
    return spark.createDataFrame([(c,) for c in countries], "country string")
