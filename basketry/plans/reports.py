"""The two analytics reports over five countries, with their progress log.

Both read the stored table, log what an operator checks by eye (row counts
and first rows in (country, id) order), then return the per-country result.
Counts on Parquet read no column data; first rows are planned as a top-n per
task, never a full sort.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import lookup, select, spenders
from basketry.sources.tables import read_country_names, read_user_history

log = logging.getLogger("basketry.reports")


def _first(df: DataFrame, n: int) -> list:
    return df.orderBy(F.col("country").asc_nulls_first(), F.col("id").asc_nulls_first()).limit(n).collect()


def five_country_spender_report(
    spark: SparkSession, data_dir: str, countries: list[str] | None = None
) -> DataFrame:
    """Per listed country: the top and the bottom spender, with totals.

    Logs the table's row count, India's first three (username, purchases),
    the five-country slice's row count, and the row count and first ten rows
    of the table joined to every listed country name.
    """
    users = read_user_history(spark, data_dir)
    log.info("user rows: %d", users.count())
    india = select.filter_country_equals(users, select.DEFAULT_COUNTRY)
    for row in _first(india, 3):
        log.info("India user: %s %s", row["username"], row["purchases"])
    sliced = select.filter_country_in(users, countries)
    log.info("five-country rows: %d", sliced.count())
    joined = lookup.lookup_join(users, read_country_names(spark, data_dir).select("country"))
    log.info("rows joined to all country names: %d", joined.count())
    for row in _first(joined, 10):
        log.info("joined row: %s", row.asDict())
    return spenders.spender_report(sliced)


def five_country_total_extremes(
    spark: SparkSession, data_dir: str, countries: list[str] | None = None
) -> DataFrame:
    """Per listed country: the largest and the smallest user total.

    The table is bound to the declared record type (failing on a missing
    column) before anything else; logs the first five rows, India's first
    five (username, purchases), the slice's row count and five user totals.
    """
    users = read_user_history(spark, data_dir)
    for row in _first(users, 5):
        log.info("user: %s", row.asDict())
    india = select.filter_country_equals(users, select.DEFAULT_COUNTRY)
    for row in _first(india, 5):
        log.info("India user: %s %s", row["username"], row["purchases"])
    # The slice is read from the table once; its count, first totals and extremes come from the cache.
    with select.cached_slice(select.filter_country_in(users, countries)) as sliced:
        log.info("five-country rows: %d", sliced.count())
        for row in _first(spenders.user_totals(sliced), 5):
            log.info("user total: %s", row.asDict())
        extremes = spenders.total_extremes_by_country(sliced)
        # A row per listed country, kept for the caller beyond the cache.
        return spark.createDataFrame(extremes.collect(), extremes.schema)
