"""Projections, key filters, counts and ordered first rows.

Filters on ``country`` are exact string matches, pushed into the scan.  On a
table partitioned by country and read with its directory key, they also skip
the other countries' directories.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.sinks import PARTITION_COLUMN, in_countries

FIVE_COUNTRIES = ("Germany", "India", "Japan", "Nepal", "Pakistan")
DEFAULT_COUNTRY = "India"

_FIVE_SQL_LIST = "('Germany', 'India', 'Japan', 'Nepal', 'Pakistan')"


@contextmanager
def cached_slice(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` (a filtered or joined slice) for several actions, then release it.

    Partitions that do not fit in memory go to local disk; a partition lost
    with an executor is recomputed from the slice's plan.  The cache is
    released when the block ends, so a slice never outlives its use.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the number of rows, whatever their NULLs."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


READ_USER_HISTORY_SQL = "SELECT * FROM user_history"

COUNT_HISTORY_ROWS_SQL = "SELECT count(*) AS row_count FROM user_history"
COUNT_FIVE_COUNTRY_ROWS_SQL = (
    f"SELECT count(*) AS row_count FROM user_history WHERE country IN {_FIVE_SQL_LIST}"
)


def project_username_purchases(users: DataFrame) -> DataFrame:
    """Only the username and purchase list of every row."""
    return users.select("username", "purchases")


PROJECT_USERNAME_PURCHASES_SQL = "SELECT username, purchases FROM user_history"


def filter_country_equals(users: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Rows whose country equals ``country`` exactly."""
    return filter_country_in(users, [country])


FILTER_COUNTRY_EQUALS_SQL = "SELECT * FROM user_history WHERE country = 'India'"


def filter_country_in(
    users: DataFrame, countries: Sequence[str | None] | None = None
) -> DataFrame:
    """Rows whose country is exactly one of ``countries``; NULL in the list matches nothing."""
    return users.where(in_countries(users, FIVE_COUNTRIES if countries is None else countries)).drop(PARTITION_COLUMN)


FILTER_COUNTRY_IN_SQL = f"SELECT * FROM user_history WHERE country IN {_FIVE_SQL_LIST}"


def india_username_purchases(users: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Username and purchases of every user of one country (India by default)."""
    return project_username_purchases(filter_country_equals(users, country))


INDIA_USERNAME_PURCHASES_SQL = (
    "SELECT username, purchases FROM user_history WHERE country = 'India'"
)


def take_first_rows(users: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by (country, id), strings in binary UTF-8 order.

    Planned as a top-n per task and a final merge, never a full sort.
    """
    return users.orderBy(F.col("country").asc_nulls_first(), F.col("id").asc_nulls_first()).limit(n)


TAKE_FIRST_ROWS_SQL = (
    "SELECT * FROM user_history ORDER BY country NULLS FIRST, id NULLS FIRST"
    " LIMIT 10"
)
