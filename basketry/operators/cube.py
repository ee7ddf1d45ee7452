"""Users and spend by country, age and basket size, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.spend import basket_size, user_total
from basketry.operators.spenders import TOTAL_SQL

_FLAGS = {"country": "all_countries", "age_band": "all_ages", "basket_size": "all_sizes"}


def spend_cube(users: DataFrame) -> DataFrame:
    """One row per group for each of the eight ways to group by all, some or none of three columns.

    Where a group spans all values of a column, that column is NULL and its
    flag true; a NULL without the flag is a missing value.  Users are added up
    once, by all three columns, and only those sums are combined further, so
    the table itself is not multiplied by eight.
    """
    rows = users.select(
        "country",
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
        basket_size().alias("basket_size"),
        user_total().alias("total"),
    )
    finest = rows.groupBy(*_FLAGS).agg(
        F.count("*").alias("n"), F.sum("total").alias("spend"), F.max("total").alias("high"), F.min("total").alias("low")
    )
    return finest.cube(*_FLAGS).agg(
        *((F.grouping(column) == 1).alias(flag) for column, flag in _FLAGS.items()),
        F.sum("n").alias("users"),
        F.sum("spend").alias("total_spend"),
        F.max("high").alias("max_total"),
        F.min("low").alias("min_total"),
    )


SPEND_CUBE_SQL = f"""
SELECT country, age_band, basket_size, grouping(country) = 1 AS all_countries, grouping(age_band) = 1 AS all_ages,
  grouping(basket_size) = 1 AS all_sizes, count(*) AS users, CAST(sum(total) AS BIGINT) AS total_spend,
  max(total) AS max_total, min(total) AS min_total
FROM (SELECT country, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, len(purchases) AS basket_size,
    {TOTAL_SQL} AS total FROM user_history)
GROUP BY CUBE (country, age_band, basket_size)
"""
