"""Synthetic columns over a keyed table, and whole synthetic user tables.

All values come from :mod:`basketry.functions.generate`, keyed by the row's
``(country, id)`` (or by ``id`` for a generated table), so the output is the
same for any partitioning and any re-run with the same seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import generate as g

_KEY = ["country", "id"]


def _key():
    return [F.col(c) for c in _KEY]


def generate_int_column(users: DataFrame, seed: int, lo: int = 18, hi: int = 80) -> DataFrame:
    """Per row: a uniform integer in ``lo..hi``."""
    return users.select(*_KEY, g.uniform_int(seed, _key(), "int", lo, hi).alias("value"))


def generate_country_column(users: DataFrame, country_names: DataFrame, seed: int) -> DataFrame:
    """Per row: a country drawn uniformly from the name list, spelled as listed."""
    return g.with_random_country(users.select(*_KEY), country_names, seed, _KEY, "value")


def generate_name_column(users: DataFrame, seed: int, lo: int = 5, hi: int = 15) -> DataFrame:
    """Per row: lowercase letters, their number drawn uniformly in ``lo..hi``."""
    return users.select(*_KEY, g.random_name(seed, _key(), "name", lo, hi).alias("value"))


def generate_phone_column(users: DataFrame, seed: int) -> DataFrame:
    """Per row: a phone number ``ddd-ddd-dddd`` with parts 100..999, 100..999, 1000..9999."""
    return users.select(*_KEY, g.random_phone(seed, _key()).alias("value"))


def generate_purchases_column(users: DataFrame, seed: int, lo: int = 2, hi: int = 15) -> DataFrame:
    """Per row: a purchase list of k items, k uniform in ``lo..hi``."""
    seeded = users.select(*_KEY, g.row_seed(seed, _key(), "purchases").alias("__seed"))
    return seeded.select(*_KEY, g.purchases_from_seed(F.col("__seed"), lo, hi).alias("value"))


def generate_user_history(
    spark: SparkSession,
    country_names: DataFrame,
    n: int = 20000,
    seed: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic users with ids 1..n, generated in parallel by Spark.

    country from the name list; age 18..80; phone ``ddd-ddd-dddd``; 2..15
    purchases (item_id = position, name of 6..15 letters, price 10..2000);
    username of 5..15 letters.  No NULLs.
    """
    ids = spark.range(1, n + 1, numPartitions=num_partitions)
    key = [F.col("id")]
    age_lo, age_hi = g.AGE_BOUNDS
    k_lo, k_hi = g.PURCHASE_COUNT_BOUNDS
    u_lo, u_hi = g.USERNAME_LENGTH_BOUNDS
    rows = g.with_random_country(ids, country_names, seed, ["id"], "country").withColumn(
        "__seed", g.row_seed(seed, key, "purchases")
    )
    return rows.select(
        "country",
        F.col("id").cast("bigint").alias("id"),
        g.uniform_int(seed, key, "age", age_lo, age_hi).alias("age"),
        g.random_phone(seed, key).alias("phonenumber"),
        g.purchases_from_seed(F.col("__seed"), k_lo, k_hi).alias("purchases"),
        g.random_name(seed, key, "username", u_lo, u_hi).alias("username"),
    )
