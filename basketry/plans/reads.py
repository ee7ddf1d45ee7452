"""Reads, filters, counts and lookups of the stored user table.

Each function takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import lookup, sampling, select
from basketry.schema import USER_HISTORY_SCHEMA, bind_schema
from basketry.sources import tables


def read_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole user table with its declared nested schema."""
    return tables.read_user_history(spark, data_dir)


def bind_history_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table bound to the declared record type, as stored (no schema given to the reader)."""
    stored = spark.read.parquet(tables.table_path(spark, data_dir, "user_history"))
    return bind_schema(stored, USER_HISTORY_SCHEMA)


def count_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the user table."""
    return select.count_rows(tables.read_user_history(spark, data_dir))


def count_five_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the users of Germany, India, Japan, Nepal and Pakistan."""
    return select.count_rows(select.filter_country_in(tables.read_user_history(spark, data_dir)))


def project_username_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Username and purchases of every stored user."""
    return select.project_username_purchases(tables.read_user_history(spark, data_dir))


def filter_country_equals(spark: SparkSession, data_dir: str, country: str = "India") -> DataFrame:
    """Users of one country, matched exactly."""
    return select.filter_country_equals(tables.read_user_history(spark, data_dir), country)


def filter_country_in(
    spark: SparkSession, data_dir: str, countries: list[str | None] | None = None
) -> DataFrame:
    """Users of the listed countries (Germany, India, Japan, Nepal, Pakistan by default)."""
    return select.filter_country_in(tables.read_user_history(spark, data_dir), countries)


def india_username_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Username and purchases of every user in India."""
    return select.india_username_purchases(tables.read_user_history(spark, data_dir))


def take_first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n users by (country, id)."""
    return select.take_first_rows(tables.read_user_history(spark, data_dir), n)


def country_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per exact country value."""
    return lookup.country_row_counts(tables.read_user_history(spark, data_dir))


def country_key_table(spark: SparkSession, data_dir: str, list_id: int = 4) -> DataFrame:
    """One key list as a one-column table."""
    return lookup.country_key_table(tables.read_country_lookups(spark, data_dir), list_id)


def lookup_join_countries(spark: SparkSession, data_dir: str, list_id: int = 4) -> DataFrame:
    """Users whose country is in a key list, once per matching key entry."""
    keys = lookup.country_key_table(tables.read_country_lookups(spark, data_dir), list_id)
    return lookup.lookup_join(tables.read_user_history(spark, data_dir), keys)


def count_lookup_join(spark: SparkSession, data_dir: str, list_id: int = 1) -> DataFrame:
    """Row count of the lookup join for one key list."""
    keys = lookup.country_key_table(tables.read_country_lookups(spark, data_dir), list_id)
    return lookup.count_lookup_join(tables.read_user_history(spark, data_dir), keys)


def sample_users_by_country(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """``n`` users of every country, drawn at random."""
    return sampling.sample_users_by_country(read_user_history(spark, data_dir), n, seed)
