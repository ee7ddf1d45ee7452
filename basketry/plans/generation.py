"""Synthetic columns over the stored user keys, and synthetic user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import generation
from basketry.sources.tables import read_country_names, read_user_history

DEFAULT_SEED = 7


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_user_history(spark, data_dir).select("country", "id")


def generate_int_column(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, lo: int = 18, hi: int = 80
) -> DataFrame:
    """A seeded uniform integer per stored user."""
    return generation.generate_int_column(_keys(spark, data_dir), seed, lo, hi)


def generate_country_column(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded country from the name list per stored user."""
    return generation.generate_country_column(
        _keys(spark, data_dir), read_country_names(spark, data_dir), seed
    )


def generate_name_column(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, lo: int = 5, hi: int = 15
) -> DataFrame:
    """A seeded lowercase name per stored user."""
    return generation.generate_name_column(_keys(spark, data_dir), seed, lo, hi)


def generate_phone_column(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded phone number per stored user."""
    return generation.generate_phone_column(_keys(spark, data_dir), seed)


def generate_purchases_column(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, lo: int = 2, hi: int = 15
) -> DataFrame:
    """A seeded purchase list per stored user."""
    return generation.generate_purchases_column(_keys(spark, data_dir), seed, lo, hi)


def generate_user_history(
    spark: SparkSession, data_dir: str, n: int = 20000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """n synthetic users drawn from the country name list."""
    return generation.generate_user_history(spark, read_country_names(spark, data_dir), n, seed)
