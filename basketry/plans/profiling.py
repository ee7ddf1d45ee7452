"""Shape, gap and rule audits of the stored user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import country_repair, profile
from basketry.sources.tables import read_country_names, read_user_history


def explode_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchased item."""
    return profile.explode_purchases(read_user_history(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per country and list length."""
    return profile.basket_size_histogram(read_user_history(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per country and column."""
    return profile.missing_value_profile(read_user_history(spark, data_dir))


def users_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with an empty or missing purchase list."""
    return profile.users_without_purchases(read_user_history(spark, data_dir))


def id_reuse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored under more than one country."""
    return profile.id_reuse_report(read_user_history(spark, data_dir))


def domain_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each broken value-domain rule per stored row."""
    return profile.domain_violation_report(
        read_user_history(spark, data_dir), read_country_names(spark, data_dir)
    )


def null_run_audit(spark: SparkSession, data_dir: str, min_ids: int = 20) -> DataFrame:
    """Runs of adjacent ids blanked in a column."""
    return profile.null_run_audit(read_user_history(spark, data_dir), min_ids)


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country values that are case or blank variants of a listed name."""
    return profile.country_spelling_variants(
        read_user_history(spark, data_dir), read_country_names(spark, data_dir)
    )


def repair_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with a misspelt country replaced by its listed name."""
    return country_repair.repair_country_names(
        read_user_history(spark, data_dir), read_country_names(spark, data_dir)
    )
