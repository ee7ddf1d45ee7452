"""Spend queries: totals, extremes, rankings, summaries and estimates per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import anonymous, approx, cube, next_items, percentiles, products, segments, similar, spenders
from basketry.operators.profile import purchase_prices as _purchase_prices
from basketry.sources.tables import read_user_history


def purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's item prices in list order."""
    return _purchase_prices(read_user_history(spark, data_dir))


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's purchase total."""
    return spenders.user_totals(read_user_history(spark, data_dir))


def five_country_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase totals of the users of Germany, India, Japan, Nepal and Pakistan."""
    return spenders.five_country_user_totals(read_user_history(spark, data_dir))


def max_total_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest user total per country."""
    return spenders.max_total_by_country(read_user_history(spark, data_dir))


def min_total_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest user total per country."""
    return spenders.min_total_by_country(read_user_history(spark, data_dir))


def top_spender_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top spender of each country."""
    return spenders.top_spender_by_country(read_user_history(spark, data_dir))


def bottom_spender_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bottom spender of each country."""
    return spenders.bottom_spender_by_country(read_user_history(spark, data_dir))


def top_k_spenders_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k top spenders of each country."""
    return spenders.top_k_spenders_by_country(read_user_history(spark, data_dir), k)


def bottom_k_spenders_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k bottom spenders of each country."""
    return spenders.bottom_k_spenders_by_country(read_user_history(spark, data_dir), k)


def spend_rank_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user ranked within its country by total."""
    return spenders.spend_rank_within_country(read_user_history(spark, data_dir))


def country_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, buyers, items, spend and total extremes per country."""
    return spenders.country_spend_summary(read_user_history(spark, data_dir))


def nest_totals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals reshaped into a country key and a (username, total) value."""
    return spenders.nest_totals_by_country(read_user_history(spark, data_dir))


def age_band_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and spend per country and ten-year age band."""
    return spenders.age_band_spend(read_user_history(spark, data_dir))


def approx_spend_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of user totals per country."""
    return approx.approx_spend_quantiles_by_country(read_user_history(spark, data_dir))


def approx_distinct_usernames_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct usernames per country."""
    return approx.approx_distinct_usernames_by_country(read_user_history(spark, data_dir))


def approx_distinct_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct item names over all purchases."""
    return approx.approx_distinct_item_names(read_user_history(spark, data_dir))


def top_item_names(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most purchased item names with purchase counts and revenue."""
    return spenders.top_item_names(read_user_history(spark, data_dir), k)


def frequently_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items that at least one in 1000 baskets hold both of."""
    return products.frequently_bought_together(read_user_history(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products behind all item names (not written anywhere)."""
    return products.product_catalog(read_user_history(spark, data_dir))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and spend by country, age band and basket size, with every subtotal."""
    return cube.spend_cube(read_user_history(spark, data_dir))


def spend_percentiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p90 and p99 of user totals per country."""
    return percentiles.spend_percentiles_by_country(read_user_history(spark, data_dir))


def match_similar_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who have at least half of their items in common."""
    return similar.match_similar_buyers(read_user_history(spark, data_dir))


def recommend_next_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five items for every user that others often went on to buy."""
    return next_items.recommend_next_items(read_user_history(spark, data_dir))


def anonymous_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases by country and age band in which nobody stands out (not written anywhere)."""
    return anonymous.anonymous_history(read_user_history(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in five segments of similar age, basket size and spend."""
    return segments.segment_users(read_user_history(spark, data_dir))
