"""Sketch-based estimates: distinct counts and spend quantiles.

These keep a fixed-size sketch per group in every task and merge sketches
after the shuffle, so neither the distinct values nor the totals of a group
are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.spend import user_total

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside
# a 5% error for large counts and exact-or-nearly for small ones.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_usernames_by_country(users: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL usernames per country (exact strings, '' included)."""
    return users.groupBy("country").agg(
        F.approx_count_distinct("username", DISTINCT_RSD).alias("distinct_usernames")
    )


def approx_distinct_item_names(users: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL item names over all purchases."""
    names = users.select(F.explode("purchases.item_name").alias("item_name"))
    return names.agg(
        F.approx_count_distinct("item_name", DISTINCT_RSD).alias("distinct_item_names")
    )


def approx_spend_quantiles_by_country(users: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of user totals per country."""
    q = F.percentile_approx(user_total(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        users.groupBy("country")
        .agg(q.alias("q"))
        .select(
            "country",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )
