"""Per-user totals and per-country spender rankings.

Every aggregate here groups by ``country`` with partial aggregation before the
shuffle, so a country holding a third of the table costs one partial row per
task, not a third of the table in one task.  Countries are compared as exact
strings: 'India', 'india' and 'India ' are three groups.

Ties between users with the same total go to the higher ``id``; since
``(country, id)`` is the key, every winner is unique and repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.spend import basket_size, has_purchases, user_total
from basketry.operators.ordering import with_position
from basketry.operators.select import filter_country_in

# DuckDB expression for a user's total, used by the expected-result SQL below.
TOTAL_SQL = (
    "CAST(coalesce(list_sum([coalesce(CAST(p.item_price AS BIGINT), 0) FOR p IN purchases]), 0)"
    " AS BIGINT)"
)


def user_totals(users: DataFrame) -> DataFrame:
    """One row per user row: country, id, username (NULL kept) and total_price."""
    return users.select("country", "id", "username", user_total().alias("total_price"))


USER_TOTALS_SQL = f"SELECT country, id, username, {TOTAL_SQL} AS total_price FROM user_history"


def five_country_user_totals(
    users: DataFrame, countries: Sequence[str | None] | None = None
) -> DataFrame:
    """Totals of the users of the five listed countries (exact match)."""
    return user_totals(filter_country_in(users, countries))


FIVE_COUNTRY_USER_TOTALS_SQL = (
    f"SELECT country, id, username, {TOTAL_SQL} AS total_price FROM user_history"
    " WHERE country IN ('Germany', 'India', 'Japan', 'Nepal', 'Pakistan')"
)


def max_total_by_country(users: DataFrame) -> DataFrame:
    """Largest user total per country value."""
    return user_totals(users).groupBy("country").agg(F.max("total_price").alias("max_total"))


MAX_TOTAL_BY_COUNTRY_SQL = (
    f"SELECT country, max({TOTAL_SQL}) AS max_total FROM user_history GROUP BY country"
)


def min_total_by_country(users: DataFrame) -> DataFrame:
    """Smallest user total per country value; empty and NULL lists take part as 0."""
    return user_totals(users).groupBy("country").agg(F.min("total_price").alias("min_total"))


MIN_TOTAL_BY_COUNTRY_SQL = (
    f"SELECT country, min({TOTAL_SQL}) AS min_total FROM user_history GROUP BY country"
)


def total_extremes_by_country(users: DataFrame) -> DataFrame:
    """Largest and smallest user total per country in one aggregation."""
    return (
        user_totals(users)
        .groupBy("country")
        .agg(F.max("total_price").alias("max_total"), F.min("total_price").alias("min_total"))
    )


FIVE_COUNTRY_TOTAL_EXTREMES_SQL = (
    f"SELECT country, max({TOTAL_SQL}) AS max_total, min({TOTAL_SQL}) AS min_total"
    " FROM user_history WHERE country IN ('Germany', 'India', 'Japan', 'Nepal', 'Pakistan')"
    " GROUP BY country"
)


def _winner(totals: DataFrame, highest: bool) -> DataFrame:
    # The ordering struct puts the total first and the id second, so the
    # highest id wins a tie in both directions.
    rank_key = F.struct(
        (F.col("total_price") if highest else -F.col("total_price")).alias("t"), F.col("id")
    )
    picked = totals.groupBy("country").agg(
        F.max_by(F.struct("id", "username", "total_price"), rank_key).alias("w")
    )
    return picked.select("country", "w.id", "w.username", "w.total_price")


def top_spender_by_country(users: DataFrame) -> DataFrame:
    """Per country, the row with the largest total (ties: highest id)."""
    return _winner(user_totals(users), highest=True)


def bottom_spender_by_country(users: DataFrame) -> DataFrame:
    """Per country, the row with the smallest total (ties: highest id)."""
    return _winner(user_totals(users), highest=False)


TOP_SPENDER_BY_COUNTRY_SQL = f"""
SELECT country, id, username, total_price FROM (
  SELECT country, id, username, {TOTAL_SQL} AS total_price FROM user_history)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY total_price DESC, id DESC) = 1
"""

BOTTOM_SPENDER_BY_COUNTRY_SQL = f"""
SELECT country, id, username, total_price FROM (
  SELECT country, id, username, {TOTAL_SQL} AS total_price FROM user_history)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY total_price ASC, id DESC) = 1
"""


def spender_report(users: DataFrame) -> DataFrame:
    """Per country, the top and the bottom spender with their totals, in one pass."""
    totals = user_totals(users)
    picked = totals.groupBy("country").agg(
        F.max_by(
            F.struct("username", "total_price"), F.struct(F.col("total_price"), F.col("id"))
        ).alias("top"),
        F.max_by(
            F.struct("username", "total_price"), F.struct(-F.col("total_price"), F.col("id"))
        ).alias("bottom"),
    )
    return picked.select(
        "country",
        F.col("top.username").alias("top_username"),
        F.col("top.total_price").alias("top_total"),
        F.col("bottom.username").alias("bottom_username"),
        F.col("bottom.total_price").alias("bottom_total"),
    )


FIVE_COUNTRY_SPENDER_REPORT_SQL = f"""
WITH t AS (
  SELECT country, id, username, {TOTAL_SQL} AS total_price FROM user_history
  WHERE country IN ('Germany', 'India', 'Japan', 'Nepal', 'Pakistan')),
top AS (SELECT country, username AS top_username, total_price AS top_total FROM t
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY total_price DESC, id DESC) = 1),
bottom AS (SELECT country, username AS bottom_username, total_price AS bottom_total FROM t
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY total_price ASC, id DESC) = 1)
SELECT top.country, top_username, top_total, bottom_username, bottom_total
FROM top JOIN bottom USING (country)
"""


def _first_k(users: DataFrame, k: int, descending: bool) -> DataFrame:
    # row_number() <= k lets Spark keep only k rows per country in every task
    # before the shuffle (a partial window group limit), so a hot country
    # ships k rows per task instead of all of its rows.
    total = F.desc("total_price") if descending else F.asc("total_price")
    w = Window.partitionBy("country").orderBy(total, F.desc("id"))
    return (
        user_totals(users)
        .withColumn("spend_rank", F.row_number().over(w))
        .where(F.col("spend_rank") <= k)
    )


def top_k_spenders_by_country(users: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the largest totals per country, ranked 1..k (ties: highest id first)."""
    return _first_k(users, k, descending=True)


def bottom_k_spenders_by_country(users: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the smallest totals per country, ranked 1..k (ties: highest id first)."""
    return _first_k(users, k, descending=False)


TOP_K_SPENDERS_BY_COUNTRY_SQL = f"""
SELECT country, id, username, total_price,
  CAST(row_number() OVER (PARTITION BY country ORDER BY total_price DESC, id DESC) AS INT)
    AS spend_rank
FROM (SELECT country, id, username, {TOTAL_SQL} AS total_price FROM user_history)
QUALIFY spend_rank <= 10
"""

BOTTOM_K_SPENDERS_BY_COUNTRY_SQL = f"""
SELECT country, id, username, total_price,
  CAST(row_number() OVER (PARTITION BY country ORDER BY total_price ASC, id DESC) AS INT)
    AS spend_rank
FROM (SELECT country, id, username, {TOTAL_SQL} AS total_price FROM user_history)
QUALIFY spend_rank <= 10
"""


def spend_rank_within_country(users: DataFrame) -> DataFrame:
    """Every row with its 1-based rank in its country by total, then id, both descending.

    Uses range partitioning rather than one window per country, so the rank
    of a country holding a third of the table is computed by many tasks.
    """
    ranked = with_position(
        user_totals(users),
        [F.desc("total_price"), F.desc("id")],
        "spend_rank",
        groups=["country"],
    )
    return ranked.withColumn("spend_rank", F.col("spend_rank").cast("int"))


SPEND_RANK_WITHIN_COUNTRY_SQL = f"""
SELECT country, id, username, total_price,
  CAST(row_number() OVER (PARTITION BY country ORDER BY total_price DESC, id DESC) AS INT)
    AS spend_rank
FROM (SELECT country, id, username, {TOTAL_SQL} AS total_price FROM user_history)
"""


def country_spend_summary(users: DataFrame) -> DataFrame:
    """Per country: users, buyers, items bought, total spend and max, min and mean user total."""
    rows = users.select(
        "country",
        user_total().alias("t"),
        F.coalesce(basket_size(), F.lit(0)).alias("n"),
        has_purchases().alias("b"),
    )
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("b").alias("buyers"),
        F.sum("n").cast("bigint").alias("items"),
        F.sum("t").alias("total_spend"),
        F.max("t").alias("max_total"),
        F.min("t").alias("min_total"),
        (F.sum("t") / F.count(F.lit(1))).cast("double").alias("avg_total"),
    )


COUNTRY_SPEND_SUMMARY_SQL = f"""
SELECT country, count(*) AS users,
  count(*) FILTER (WHERE len(purchases) > 0) AS buyers,
  CAST(sum(coalesce(len(purchases), 0)) AS BIGINT) AS items,
  CAST(sum(t) AS BIGINT) AS total_spend, max(t) AS max_total, min(t) AS min_total,
  CAST(sum(t) AS DOUBLE) / count(*) AS avg_total
FROM (SELECT *, {TOTAL_SQL} AS t FROM user_history)
GROUP BY country
"""


def nest_totals_by_country(users: DataFrame) -> DataFrame:
    """Each row as a country key and a nested (username, total_price) value."""
    return users.select(
        "country", F.struct("username", user_total().alias("total_price")).alias("value")
    )


def age_band_spend(users: DataFrame) -> DataFrame:
    """Per country and ten-year age band (NULL age its own band): users and total spend."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (
        users.select("country", band.alias("age_band"), user_total().alias("t"))
        .groupBy("country", "age_band")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("t").alias("total_spend"))
    )


AGE_BAND_SPEND_SQL = f"""
SELECT country, CAST(floor(age / 10) * 10 AS INT) AS age_band, count(*) AS users,
  CAST(sum({TOTAL_SQL}) AS BIGINT) AS total_spend
FROM user_history GROUP BY 1, 2
"""


NEST_TOTALS_BY_COUNTRY_SQL = f"""
SELECT country, {{'username': username, 'total_price': {TOTAL_SQL}}} AS value FROM user_history
"""


def top_item_names(users: DataFrame, k: int = 20) -> DataFrame:
    """The k most purchased item names (exact strings, NULL names left out) with their revenue.

    Per-name counts combine in every task before the shuffle, so a popular
    name costs one partial row per task; the top k are then picked per task
    and merged, never by a full sort.  Ties go to the name first in binary
    order; ``item_rank`` runs 1..k.
    """
    items = users.select(F.explode("purchases").alias("p")).where(F.col("p.item_name").isNotNull())
    per_name = items.groupBy(F.col("p.item_name").alias("item_name")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum(F.col("p.item_price").cast("bigint")), F.lit(0)).alias("revenue"),
    )
    top = per_name.orderBy(F.desc("purchases"), F.asc("item_name")).limit(k)
    w = Window.orderBy(F.desc("purchases"), F.asc("item_name"))
    return top.withColumn("item_rank", F.row_number().over(w))


TOP_ITEM_NAMES_SQL = """
SELECT item_name, purchases, revenue,
  CAST(row_number() OVER (ORDER BY purchases DESC, item_name) AS INT) AS item_rank
FROM (
  SELECT p.item_name AS item_name, count(*) AS purchases,
    CAST(coalesce(sum(p.item_price), 0) AS BIGINT) AS revenue
  FROM (SELECT unnest(purchases) AS p FROM user_history)
  WHERE p.item_name IS NOT NULL GROUP BY 1)
QUALIFY item_rank <= 20
"""
