"""Profiles and audits of the stored user table: shapes, gaps and broken rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.domains import violated_rules
from basketry.functions.spend import basket_size, item_prices
from basketry.operators.ordering import with_position


def purchase_prices(users: DataFrame) -> DataFrame:
    """Each row's item prices in list order (NULL list stays NULL, [] stays [])."""
    return users.select("country", "id", item_prices().alias("prices"))


PURCHASE_PRICES_SQL = (
    "SELECT country, id, [p.item_price FOR p IN purchases] AS prices FROM user_history"
)


def explode_purchases(users: DataFrame) -> DataFrame:
    """One row per purchased item with its 1-based position; empty and NULL lists give none."""
    exploded = users.select("country", "id", F.posexplode("purchases").alias("p0", "item"))
    return exploded.select(
        "country",
        "id",
        (F.col("p0") + 1).cast("int").alias("pos"),
        F.col("item.item_id").alias("item_id"),
        F.col("item.item_name").alias("item_name"),
        F.col("item.item_price").alias("item_price"),
    )


EXPLODE_PURCHASES_SQL = """
SELECT country, id, CAST(pos AS INT) AS pos, item.item_id AS item_id,
  item.item_name AS item_name, item.item_price AS item_price
FROM (SELECT country, id, unnest(purchases) AS item,
        unnest(generate_series(1, len(purchases))) AS pos
      FROM user_history WHERE len(purchases) > 0)
"""


def basket_size_histogram(users: DataFrame) -> DataFrame:
    """Per country, how many rows hold each list length (NULL list is its own group)."""
    return (
        users.select("country", basket_size().alias("n_items"))
        .groupBy("country", "n_items")
        .agg(F.count(F.lit(1)).alias("users"))
    )


BASKET_SIZE_HISTOGRAM_SQL = """
SELECT country, CAST(len(purchases) AS INT) AS n_items, count(*) AS users
FROM user_history GROUP BY 1, 2
"""

# Characters counted as white space when deciding that a username is blank.
_BLANK_PATTERN = r"^[ \t\n\r\f\v]*$"


def missing_value_profile(users: DataFrame) -> DataFrame:
    """Per country, rows with missing age, phone, username or purchases."""
    return users.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if(F.col("phonenumber").isNull()).alias("null_phonenumber"),
        F.count_if(F.col("username").isNull()).alias("null_username"),
        F.count_if(F.col("username").rlike(_BLANK_PATTERN)).alias("empty_username"),
        F.count_if(F.size("purchases") == 0).alias("empty_purchases"),
        F.count_if(F.col("purchases").isNull()).alias("null_purchases"),
    )


MISSING_VALUE_PROFILE_SQL = r"""
SELECT country, count(*) AS n_rows,
  count(*) FILTER (WHERE age IS NULL) AS null_age,
  count(*) FILTER (WHERE phonenumber IS NULL) AS null_phonenumber,
  count(*) FILTER (WHERE username IS NULL) AS null_username,
  count(*) FILTER (WHERE regexp_full_match(username, '[ \t\n\r\f\v]*')) AS empty_username,
  count(*) FILTER (WHERE len(purchases) = 0) AS empty_purchases,
  count(*) FILTER (WHERE purchases IS NULL) AS null_purchases
FROM user_history GROUP BY country
"""


def users_without_purchases(users: DataFrame) -> DataFrame:
    """Rows whose list is [] or NULL, with ``null_list`` telling the two apart."""
    return users.where(F.col("purchases").isNull() | (F.size("purchases") == 0)).select(
        "country", "id", "username", F.col("purchases").isNull().alias("null_list")
    )


USERS_WITHOUT_PURCHASES_SQL = """
SELECT country, id, username, purchases IS NULL AS null_list FROM user_history
WHERE purchases IS NULL OR len(purchases) = 0
"""


def id_reuse_report(users: DataFrame) -> DataFrame:
    """Ids stored under two or more distinct country values, with those values sorted.

    The set of countries per id is bounded by the number of country values,
    so collecting it per id is safe; counts combine before the shuffle.
    """
    per_id = users.groupBy("id").agg(
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per_id.where(F.size("countries") >= 2)


ID_REUSE_REPORT_SQL = """
SELECT id, list_sort(list(DISTINCT country)) AS countries, count(*) AS n_rows
FROM user_history GROUP BY id HAVING count(DISTINCT country) >= 2
"""


def domain_violation_report(users: DataFrame, country_names: DataFrame) -> DataFrame:
    """One row per (country, id, rule) a stored row breaks; rows are only reported.

    ``bad_country`` needs the list of valid names.  It is joined in as a
    left join on the exact name: the list is fixed and small, so Spark
    broadcasts it after measuring it, and the user table is not shuffled.
    """
    names = country_names.select(F.col("country").alias("__valid")).distinct()
    marked = users.join(names, users["country"] == names["__valid"], "left")
    rules = violated_rules(F.col("__valid").isNotNull())
    return marked.select("country", "id", F.explode(rules).alias("rule"))


def null_run_audit(users: DataFrame, min_ids: int = 20) -> DataFrame:
    """Runs of at least ``min_ids`` adjacent ids blank in a column, as range blanking leaves them.

    An id is blank for a column when every row with that id is blank there
    (NULL, or [] for purchases).  Adjacent means next in the ascending order
    of the distinct ids present.  Positions come from a range-partitioned
    global order, then each run is an island of blank ids whose position
    minus its rank among the blank ids of its column is constant.
    """
    per_id = users.groupBy("id").agg(
        F.bool_and(F.col("age").isNull()).alias("age"),
        F.bool_and(F.col("phonenumber").isNull()).alias("phonenumber"),
        F.bool_and(F.col("username").isNull()).alias("username"),
        F.bool_and(F.coalesce(F.size("purchases") == 0, F.lit(False))).alias("purchases"),
    )
    placed = with_position(per_id, [F.col("id").asc_nulls_first()], "p")
    columns = ["age", "phonenumber", "username", "purchases"]
    blank = placed.select(
        "id",
        "p",
        F.explode(
            F.filter(
                F.array(*[F.when(F.col(c), F.lit(c)) for c in columns]),
                lambda c: c.isNotNull(),
            )
        ).alias("column_name"),
    )
    ranked = with_position(
        blank, [F.col("column_name").asc(), F.col("id").asc_nulls_first()], "q"
    )
    runs = ranked.groupBy("column_name", (F.col("p") - F.col("q")).alias("island")).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count(F.lit(1)).alias("ids"),
    )
    return runs.where(F.col("ids") >= min_ids).select("column_name", "first_id", "last_id", "ids")


NULL_RUN_AUDIT_SQL = """
WITH per_id AS (
  SELECT id, bool_and(age IS NULL) AS age, bool_and(phonenumber IS NULL) AS phonenumber,
    bool_and(username IS NULL) AS username,
    bool_and(coalesce(len(purchases) = 0, false)) AS purchases
  FROM user_history GROUP BY id),
placed AS (SELECT *, row_number() OVER (ORDER BY id) AS p FROM per_id),
blank AS (
  SELECT 'age' AS column_name, id, p FROM placed WHERE age
  UNION ALL SELECT 'phonenumber', id, p FROM placed WHERE phonenumber
  UNION ALL SELECT 'username', id, p FROM placed WHERE username
  UNION ALL SELECT 'purchases', id, p FROM placed WHERE purchases),
islands AS (
  SELECT column_name, id, p - row_number() OVER (PARTITION BY column_name ORDER BY id) AS g
  FROM blank)
SELECT column_name, min(id) AS first_id, max(id) AS last_id, count(*) AS ids
FROM islands GROUP BY column_name, g HAVING count(*) >= 20
"""


DOMAIN_VIOLATION_REPORT_SQL = """
WITH flagged AS (
  SELECT u.country, u.id,
    u.country NOT IN (SELECT country FROM country_names) AS bad_country,
    age IS NOT NULL AND (age < 18 OR age > 80) AS bad_age,
    phonenumber IS NOT NULL
      AND NOT regexp_full_match(phonenumber, '[1-9][0-9]{2}-[1-9][0-9]{2}-[1-9][0-9]{3}')
      AS bad_phone,
    username IS NOT NULL AND NOT regexp_full_match(username, '[a-z]{5,15}') AS bad_username,
    purchases IS NOT NULL AND len(purchases) > 0
      AND (len(purchases) < 2 OR len(purchases) > 15) AS bad_list_length,
    coalesce(list_bool_or([
      p IS NULL OR p.item_id IS NULL OR p.item_name IS NULL OR p.item_price IS NULL
      OR p.item_price < 10 OR p.item_price > 2000
      OR NOT regexp_full_match(p.item_name, '[a-z]{6,15}') OR p.item_id <> i
      FOR p, i IN purchases]), false) AS bad_item
  FROM user_history u)
SELECT country, id, 'bad_country' AS rule FROM flagged WHERE bad_country
UNION ALL SELECT country, id, 'bad_age' FROM flagged WHERE bad_age
UNION ALL SELECT country, id, 'bad_phone' FROM flagged WHERE bad_phone
UNION ALL SELECT country, id, 'bad_username' FROM flagged WHERE bad_username
UNION ALL SELECT country, id, 'bad_list_length' FROM flagged WHERE bad_list_length
UNION ALL SELECT country, id, 'bad_item' FROM flagged WHERE bad_item
"""


# White space stripped from both ends when matching a spelling to a listed name.
_EDGE_BLANKS = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"


def country_spelling_variants(users: DataFrame, country_names: DataFrame) -> DataFrame:
    """Stored country values that are not listed names but match one ignoring case and edge blanks.

    One row per such value: the value, the listed name it stands for, and its
    row count.  Counts combine per task before the shuffle; the name list is
    small and joined after it, so the user table is never joined row by row.
    """
    def folded(col):
        return F.lower(F.regexp_replace(col, _EDGE_BLANKS, ""))

    per_value = users.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))
    names = country_names.select(
        F.col("country").alias("listed_name"), folded(F.col("country")).alias("__folded")
    )
    exact = country_names.select(F.col("country").alias("__exact"))
    unlisted = per_value.join(exact, per_value["country"] == exact["__exact"], "left_anti")
    return unlisted.join(names, folded(unlisted["country"]) == names["__folded"], "inner").select(
        "country", "listed_name", "n_rows"
    )


COUNTRY_SPELLING_VARIANTS_SQL = r"""
WITH per_value AS (SELECT country, count(*) AS n_rows FROM user_history GROUP BY country)
SELECT p.country, n.country AS listed_name, p.n_rows
FROM per_value p
JOIN country_names n
  ON lower(regexp_replace(p.country, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g'))
   = lower(regexp_replace(n.country, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g'))
WHERE p.country NOT IN (SELECT country FROM country_names)
"""
