"""Products behind the free-text item names: a catalogue, and what is bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.profile import explode_purchases


def product_of(name: Column) -> Column:
    """The product an item name stands for: edge spaces, tabs and line breaks cut, lower-cased."""
    return F.lower(F.trim(name, F.lit(" \t\r\n")))


def product_catalog(users: DataFrame) -> DataFrame:
    """One row per product: its usual spelling, spellings, purchases, buyers, price range and revenue.

    Each user row gives one entry per purchase and one more per product in
    it, which counts the buyers.  Both travel through the same aggregation.
    """
    purchases = F.filter("purchases", lambda x: x["item_name"].isNotNull())
    bought = F.transform(purchases, lambda x: F.struct(
        product_of(x["item_name"]).alias("product"), x["item_name"].alias("name"), x["item_price"].alias("price")
    ))
    products = F.array_distinct(F.transform(purchases, lambda x: product_of(x["item_name"])))
    buyers = F.transform(products, lambda x: F.struct(
        x.alias("product"), F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("price")
    ))
    spelled = (
        users.select(F.inline(F.concat(bought, buyers)))
        .groupBy("product", "name")
        .agg(
            F.count("*").alias("n"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.coalesce(F.sum(F.col("price").cast("bigint")), F.lit(0)).alias("revenue"),
        )
    )
    named = F.col("name").isNotNull()
    usual = F.min(F.when(named, F.struct(-F.col("n"), "name")))
    return spelled.groupBy("product").agg(
        usual["name"].alias("display_name"),
        F.count("name").alias("spellings"),
        F.sum(F.when(named, F.col("n"))).alias("purchases"),
        F.sum(F.when(~named, F.col("n"))).alias("users"),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
        F.sum("revenue").alias("revenue"),
    )


def purchases_with_product(users: DataFrame) -> DataFrame:
    """Every purchase with its product; purchases without a name have none."""
    return explode_purchases(users).withColumn("product", product_of(F.col("item_name")))


def frequently_bought_together(users: DataFrame, one_in: int = 1000) -> DataFrame:
    """Ordered pairs of items that at least one in ``one_in`` baskets hold both of.

    Both items of such a pair are in that many baskets themselves.  Only
    these frequent items are paired up, and their number cannot pass
    ``one_in`` times the mean basket size, however many names there are.
    """
    names = F.array_distinct(F.filter("purchases.item_name", lambda x: x.isNotNull()))
    baskets = users.select(names.alias("names")).where(F.size("names") > 0)
    total = baskets.agg(F.count("*")).scalar()
    numbered = baskets.withColumn("basket", F.monotonically_increasing_id())  # before the lists are unfolded
    items = numbered.select("basket", F.explode("names").alias("name"))
    frequent = items.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") * one_in >= total)
    held = items.join(frequent, "name").groupBy("basket").agg(F.collect_list(F.struct("name", "n")).alias("held"))
    pairs = (
        held.select("held", F.explode("held").alias("a"))
        .select("a", F.explode(F.filter("held", lambda x: x["name"] > F.col("a.name"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("both"))
        .where(F.col("both") * one_in >= total)
    )
    ways = F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))
    double = lambda x: F.col(x).cast("double")
    return pairs.select("both", F.inline(ways)).select(
        F.col("x.name").alias("item"),
        F.col("y.name").alias("other_item"),
        F.col("both").alias("users_both"),
        (double("both") / double("x.n")).alias("confidence"),
        (double("both") * total.cast("double") / (double("x.n") * double("y.n"))).alias("lift"),
    )


FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT row_number() OVER () AS b, list_distinct([p.item_name FOR p IN purchases IF p.item_name IS NOT NULL]) AS names
  FROM user_history),
total AS (SELECT count(*) AS n FROM baskets WHERE len(names) > 0),
items AS (SELECT b, unnest(names) AS item FROM baskets),
counts AS (SELECT item, count(*) AS n FROM items GROUP BY item),
frequent AS (SELECT i.b, i.item, c.n FROM items i JOIN counts c USING (item), total t WHERE c.n * 1000 >= t.n)
SELECT x.item, y.item AS other_item, count(*) AS users_both, count(*) / x.n AS confidence,
  count(*) / x.n / (y.n / t.n) AS lift
FROM frequent x JOIN frequent y ON x.b = y.b AND x.item <> y.item, total t
GROUP BY x.item, y.item, x.n, y.n, t.n HAVING count(*) * 1000 >= t.n
"""

PRODUCT_CATALOG_SQL = r"""
WITH elements AS (
  SELECT u, p.item_name AS name, p.item_price AS price, lower(trim(p.item_name, E' \t\r\n')) AS product
  FROM (SELECT row_number() OVER () AS u, unnest(purchases) AS p FROM user_history) WHERE p.item_name IS NOT NULL),
spelled AS (SELECT product, name, count(*) AS n FROM elements GROUP BY product, name),
usual AS (
  SELECT product, name FROM spelled QUALIFY row_number() OVER (PARTITION BY product ORDER BY n DESC, name) = 1)
SELECT e.product, any_value(s.name) AS display_name, count(DISTINCT e.name) AS spellings, count(*) AS purchases,
  count(DISTINCT u) AS users, min(price) AS min_price, max(price) AS max_price,
  CAST(sum(coalesce(CAST(price AS BIGINT), 0)) AS BIGINT) AS revenue
FROM elements e JOIN usual s ON e.product = s.product GROUP BY e.product
"""
