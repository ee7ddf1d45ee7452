"""A copy of the purchase data in which nobody stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.intermediate import kept


def anonymous_history(users: DataFrame, k: int = 20) -> DataFrame:
    """(country, age_band, purchases) of every user, with what fewer than ``k`` users share hidden.

    Ids, phone numbers and names are left out.  A rare age band becomes NULL;
    where that leaves fewer than ``k`` users without a band in a country, their
    country does too; if fewer than ``k`` then have no country, they are left
    out.  What becomes of each group is decided on the counts alone.  Item
    names that fewer than ``k`` users hold become NULL in place.
    """
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    rows = users.select(F.monotonically_increasing_id().alias("row"), F.col("country").alias("c"), band.alias("a"), "purchases")
    groups = rows.groupBy("c", "a").agg(F.count("*").alias("n"))
    groups = groups.withColumn("age_band", F.when(F.col("n") >= k, F.col("a")))
    without_band = F.sum(F.when(F.col("age_band").isNull(), F.col("n"))).over(Window.partitionBy("c"))
    groups = groups.withColumn("without_band", without_band)
    groups = groups.withColumn("country", F.when(F.col("age_band").isNotNull() | (F.col("without_band") >= k), F.col("c")))
    without_country = groups.where("country is null").agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    shown = groups.where(F.col("country").isNotNull() | (without_country >= k)).select(F.col("c").alias("of"), F.col("a").alias("at"), "country", "age_band")
    given = rows.join(F.broadcast(shown), F.col("c").eqNullSafe(F.col("of")) & F.col("a").eqNullSafe(F.col("at")))

    held = users.select(F.explode(F.array_distinct("purchases.item_name")).alias("name"))
    # written first, so that their size is known and the purchases need not be shuffled to meet them
    common = held.where("name is not null").groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") >= k).select("name")
    common = kept(common).withColumn("common", F.lit(True))
    items = given.select("row", "country", "age_band", F.col("purchases").isNull().alias("none"), F.posexplode_outer("purchases").alias("pos", "item"))
    named = items.withColumn("name", F.col("item.item_name")).join(common, "name", "left")
    element = F.struct("pos", F.when(F.col("common"), F.col("name")).alias("item_name"), F.col("item.item_price").alias("item_price"))
    # items go to where their list is put together again one by one, as half-built lists would fill the memory before
    lists = named.repartition("row").groupBy("row", "country", "age_band", "none").agg(F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), element))).alias("listed"))
    purchases = F.transform("listed", lambda x: F.struct(x["item_name"].alias("item_name"), x["item_price"].alias("item_price")))
    return lists.select("country", "age_band", F.when(~F.col("none"), purchases).alias("purchases"))


ANONYMOUS_HISTORY_SQL = """
WITH rows AS (SELECT country AS c, CAST(floor(age / 10) * 10 AS INT) AS a, purchases FROM user_history),
bands AS (SELECT *, CASE WHEN count(*) OVER (PARTITION BY c, a) >= 20 THEN a END AS age_band FROM rows),
countries AS (
  SELECT *, CASE WHEN age_band IS NOT NULL OR count(*) OVER (PARTITION BY c, age_band) >= 20 THEN c END AS country FROM bands),
shown AS (SELECT * FROM countries QUALIFY country IS NOT NULL OR count(*) OVER (PARTITION BY country) >= 20),
common AS (
  SELECT name FROM (SELECT unnest(list_distinct([p.item_name FOR p IN purchases])) AS name FROM user_history)
  GROUP BY name HAVING count(*) >= 20),
names AS (SELECT list(name) AS listed FROM common WHERE name IS NOT NULL)
SELECT country, age_band,
  [{'item_name': CASE WHEN list_contains(listed, p.item_name) THEN p.item_name END, 'item_price': p.item_price} FOR p IN purchases] AS purchases
FROM shown, names
"""
