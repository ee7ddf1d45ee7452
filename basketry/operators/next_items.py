"""What users go on to buy: items that often follow others, and suggestions from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.intermediate import kept


def _frequent_in_order(users: DataFrame, one_in: int) -> tuple[DataFrame, DataFrame]:
    """Every basket with its frequent names and where each stands first and last; and the number of baskets."""
    listed = F.filter("purchases.item_name", lambda x: x.isNotNull())
    baskets = users.select("country", "id", listed.alias("listed")).where(F.size("listed") > 0)
    total = baskets.agg(F.count("*")).scalar()
    places = F.transform(F.array_distinct("listed"), lambda x: F.struct(
        x.alias("name"),
        F.array_position("listed", x).alias("first"),
        (F.size("listed") + 1 - F.array_position(F.reverse("listed"), x)).alias("last"),
    ))
    numbered = baskets.withColumn("basket", F.monotonically_increasing_id())  # before the lists are unfolded
    items = numbered.select("basket", "country", "id", F.inline(places))
    frequent = kept(items.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") * one_in >= total))
    held = items.join(frequent, "name").groupBy("basket", "country", "id").agg(
        F.collect_list(F.struct("name", "n", "first", "last")).alias("held")
    )
    return held, total


def following_items(users: DataFrame, one_in: int = 1000) -> DataFrame:
    """(because, item, confidence): how often baskets with one item hold the other after it.

    Only pairs that at least one in ``one_in`` baskets show in this order
    count.  Both items are then in that many baskets, so rare names are left
    out before any are paired.
    """
    held, total = _frequent_in_order(users, one_in)
    later = F.filter("held", lambda y: (y["last"] > F.col("x.first")) & (y["name"] != F.col("x.name")))
    pairs = held.select("held", F.explode("held").alias("x")).select("x.name", "x.n", F.explode(later).alias("y"))
    shown = pairs.groupBy(F.col("name").alias("because"), "n", F.col("y.name").alias("item")).agg(F.count("*").alias("both"))
    return shown.where(F.col("both") * one_in >= total).select(
        "because", "item", (F.col("both").cast("double") / F.col("n")).alias("confidence")
    )


def recommend_next_items(users: DataFrame, k: int = 5, one_in: int = 1000) -> DataFrame:
    """For every user, the ``k`` items that most often follow one of theirs and that they lack.

    ``because`` is the user's item that says so most strongly.  Ties go to
    the lower name, for both.  Users to whom nothing applies have no rows.

    Of the items that follow one of the user's, only the first ``k`` that the
    user lacks can be among the best ``k`` of all, so no others are listed.
    """
    order = (-F.col("confidence")).alias("order")
    following = following_items(users, one_in).groupBy("because").agg(F.sort_array(F.collect_list(F.struct(order, "item", "confidence"))).alias("next"))
    has = F.array_distinct(F.filter("purchases.item_name", lambda x: x.isNotNull()))
    baskets = users.select(F.monotonically_increasing_id().alias("basket"), "country", "id", has.alias("has"))
    lacked = F.filter(F.slice("next", 1, F.size("has") + k), lambda x: ~F.array_contains("has", x["item"]))
    open_to = (
        baskets.select("*", F.explode("has").alias("because"))
        .join(kept(following), "because")
        .select("basket", "country", "id", "because", F.inline(F.slice(lacked, 1, k)))
    )
    best = open_to.groupBy("basket", "country", "id", "item").agg(
        F.min(F.struct((-F.col("confidence")).alias("order"), "because", "confidence")).alias("best")
    )
    order = Window.partitionBy("basket").orderBy("best.order", "item")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "country", "id", "rank", "item", "best.confidence", "best.because"
    )


NEXT_ITEMS_SQL = """
WITH baskets AS (
  SELECT row_number() OVER () AS b, country, id, [p.item_name FOR p IN purchases IF p.item_name IS NOT NULL] AS names
  FROM user_history),
total AS (SELECT count(*) AS n FROM baskets WHERE len(names) > 0),
places AS (SELECT b, unnest(names) AS item, unnest(range(len(names))) AS place FROM baskets),
items AS (SELECT b, item, min(place) AS first, max(place) AS last FROM places GROUP BY b, item),
counts AS (SELECT item, count(*) AS n FROM items GROUP BY item),
frequent AS (SELECT i.*, c.n FROM items i JOIN counts c USING (item), total t WHERE c.n * 1000 >= t.n),
follow AS (
  SELECT x.item AS because, y.item, count(*) / x.n AS confidence
  FROM frequent x JOIN frequent y ON x.b = y.b AND x.item <> y.item AND x.first < y.last, total t
  GROUP BY x.item, y.item, x.n, t.n HAVING count(*) * 1000 >= t.n),
ways AS (
  SELECT i.b, f.* FROM items i JOIN follow f ON i.item = f.because
  WHERE NOT EXISTS (SELECT 1 FROM items h WHERE h.b = i.b AND h.item = f.item)),
best AS (SELECT * FROM ways QUALIFY row_number() OVER (PARTITION BY b, item ORDER BY confidence DESC, because) = 1)
SELECT country, id, CAST(row_number() OVER (PARTITION BY b ORDER BY confidence DESC, item) AS INTEGER) AS rank, item,
  confidence, because
FROM best JOIN baskets USING (b) QUALIFY rank <= 5
"""
