"""Segments of users with similar age, basket size and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.spend import user_total
from basketry.sources.intermediate import kept

#: Searches from different starts, of which the tightest segments are taken.
STARTS = 3

_MEASURES = ("by_age", "by_items", "by_spend")


def segment_users(users: DataFrame, k: int = 5) -> DataFrame:
    """(country, id, items, total_price, segment): at most ``k`` segments, numbered from the lowest spend up.

    Users are compared by age (where unknown: the mean), by the logarithm of
    their number of items and by that of their total, each scaled to a standard
    deviation of 1.  The search is k-means on all users.
    """
    items = F.when(F.col("purchases").isNull(), 0).otherwise(F.size("purchases")).cast("bigint")
    rows = users.select("country", "id", F.col("age").cast("double").alias("by_age"), items.alias("items"), user_total().alias("total_price"))
    rows = rows.withColumns({"by_items": F.log1p("items"), "by_spend": F.log1p(F.greatest("total_price", F.lit(0)))})
    stats = rows.agg(F.avg("by_age").alias("age"), *(F.avg(x).alias(f"mean_{x}") for x in _MEASURES[1:]), *(F.stddev_pop(x).alias(x) for x in _MEASURES[1:])).first()
    if stats["by_items"] is None:
        return rows.select("country", "id", "items", "total_price", F.lit(None).cast("int").alias("segment"))
    known_age = F.coalesce("by_age", F.lit(stats["age"]), F.lit(0.0))
    age_spread = rows.agg(F.stddev_pop(known_age)).first()[0]
    scaled = lambda value, mean, spread: (value - mean) / spread if spread > 1e-9 else F.lit(0.0)
    place = F.array(
        scaled(known_age, stats["age"] or 0.0, age_spread),
        *(scaled(F.col(x), stats[f"mean_{x}"], stats[x]) for x in _MEASURES[1:]),
    )
    placed = kept(rows.select("country", "id", "items", "total_price", place.alias("place")))
    points = placed.withColumn("features", array_to_vector("place"))
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-4, initSteps=5).fit(points) for seed in range(STARTS)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    by_spend = sorted(range(len(best.clusterCenters())), key=lambda i: best.clusterCenters()[i][2])
    number = F.array(*(F.lit(by_spend.index(i) + 1) for i in range(len(by_spend))))
    found = best.transform(points)
    return found.select("country", "id", "items", "total_price", number[F.col("prediction")].alias("segment"))
