"""Random samples that do not depend on how rows are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_users_by_country(users: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """``n`` users of every country drawn at random, or all where a country has no more.

    Each user draws a number from the seed and its key, and the ``n`` lowest
    of a country are its sample.  So the sample is the same for any order and
    partitioning of the rows, and every set of ``n`` users is equally likely.
    Each task passes on its own ``n`` lowest alone, however large the country.
    """
    draw = F.xxhash64(F.lit(seed), "country", "id")
    order = Window.partitionBy("country").orderBy(draw, "id")
    return users.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place")
