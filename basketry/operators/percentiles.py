"""Exact percentiles of user totals per country, without sorting and without gathering a country.

The range of a country's totals is cut into bins, which are counted.  The
counts tell which bin holds the wanted rank; that bin is cut and counted again,
until a bin is a single value.  A task hands on at most one count per bin, so a
country with a third of all users, or many equal totals, costs no more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.spend import user_total
from basketry.operators.spenders import TOTAL_SQL
from basketry.sources.intermediate import kept

#: Each round tells 2**12 bins apart.
_BITS = 12

PERCENTS = (50, 90, 99)


def _narrowed(totals: DataFrame, searched: DataFrame) -> DataFrame:
    """The bin that holds each searched rank, to be searched in the next round."""
    bin_ = F.expr("shiftright(total - low, shift)")
    bins = (
        totals.join(searched, F.col("group").eqNullSafe(F.col("of")))
        .where((F.col("total") >= F.col("low")) & (F.shiftright(bin_, _BITS) == 0))
        .groupBy("of", "name", "low", "shift", "rank", bin_.alias("bin"))
        .agg(F.count("*").alias("n"))
    )
    upto = F.sum("n").over(Window.partitionBy("of", "name").orderBy("bin"))
    holding = bins.withColumn("upto", upto).where("upto >= rank and upto - n < rank")
    return holding.select(
        "of",
        "name",
        F.expr("low + shiftleft(bin, shift)").alias("low"),
        F.greatest(F.col("shift") - _BITS, F.lit(0)).alias("shift"),
        (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"),
    )


def totals_at_ranks(totals: DataFrame, ranks: dict[str, str]) -> DataFrame:
    """Per ``group`` of ``totals`` (group, total): one column for each rank, from the lowest total on.

    Ranks start at 1 and are SQL expressions over ``n``, the size of the group.
    """
    totals = kept(totals)
    spans = kept(totals.groupBy(F.col("group").alias("of")).agg(
        F.min("total").alias("low"), F.length(F.bin(F.max("total") - F.min("total"))).alias("bits"), F.count("*").alias("n")
    ))
    wanted = F.inline(F.array(*(F.struct(F.lit(name).alias("name"), F.expr(rank).cast("long").alias("rank")) for name, rank in ranks.items())))
    searched = spans.select("of", "low", F.greatest(F.col("bits") - _BITS, F.lit(0)).alias("shift"), wanted)
    rounds = -(-(spans.agg(F.max("bits")).first()[0] or 0) // _BITS)
    for _ in range(rounds):
        searched = kept(_narrowed(totals, searched))
    found = (F.max(F.when(F.col("name") == name, F.col("low"))).alias(name) for name in ranks)
    return searched.groupBy(F.col("of").alias("group")).agg(*found)


def spend_percentiles_by_country(users: DataFrame, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Per country: p50, p90 and p99 of user totals (or other ``percents``), exactly.

    A percentile is the smallest total that at least so many in a hundred
    users of the country do not exceed, so it is always some user's total.
    """
    totals = users.select(F.col("country").alias("group"), user_total().alias("total"))
    return totals_at_ranks(totals, {f"p{p}": f"({p} * n + 99) div 100" for p in percents}).withColumnRenamed("group", "country")


SPEND_PERCENTILES_SQL = f"""
WITH ranked AS (
  SELECT country, total, row_number() OVER (PARTITION BY country ORDER BY total) AS r, count(*) OVER (PARTITION BY country) AS n
  FROM (SELECT country, {TOTAL_SQL} AS total FROM user_history))
SELECT country, min(total) FILTER (100 * r >= 50 * n) AS p50, min(total) FILTER (100 * r >= 90 * n) AS p90,
  min(total) FILTER (100 * r >= 99 * n) AS p99
FROM ranked GROUP BY country
"""
