"""Load batches that look unlike the ones before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.spend import has_purchases, user_total
from basketry.operators.percentiles import totals_at_ranks
from basketry.operators.spenders import TOTAL_SQL

#: A load is compared with this many before it, and is unusual this many standard deviations away.
LOADS_BEFORE = 14
DEVIATIONS = 3


def flag_unusual_loads(batches: DataFrame) -> DataFrame:
    """Per load and measure: its value, what the 14 loads before suggest, and whether it departs from that.

    Measures are the number of rows, the share of rows that lack each column,
    and the median purchase total.  Loads with fewer than 14 before them have
    no expectation yet.
    """
    missing = {f"no_{c}": F.col(c).isNull() for c in ("country", "id", "age", "phonenumber", "username")}
    missing["no_purchases"] = ~has_purchases()
    shares = [F.avg(condition.cast("int")).alias(name) for name, condition in missing.items()]
    counted = batches.groupBy("batch_id").agg(F.count("*").cast("double").alias("rows"), *shares)
    middle = totals_at_ranks(
        batches.select(F.col("batch_id").alias("group"), user_total().alias("total")), {"lower": "(n + 1) div 2", "upper": "n div 2 + 1"}
    ).select(F.col("group").alias("batch_id"), ((F.col("lower") + F.col("upper")) / 2).alias("median_total"))
    measures = ["rows", *missing, "median_total"]
    values = counted.join(middle, "batch_id").unpivot("batch_id", measures, "measure", "value")
    before = Window.partitionBy("measure").orderBy("batch_id").rowsBetween(-LOADS_BEFORE, -1)
    known = F.count("*").over(before) == LOADS_BEFORE
    away = F.abs(F.col("value") - F.avg("value").over(before))
    unusual = (away > DEVIATIONS * F.stddev_pop("value").over(before)) & (away >= 1e-9)
    return values.select(
        "batch_id", "measure", "value", F.when(known, F.avg("value").over(before)).alias("expected"), F.when(known, unusual).alias("unusual")
    )


UNUSUAL_LOADS_SQL = f"""
WITH wide AS (
  SELECT batch_id, CAST(count(*) AS DOUBLE) AS rows, avg(CAST(country IS NULL AS INT)) AS no_country,
    avg(CAST(id IS NULL AS INT)) AS no_id, avg(CAST(age IS NULL AS INT)) AS no_age,
    avg(CAST(phonenumber IS NULL AS INT)) AS no_phonenumber, avg(CAST(username IS NULL AS INT)) AS no_username,
    avg(CAST(coalesce(len(purchases), 0) = 0 AS INT)) AS no_purchases, CAST(median({TOTAL_SQL}) AS DOUBLE) AS median_total
  FROM history_batches GROUP BY batch_id),
long AS (UNPIVOT wide ON COLUMNS(* EXCLUDE batch_id) INTO NAME measure VALUE value),
seen AS (
  SELECT *, count(*) OVER w AS n, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS deviation
  FROM long WINDOW w AS (PARTITION BY measure ORDER BY batch_id ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT batch_id, measure, value, CASE WHEN n = 14 THEN mean END AS expected,
  CASE WHEN n = 14 THEN abs(value - mean) > 3 * deviation AND abs(value - mean) >= 1e-9 END AS unusual
FROM seen
"""
