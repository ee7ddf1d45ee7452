"""How many different users loads sent, from small summaries that are stored once per load.

A summary is a HyperLogLog sketch of the keys that a load brought for one
country, a few kilobytes however large the load.  Sketches merge, and a user in
several of them counts once, so any set of loads and countries is answered from
the summaries alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**14 registers: a standard error below 1%.
REGISTERS = 14


def load_summaries(batches: DataFrame) -> DataFrame:
    """(batch_id, country, users): one sketch per load and country; rows without a whole key add nothing to it."""
    key = F.when(F.col("country").isNotNull() & F.col("id").isNotNull(), F.xxhash64("country", "id"))
    return batches.groupBy("batch_id", "country").agg(F.hll_sketch_agg(key, REGISTERS).alias("users"))


def distinct_users(summaries: DataFrame, *by: str) -> DataFrame:
    """Estimated different users over all given summaries, or per value of the columns ``by``."""
    return summaries.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))


def active_users_by_load(summaries: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Per load: estimated different users of the last 7 and 30 load numbers, its own included."""
    loads = summaries.groupBy("batch_id").agg(F.hll_union_agg("users").alias("users"))
    ends = F.explode(F.sequence(F.col("batch_id"), F.col("batch_id") + max(spans) - 1)).alias("end")
    reaching = loads.select(ends, (F.col("end") - F.col("batch_id")).alias("age"), "users")
    present = summaries.select(F.col("batch_id").alias("end")).distinct()
    within = (F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(f"users_{n}") for n in spans)
    return reaching.join(present, "end", "left_semi").groupBy(F.col("end").alias("batch_id")).agg(*within)
