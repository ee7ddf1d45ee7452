"""Country summaries of the streamed, merged user table.

Two are views over :func:`basketry.streaming.upserts.current_table`: they
are current whenever they are read, between any two micro-batches, and a
replaced row's old total no longer counts because the view holds only each
key's current row.  :func:`country_changes` gives the same figures from saved
totals and the arrived rows, without reading the stored table again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.spend import user_total
from basketry.operators import merge
from basketry.operators.spenders import top_spender_by_country
from basketry.operators.touched import rows_with_keys, rows_without_keys
from basketry.sources.intermediate import kept
from basketry.streaming.upserts import arrived_rows


def country_spend_summary(current: DataFrame) -> DataFrame:
    """Per country of the current table: users, total spend and the largest and smallest total."""
    return (
        current.select("country", user_total().alias("t"))
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("t").alias("total_spend"),
            F.max("t").alias("max_total"),
            F.min("t").alias("min_total"),
        )
    )


def top_spenders(current: DataFrame) -> DataFrame:
    """Per country of the current table: the row with the largest total (ties: highest id)."""
    return top_spender_by_country(current)


_SAVED_USERS = "country string, id bigint, username string, total bigint"
_TOP = "struct<total:bigint,id:bigint,username:string>"
_SAVED_COUNTRIES = f"country string, users bigint, total_spend bigint, top {_TOP}, low struct<total:bigint,id:bigint>"


def save_totals(stored: DataFrame, folder: str) -> None:
    """Read the stored table once and keep what changes are counted from: user totals, country sums and winners."""
    totals = stored.select("country", "id", "username", user_total().alias("total"))
    totals.write.parquet(f"{folder}/users")
    totals = stored.sparkSession.read.schema(_SAVED_USERS).parquet(f"{folder}/users")
    countries = totals.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("total").alias("total_spend"),
        F.max(F.struct("total", "id", "username")).alias("top"),
        F.min(F.struct("total", "id")).alias("low"),
    )
    countries.write.parquet(f"{folder}/countries")


def country_changes(spark: SparkSession, arrived: str, folder: str) -> DataFrame:
    """Per country with all streamed rows applied: ``users``, ``total_spend``, ``top``, ``min_total``, and what changed.

    ``users_change`` and ``spend_change`` count from :func:`save_totals`;
    ``top`` is the user with the largest total (ties: highest id).  Each key that
    arrived takes its saved total away and adds that of its newest accepted
    version, so late rows and late conflicts are weighed like any other row of
    their batch.  The stored table is not read again.  The highest and lowest
    totals are sought among a country's saved users only where there is a
    new version of the user who had them.
    """
    key = ["country", "id"]
    versions = merge.accepted_versions(arrived_rows(spark, arrived))
    version = F.struct(F.col("payload.username").alias("username"), user_total(F.col("payload.purchases")).alias("total"))
    newest = versions.groupBy(*key).agg(F.max_by(version, "batch_id").alias("newest"))
    new = kept(newest.select(*key, "newest.*"))
    users = spark.read.schema(_SAVED_USERS).parquet(f"{folder}/users")
    countries = spark.read.schema(_SAVED_COUNTRIES).parquet(f"{folder}/countries")

    winners = countries.select("country", F.explode(F.array("top.id", "low.id")).alias("id"))
    overtaken = winners.join(new, key, "left_semi").select("country").distinct()
    rivals = rows_without_keys(users.join(F.broadcast(overtaken), "country", "left_semi"), new)

    none = F.lit(0).cast("bigint")
    user = F.struct("total", "id", "username")

    def part(rows: DataFrame, saved=(none, none), change=(none, none), top=F.lit(None).cast(_TOP), low=F.lit(None).cast("bigint")):
        names = ("users", "total_spend", "users_change", "spend_change", "top", "min_total")
        return rows.select("country", *(x.alias(name) for x, name in zip((*saved, *change, top, low), names, strict=True)))

    one, total = F.lit(1).cast("bigint"), F.col("total")
    parts = [
        part(countries, saved=(F.col("users"), F.col("total_spend"))),
        part(countries.join(overtaken, "country", "left_anti"), top=F.col("top"), low=F.col("low.total")),
        part(rivals, top=user, low=total),
        part(new, change=(one, total), top=user, low=total),
        part(rows_with_keys(users, new), change=(-one, -total)),
    ]
    return reduce(DataFrame.union, parts).groupBy("country").agg(
        F.sum(F.col("users") + F.col("users_change")).alias("users"),
        F.sum(F.col("total_spend") + F.col("spend_change")).alias("total_spend"),
        F.sum("users_change").alias("users_change"),
        F.sum("spend_change").alias("spend_change"),
        F.max("top").alias("top"),
        F.min("min_total").alias("min_total"),
    )
