"""Key tables and the lookup join of country keys against the user table.

The join is an inner equi-join, not a semi-join: a key listed r times returns
its rows r times, and NULL or unknown keys match nothing.  The key list is
small and fixed in practice; Spark broadcasts it when its measured size is
under the broadcast threshold and shuffles both sides otherwise.  On a table
partitioned by country and read with its directory key, dynamic partition
pruning skips the countries that no key names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.sinks import PARTITION_COLUMN


def country_key_table(lookups: DataFrame, list_id: int = 4) -> DataFrame:
    """The keys of one list as a one-column table, repeats and NULLs kept as they are."""
    return lookups.where(F.col("list_id") == F.lit(list_id)).select("country")


COUNTRY_KEY_TABLE_SQL = "SELECT country FROM country_lookups WHERE list_id = 4"


def lookup_join(users: DataFrame, keys: DataFrame) -> DataFrame:
    """User rows whose country equals a key, once per matching key row."""
    k = keys.select(F.col("country").alias("__key")).where(F.col("__key").isNotNull())
    match = users["country"] == k["__key"]
    if PARTITION_COLUMN in users.columns:
        match &= users[PARTITION_COLUMN] == F.concat(F.lit("_"), k["__key"])
    return users.join(k, match, "inner").select(*(c for c in users.columns if c != PARTITION_COLUMN))


LOOKUP_JOIN_COUNTRIES_SQL = """
SELECT u.* FROM user_history u
JOIN (SELECT country FROM country_lookups WHERE list_id = 4) k ON u.country = k.country
"""


def count_lookup_join(users: DataFrame, keys: DataFrame) -> DataFrame:
    """Row count of :func:`lookup_join` without building the joined rows.

    Both sides are first reduced to a count per country (partial aggregation
    before the shuffle), so repeated keys multiply counts instead of rows.
    """
    per_key = (
        keys.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("r"))
    )
    per_country = users.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    joined = per_country.join(per_key, "country", "inner")
    return joined.agg(
        F.coalesce(F.sum(F.col("n") * F.col("r")), F.lit(0)).cast("bigint").alias("row_count")
    )


COUNT_LOOKUP_JOIN_SQL = """
SELECT count(*) AS row_count FROM user_history u
JOIN (SELECT country FROM country_lookups WHERE list_id = 1) k ON u.country = k.country
"""


def country_row_counts(users: DataFrame) -> DataFrame:
    """Rows per exact country value."""
    return users.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))


COUNTRY_ROW_COUNTS_SQL = "SELECT country, count(*) AS n_rows FROM user_history GROUP BY country"
