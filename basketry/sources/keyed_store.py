"""The user table in an external wide-column store keyed by (country, id).

The store is reached through its Spark data source; nothing here talks to it
directly.  ``country`` is the partition key and ``id`` the clustering key, so
an append with an existing key overwrites that row, and a truncating write
needs the store's explicit confirmation option.  The connector jar must be on
the classpath; without it Spark reports the data source as not found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.schema import USER_HISTORY_SCHEMA, bind_schema

STORE_FORMAT = "org.apache.spark.sql.cassandra"


def read_keyed_store(
    spark: SparkSession, keyspace: str, table: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Scan the stored table and bind it to the declared record type."""
    df = (
        spark.read.format(STORE_FORMAT)
        .options(keyspace=keyspace, table=table, **(options or {}))
        .load()
    )
    return bind_schema(df, USER_HISTORY_SCHEMA)


def write_keyed_store(
    df: DataFrame,
    keyspace: str,
    table: str,
    *,
    replace: bool = False,
    confirm: bool = False,
    options: dict[str, str] | None = None,
) -> None:
    """Upsert rows by key, or with ``replace`` and ``confirm`` truncate and rewrite the table."""
    writer = df.write.format(STORE_FORMAT).options(keyspace=keyspace, table=table, **(options or {}))
    if replace:
        if not confirm:
            raise PermissionError("truncating the keyed store table needs confirm=True")
        writer.option("confirm.truncate", "true").mode("overwrite").save()
    else:
        writer.mode("append").save()
