"""Scans of the stored tables, always with a declared schema.

Reading with a declared schema keeps the types fixed whatever the files hold:
nothing is inferred from data, a country of ``''`` stays ``''`` and a
partition value like ``'007'`` stays a string.  Paths and formats are
parameters, so the same code reads Parquet files, a partitioned directory or
any other Spark data source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.schema import (
    BLANK_REQUESTS_SCHEMA,
    COUNTRY_LOOKUPS_SCHEMA,
    COUNTRY_NAMES_SCHEMA,
    HISTORY_BATCHES_SCHEMA,
    USER_HISTORY_SCHEMA,
    bind_schema,
)
from basketry.sources.sinks import PARTITION_COLUMN, hadoop_fs, in_countries

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "user_history": USER_HISTORY_SCHEMA,
    "history_batches": HISTORY_BATCHES_SCHEMA,
    "blank_requests": BLANK_REQUESTS_SCHEMA,
    "country_names": COUNTRY_NAMES_SCHEMA,
    "country_lookups": COUNTRY_LOOKUPS_SCHEMA,
}


#: Formats that store their columns, so that a missing one shows without reading rows.
_SELF_DESCRIBING = ("parquet", "orc", "avro")


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables.

    A table is either ``<name>.parquet`` (a file or a directory of part
    files) or a directory called ``<name>``.  The file system that the folder
    belongs to is asked, not the driver's disk.
    """
    candidate = f"{data_dir.rstrip('/')}/{name}.parquet"
    fs, path = hadoop_fs(spark, candidate)
    return candidate if fs.exists(path) else candidate.removesuffix(".parquet")


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan one stored table with a declared schema, columns in declared order.

    Partitioned directories put partition columns last and would type them by
    inference; giving the schema and re-selecting restores both order and
    type.  JSON and CSV are read with the schema alone: inferring theirs would
    scan all rows first, and a JSON column that is always NULL is not there.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt not in ("json", "csv"):
        # Fails naming any declared column the store lacks; a reader given a
        # schema would otherwise fill such a column with NULLs without a word.
        bound = bind_schema(reader.load(path), schema)
        if fmt not in _SELF_DESCRIBING:
            return bound
    return reader.schema(schema).load(path).select([f.name for f in schema.fields])


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a project table by name from a folder of Parquet tables."""
    return read_table(spark, table_path(spark, data_dir, name), TABLE_SCHEMAS[name])


def read_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored user table with its declared nested schema."""
    return read_named(spark, data_dir, "user_history")


def read_history_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the append loads, with batch number and arrival time."""
    return read_named(spark, data_dir, "history_batches")


def read_blank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to blank one column over an id range."""
    return read_named(spark, data_dir, "blank_requests")


def read_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed, ordered list of valid country names."""
    return read_named(spark, data_dir, "country_names")


def read_country_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered lists of country keys used for lookups."""
    return read_named(spark, data_dir, "country_lookups")


def read_stored_users(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    countries: list[str] | None = None,
    with_key: bool = False,
) -> DataFrame:
    """Read a user table written by :mod:`basketry.sources.sinks`, optionally only some countries.

    On a table partitioned by country, ``countries`` limits the scan to their
    directories.  ``with_key`` keeps the directory key of such a table as a
    column; country filters and lookup joins then skip directories as well.
    """
    fs, pattern = hadoop_fs(spark, f"{path.rstrip('/')}/{PARTITION_COLUMN}=*")
    fields = list(USER_HISTORY_SCHEMA.fields)
    if fs.globStatus(pattern):
        fields.append(T.StructField(PARTITION_COLUMN, T.StringType()))
    df = spark.read.format(fmt).schema(T.StructType(fields)).load(path)
    if countries is not None:
        df = df.where(in_countries(df, countries))
    return df if with_key else df.select([f.name for f in USER_HISTORY_SCHEMA.fields])
