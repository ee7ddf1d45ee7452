"""User tables under a name in the session's catalog, replaced in one step.

The name is a view on a table of its own folder.  A new version is written
completely, as a further table, before the view is pointed at it.  The catalog
makes that change at once, so a reader finds the old rows or the new ones,
never none and never a mixture, and nothing is renamed or copied, which object
stores could not do in one step.  Every process that shares the catalog sees
the change.  Old versions stay for rollback; removing them is up to the caller.

Versions are partitioned by country, or bucketed by ``(country, id)``.  Merging
into a bucketed table moves only the new rows: the stored ones are where the
join needs them already.  Give it at least as many buckets as the session has
shuffle partitions, or Spark prefers to shuffle the table.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.schema import KEY_COLUMNS, PAYLOAD_COLUMNS
from basketry.sources.sinks import PARTITION_COLUMN, ConfirmationRequired, layout_by_country

_CURRENT = "basketry.version"


@dataclasses.dataclass(frozen=True)
class Version:
    """The table that a published name now stands for, and the one before it (if any)."""

    table: str
    previous: str | None


def current_version(spark: SparkSession, name: str) -> str | None:
    """The table behind a published name; None where the name is not in use."""
    if not spark.catalog.tableExists(name):
        return None
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == _CURRENT).first()
    if found is None:
        raise ValueError(f"{name} is a table or view of another kind")
    return found["value"]


def point_to(spark: SparkSession, name: str, table: str) -> None:
    """Let a published name stand for ``table`` from now on, which may be an earlier version."""
    columns = [c for c in (*PAYLOAD_COLUMNS, PARTITION_COLUMN) if c in spark.table(table).columns]
    listed = ", ".join(columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_CURRENT}' = '{table}') AS SELECT {listed} FROM {table}"
    )


def publish(
    users: DataFrame, name: str, folder: str, *, confirm: bool = False, buckets: int | None = None
) -> Version:
    """Write ``users`` below ``folder`` as the new version of ``name``; returns it with the one before.

    Replacing rows that are there needs ``confirm``.  ``users`` may be
    computed from the present version.  If the write fails, the name stands
    for its old rows as before.  With ``buckets`` the table is bucketed by
    ``(country, id)`` into that many, otherwise partitioned by country.
    """
    spark = users.sparkSession
    previous = current_version(spark, name)
    if previous and not confirm:
        raise ConfirmationRequired(f"replacing all rows of {name} needs confirm=True")
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    rows = users.select(*PAYLOAD_COLUMNS)
    if buckets:
        # rows that come from a bucketed table lie by bucket already; others would write a file per task and bucket
        writer = rows.write.bucketBy(buckets, *KEY_COLUMNS).sortBy(*KEY_COLUMNS)
    else:
        writer = layout_by_country(rows).write.partitionBy(PARTITION_COLUMN)
    writer.format("parquet").option("path", f"{folder.rstrip('/')}/{table}").saveAsTable(table)
    point_to(spark, name, table)
    return Version(table, previous)


def read_published(spark: SparkSession, name: str, with_key: bool = False) -> DataFrame:
    """The present rows of a published table; ``with_key`` keeps the directory key for country filters."""
    users = spark.table(name)
    return users if with_key else users.select(*PAYLOAD_COLUMNS)


def buckets_of(spark: SparkSession, name: str) -> int | None:
    """Number of buckets of the present version; None for one that is partitioned by country."""
    described = spark.sql(f"DESCRIBE EXTENDED {current_version(spark, name)}")
    found = described.where(F.col("col_name") == "Num Buckets").first()
    return int(found["data_type"]) if found else None
