"""Keep the user table merged while load rows stream in, surviving stops and restarts.

Load rows arrive as files.  The stream copies them, as they are, to a folder of
plain Parquet files with one directory per epoch.  It keeps no state of its
own: Spark's checkpoint says where to go on, and an epoch that runs again after
a crash overwrites its directory, so no row is lost or counted twice.

Rows are validated and merged when they are read, all rows of a batch together:
a key is rejected for a batch once two different payloads for it are there,
however late the second one arrived.  The current table is the stored table
with, per key, the accepted version of the highest batch
(:func:`current_table`), readable between any two micro-batches.
:func:`quarantined_rows` gives every rejected row with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.operators import merge
from basketry.schema import HISTORY_BATCHES_SCHEMA
from basketry.sources.intermediate import kept
from basketry.sources.sinks import table_exists

# An arrived load row and the epoch it came in.
ARRIVED_SCHEMA = T.StructType([*HISTORY_BATCHES_SCHEMA.fields, T.StructField("epoch", T.LongType())])


def stream_load_rows(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load rows arriving as Parquet files under ``source``, read as a stream."""
    reader = spark.readStream.schema(HISTORY_BATCHES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def write_epoch(rows: DataFrame, folder: str, epoch: int) -> None:
    """Write one epoch's rows to a directory of their own, replacing what an earlier try left there."""
    rows.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")


def check_output(spark: SparkSession, folder: str, checkpoint: str) -> None:
    """Refuse a new checkpoint for a folder with epochs: it counts from 0 again and would overwrite them."""
    if table_exists(spark, folder) and not table_exists(spark, checkpoint):
        raise ValueError(f"{folder} was written with another checkpoint than {checkpoint}; go on with that or name a new folder")


def run_upserts(
    spark: SparkSession,
    source: str,
    arrived: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream that copies arriving load rows to ``arrived``; returns the query.

    With ``available_now`` it processes everything present and stops, which
    suits scheduled runs; otherwise it keeps running.
    """
    check_output(spark, arrived, checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        stream_load_rows(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, epoch: write_epoch(rows, arrived, epoch))
        .trigger(**trigger)
        .start()
    )


def arrived_rows(spark: SparkSession, arrived: str) -> DataFrame:
    """Every load row that has arrived, with its epoch."""
    if table_exists(spark, arrived):
        return spark.read.schema(ARRIVED_SCHEMA).parquet(arrived)
    return spark.createDataFrame([], ARRIVED_SCHEMA)


def quarantined_rows(spark: SparkSession, arrived: str) -> DataFrame:
    """Every rejected load row so far, with all its columns and a reason."""
    return merge.quarantine_rows(arrived_rows(spark, arrived).drop("epoch"))


def current_table(stored: DataFrame, spark: SparkSession, arrived: str) -> DataFrame:
    """The stored table with every accepted streamed version applied: one row per current key.

    The arrived rows are validated once, now, and their newest versions kept
    in the shared folder, as reading the table needs them more than once.
    """
    versions = merge.accepted_versions(arrived_rows(spark, arrived))
    return merge.put_rows(stored, kept(merge.newest_versions(versions)))
