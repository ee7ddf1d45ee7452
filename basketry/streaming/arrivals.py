"""Arrival counts of load rows per UTC hour, kept by a streaming aggregation.

No watermark is set: the result must count every row, late ones included,
and the state is one small row per hour of arrival.  Each micro-batch emits
only the hours whose counts changed (update mode) and writes them under its
epoch; :func:`read_hourly_counts` takes each hour's latest count.
Nothing is rewritten, so a long-running stream leaves no replaced copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.sinks import table_exists
from basketry.streaming.upserts import check_output, stream_load_rows, write_epoch

# One published row: an hour's counts as of an epoch.
HOURLY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("null_key_rows", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Rows and NULL-key rows per whole UTC hour of ``loaded_at``."""
    no_key = F.col("country").isNull() | F.col("id").isNull()
    return (
        rows.groupBy(F.window("loaded_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(no_key).alias("null_key_rows"))
        .select(F.col("w.start").alias("window_start"), "n_rows", "null_key_rows")
    )


# Every task reports on the state of all partitions, and each holds only some of the hours.
_STATE_PARTITIONS = 8


@contextmanager
def _few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """A stream started within keeps its state in few partitions; the session's setting is the same afterwards."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), _STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_hourly_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream; every micro-batch writes the hours it changed under ``output``."""
    check_output(spark, output, checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    stream = (
        hourly_counts(stream_load_rows(spark, source, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda counts, epoch: write_epoch(counts, output, epoch))
        .trigger(**trigger)
    )
    with _few_state_partitions(spark):
        return stream.start()


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current count of every hour: its row from the latest epoch that changed it."""
    if table_exists(spark, output):
        published = spark.read.schema(HOURLY_COUNTS_SCHEMA).parquet(output)
    else:
        published = spark.createDataFrame([], HOURLY_COUNTS_SCHEMA)
    latest = published.groupBy("window_start").agg(
        F.max_by(F.struct("n_rows", "null_key_rows"), F.col("epoch")).alias("c")
    )
    return latest.select("window_start", "c.n_rows", "c.null_key_rows")
