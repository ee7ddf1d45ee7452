"""Every version of each user, with the load batches it was valid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators import merge
from basketry.schema import PAYLOAD_COLUMNS

_VALUES = [c for c in PAYLOAD_COLUMNS if c not in ("country", "id")]


def user_versions(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per version of a key: its payload, ``version``, ``from_batch`` and ``to_batch``.

    Versions count from 1.  ``from_batch`` is NULL for stored rows, and
    ``to_batch`` (the batch that brought the next version) for current ones.
    An accepted row equal to the version before it starts no new one.  The
    history follows from the load rows alone, whatever order they arrived in,
    so late rows and late conflicts correct it when it is read again; give the
    rows of a streamed log to have it current.  A key has at most one version
    per batch, which bounds the work for each.
    """
    payload = F.struct(*_VALUES).alias("payload")
    first = stored.select(F.lit(None).cast("bigint").alias("from_batch"), "country", "id", payload)
    loaded = merge.accepted_versions(batches).select(
        F.col("batch_id").alias("from_batch"), "country", "id", "payload"
    )
    in_turn = Window.partitionBy("country", "id").orderBy(F.col("from_batch").asc_nulls_first())
    number = F.row_number().over(in_turn).cast("bigint")
    return (
        first.unionByName(loaded)
        .withColumn("starts", (number == 1) | ~F.col("payload").eqNullSafe(F.lag("payload").over(in_turn)))
        .where("starts")
        .select(
            "country",
            "id",
            number.alias("version"),
            "from_batch",
            F.lead("from_batch").over(in_turn).alias("to_batch"),
            *[F.col(f"payload.{c}").alias(c) for c in _VALUES],
        )
    )


def as_of(versions: DataFrame, batch_id: int) -> DataFrame:
    """The user table as it was once ``batch_id`` had been applied."""
    begun = F.col("from_batch").isNull() | (F.col("from_batch") <= batch_id)
    ended = F.coalesce(F.col("to_batch") <= batch_id, F.lit(False))
    return versions.where(begun & ~ended).select(*PAYLOAD_COLUMNS)
