"""Exact positions in a sorted order without funnelling a group into one task.

``Window.partitionBy(g).orderBy(...)`` sends every row of a group to one task.
When one country holds a third of the table, that task sorts a third of the
data alone.  The helpers here instead range-partition on (group, order), which
splits a hot group across many tasks, sort each partition, and turn local
positions into global ones with the row counts of the partitions before it.
Those counts form a table of at most (partitions + groups) rows, summed with a
window over that small table and joined back; Spark's adaptive execution
broadcasts it once its real size is known.

The sorted, tagged rows are materialized once with a reliable checkpoint in
the session's checkpoint folder before they are counted and joined.  Two
separate evaluations could disagree: range bounds come from a random sample
seeded per evaluation, and adaptive execution may coalesce partitions
differently each time.  The checkpoint also cuts the lineage, so a lost
executor costs a re-read, not a re-sort.  The session must name a checkpoint
folder (``SparkContext.setCheckpointDir``, a shared path on a cluster).

The order must be total (no two rows equal in all order columns), so that
positions do not depend on the order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"
_SEQ = "__seq"
_FIRST = "__first"
_BEFORE = "__before"


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``: the 1-based position of each row in ``order`` within its group.

    ``groups`` are column names (NULL is a group of its own); ``order`` holds
    sort expressions such as ``F.desc("total_price")``.  With no groups the
    position is global.  The result is a bigint.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError(
            "exact positions need a checkpoint folder: set spark.checkpoint.dir "
            "(a shared path on a cluster) or call SparkContext.setCheckpointDir"
        )
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    blocks = tagged.groupBy(_PART, *groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_SEQ).alias(_FIRST)
    )
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        F.col(_PART).alias("__bpart"),
        *[F.col(g).alias(f"__b_{g}") for g in groups],
        _FIRST,
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(_BEFORE),
    )
    cond = [F.col(_PART) == F.col("__bpart")] + [
        F.col(g).eqNullSafe(F.col(f"__b_{g}")) for g in groups
    ]
    joined = tagged.join(blocks, cond, "inner")
    position = F.col(_BEFORE) + F.col(_SEQ) - F.col(_FIRST) + F.lit(1)
    return joined.select(*df.columns, position.alias(name))
