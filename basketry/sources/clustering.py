"""Row order for tables that are filtered by several columns.

A table sorted by one column lets a filter on that column skip most row
groups, and no filter on another.  Here rows follow a space-filling curve over
all chosen columns: their ranks are cut into equally full steps and the bits of
these steps take turns.  Rows near each other in the file are then near in every
column, so a range of any of them is found in few row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each column is cut into 2**6 steps.
STEP_BITS = 6

#: Error of the step boundaries, as a share of all rows.
_RANK_ERROR = 0.001


def _step(column: str, boundaries: Sequence[float]) -> Column:
    """How many boundaries a value passes; NULL passes none."""
    passed = F.filter(F.array(*map(F.lit, boundaries)), lambda x: F.col(column) > x)
    return F.coalesce(F.size(passed), F.lit(0)) if boundaries else F.lit(0)


def curve_position(df: DataFrame, columns: Sequence[str], bits: int = STEP_BITS) -> Column:
    """Place of a row of ``df`` along the curve through its numeric ``columns``.

    Steps follow the data: boundaries are approximate quantiles, a few dozen
    numbers per column, so skewed columns are cut as finely as even ones.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    steps = [_step(c, sorted(set(found))) for c, found in zip(columns, df.approxQuantile(list(columns), shares, _RANK_ERROR), strict=True)]
    place = F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        for step in steps:
            place = place * 2 + F.shiftright(step, bit).bitwiseAND(F.lit(1))
    return place


def layout_along_curve(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows range-partitioned and sorted along the curve, ready to be written."""
    placed = df.withColumn("place", curve_position(df, columns))
    return placed.repartitionByRange("place", *columns).sortWithinPartitions("place", *columns).drop("place")
