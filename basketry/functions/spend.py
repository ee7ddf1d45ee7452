"""Per-row spend expressions over the nested purchase list.

All of them are plain Catalyst expressions evaluated inside the row: no
explode, no shuffle, no Python.  Extracting ``purchases.item_price`` first lets
the Parquet scan read only the price field of the nested structs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_prices(purchases: str | Column = "purchases") -> Column:
    """The item prices of a list, in list order; NULL list gives NULL, [] gives []."""
    col = F.col(purchases) if isinstance(purchases, str) else purchases
    return col.getField("item_price")


def user_total(purchases: str | Column = "purchases") -> Column:
    """Sum of a row's item prices as a bigint.

    A NULL or empty list and NULL prices add 0; negative prices count as
    given.  Summing in 64 bits means totals never wrap, even at 2**31 - 1 per
    item.
    """
    summed = F.aggregate(
        item_prices(purchases),
        F.lit(0).cast("bigint"),
        lambda acc, price: acc + F.coalesce(price.cast("bigint"), F.lit(0).cast("bigint")),
    )
    return F.coalesce(summed, F.lit(0).cast("bigint"))


def basket_size(purchases: str | Column = "purchases") -> Column:
    """Number of elements of the list; NULL for a NULL list, 0 for []."""
    col = F.col(purchases) if isinstance(purchases, str) else purchases
    return F.when(col.isNotNull(), F.size(col))


def has_purchases(purchases: str | Column = "purchases") -> Column:
    """True when the list holds at least one element."""
    col = F.col(purchases) if isinstance(purchases, str) else purchases
    return F.coalesce(F.size(col) > 0, F.lit(False))
