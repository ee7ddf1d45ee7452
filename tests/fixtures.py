"""Small user tables built in the tests, with the awkward rows on purpose."""

from __future__ import annotations

from basketry.schema import HISTORY_BATCHES_SCHEMA, USER_HISTORY_SCHEMA


def items(*prices):
    return [(i + 1, "widget", p) for i, p in enumerate(prices)]


# Ties at the top and bottom, empty and NULL lists, a NULL price, a nameless
# winner, a repeated name and a total beyond 32 bits.
EDGE_ROWS = [
    ("A", 1, 30, "100-100-1000", items(10, 20), "ann"),
    ("A", 2, 30, "100-100-1000", items(30), "bob"),
    ("A", 3, 30, "100-100-1000", [], "cy"),
    ("A", 4, 30, "100-100-1000", [], "dee"),
    ("B", 5, 30, "100-100-1000", items(2000, 2000), None),
    ("B", 6, 30, "100-100-1000", None, "eve"),
    ("B", 7, 30, "100-100-1000", items(15, None), "eve"),
    ("C", 8, 30, "100-100-1000", items(2147483647, 1), "fay"),
]


def edge_users(spark):
    return spark.createDataFrame(EDGE_ROWS, USER_HISTORY_SCHEMA)


def batches_df(spark, rows):
    """Load rows given as (batch_id, loaded_at, country, id, age, phone, purchases, username)."""
    return spark.createDataFrame(rows, HISTORY_BATCHES_SCHEMA)
