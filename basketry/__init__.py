"""basketry: analytics over customer purchase histories, written for Spark.

Each stored row is one user of a country with a nested, ordered list of
purchases.  The package reads and writes such tables, filters and looks them
up by key, totals each user's spending, ranks and summarises spenders per
country, merges daily load batches, blanks columns over id ranges and
generates reproducible synthetic tables.  Every function takes and returns
Spark DataFrames; the heavy lifting stays inside Spark's optimizer and
executors.
"""

from basketry.schema import (
    PAYLOAD_COLUMNS,
    PURCHASE_TYPE,
    USER_HISTORY_SCHEMA,
    bind_schema,
)

__all__ = ["PAYLOAD_COLUMNS", "PURCHASE_TYPE", "USER_HISTORY_SCHEMA", "bind_schema"]
