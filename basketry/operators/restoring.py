"""Filling the gaps of the merged user table with the last value known for each user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators import merge
from basketry.operators.touched import rows_with_keys, rows_without_keys
from basketry.schema import KEY_COLUMNS, PAYLOAD_COLUMNS

_FILLED = ("age", "phonenumber", "purchases", "username")


def _gap(value: Column, name: str) -> Column:
    return value.isNull() | (F.size(value) == 0) if name == "purchases" else value.isNull()


def restore_lost_values(stored: DataFrame, batches: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """The stored table with all load batches merged in and every gap filled; ``restored`` names the filled columns.

    A gap is a NULL, or a missing or empty purchase list; '' is a value.  It
    takes the newest value that an earlier accepted row of the user holds, or
    else the stored row.  Users whom no load touches have nothing to fill
    gaps from, so their rows are passed through without being shuffled.
    ``versions`` are the accepted versions of the load rows, where they are at hand.
    """
    versions = merge.accepted_versions(batches) if versions is None else versions
    touched = rows_with_keys(stored, versions).select(
        F.lit(None).cast("bigint").alias("batch_id"), *KEY_COLUMNS, F.struct(*_FILLED).alias("payload")
    )
    order = F.struct(F.col("batch_id").isNotNull(), F.col("batch_id"))
    payload = lambda name: F.col(f"payload.{name}")
    last_known = [F.max_by(payload(c), F.when(~_gap(payload(c), c), order)).alias(f"last_{c}") for c in _FILLED]
    newest = touched.unionByName(versions.select("batch_id", *KEY_COLUMNS, F.struct(*map(payload, _FILLED)).alias("payload")))
    newest = newest.groupBy(*KEY_COLUMNS).agg(F.max_by("payload", order).alias("payload"), *last_known)
    lost = {c: _gap(payload(c), c) & F.col(f"last_{c}").isNotNull() for c in _FILLED}
    filled = {c: F.when(lost[c], F.col(f"last_{c}")).otherwise(payload(c)).alias(c) for c in _FILLED}
    restored = F.array_compact(F.array(*(F.when(lost[c], c) for c in _FILLED))).alias("restored")
    untouched = rows_without_keys(stored, versions).select(*PAYLOAD_COLUMNS, F.array().cast("array<string>").alias("restored"))
    return untouched.unionByName(newest.select(*KEY_COLUMNS, *filled.values(), restored).select(*PAYLOAD_COLUMNS, "restored"))


RESTORE_LOST_VALUES_SQL = """
WITH versions AS (
  SELECT NULL::BIGINT AS batch_id, country, id, age, phonenumber, purchases, username FROM user_history
  UNION ALL
  SELECT batch_id, country, id, any_value(p).age, any_value(p).phonenumber, any_value(p).purchases, any_value(p).username
  FROM (SELECT batch_id, country, id, {'age': age, 'phonenumber': phonenumber, 'purchases': purchases, 'username': username} AS p
    FROM history_batches WHERE country IS NOT NULL AND id IS NOT NULL)
  GROUP BY batch_id, country, id HAVING count(DISTINCT p) = 1),
ranked AS (
  SELECT *, row_number() OVER newest AS r,
    first_value(age IGNORE NULLS) OVER known AS last_age,
    first_value(phonenumber IGNORE NULLS) OVER known AS last_phone,
    first_value(username IGNORE NULLS) OVER known AS last_name,
    first_value(CASE WHEN len(purchases) > 0 THEN purchases END IGNORE NULLS) OVER known AS last_purchases
  FROM versions
  WINDOW newest AS (PARTITION BY country, id ORDER BY batch_id DESC NULLS LAST),
    known AS (PARTITION BY country, id ORDER BY batch_id DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT country, id, coalesce(age, last_age) AS age, coalesce(phonenumber, last_phone) AS phonenumber,
  CASE WHEN coalesce(len(purchases), 0) = 0 THEN coalesce(last_purchases, purchases) ELSE purchases END AS purchases,
  coalesce(username, last_name) AS username,
  list_filter([CASE WHEN age IS NULL AND last_age IS NOT NULL THEN 'age' END,
    CASE WHEN phonenumber IS NULL AND last_phone IS NOT NULL THEN 'phonenumber' END,
    CASE WHEN coalesce(len(purchases), 0) = 0 AND last_purchases IS NOT NULL THEN 'purchases' END,
    CASE WHEN username IS NULL AND last_name IS NOT NULL THEN 'username' END], lambda x: x IS NOT NULL) AS restored
FROM ranked WHERE r = 1
"""
