"""Merging load batches into the stored user table by ``(country, id)``.

Rules, the same everywhere in the package:

* batches apply in ``batch_id`` order, whatever order their rows arrived in;
* within a batch, rows with a NULL country or id are rejected (``null_key``);
* rows equal in all six payload columns count once (NULL equals NULL,
  lists compare element by element; ``loaded_at`` is ignored);
* a key carrying two or more different payloads in one batch is rejected for
  that batch, every one of its rows (``conflicting_key``);
* an accepted row replaces its key's row whole, NULLs included, or adds the key.

Validation groups by (batch, key) and keeps only the smallest and largest
payload, so copies of a row combine before the shuffle however many there
are.  After that a key has at most one version per batch, which bounds every
later per-key group by the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.spend import user_total
from basketry.operators.touched import rows_with_keys, rows_without_keys
from basketry.schema import KEY_COLUMNS, PAYLOAD_COLUMNS

_VALUE_COLUMNS = [c for c in PAYLOAD_COLUMNS if c not in KEY_COLUMNS]


def _payload() -> Column:
    return F.struct(*[F.col(c) for c in _VALUE_COLUMNS])


def _has_key() -> Column:
    return F.col("country").isNotNull() & F.col("id").isNotNull()


def payload_bounds(batches: DataFrame, keyed_only: bool = True, more: Sequence[Column] = ()) -> DataFrame:
    """Smallest and largest payload, and the row count ``n``, per (batch_id, country, id).

    The two payloads are equal exactly when every row of the key in that
    batch has the same payload.  Both only move outwards as rows arrive, so
    bounds computed on parts of a batch combine by taking min and max again.
    With ``keyed_only`` false, rows with a NULL country or id form groups of
    their own.  ``more`` are further aggregates to take along.
    """
    rows = batches.where(_has_key()) if keyed_only else batches
    return rows.groupBy("batch_id", "country", "id").agg(
        F.min(_payload()).alias("lo"), F.max(_payload()).alias("hi"), F.count(F.lit(1)).alias("n"), *more
    )


def versions_from_bounds(grouped: DataFrame, *more: str) -> DataFrame:
    """``accepted`` flag and payload per (batch_id, country, id) from payload bounds, and the columns ``more``."""
    accepted = F.col("lo").eqNullSafe(F.col("hi"))
    return grouped.select(
        "batch_id",
        "country",
        "id",
        accepted.alias("accepted"),
        F.when(accepted, F.col("lo")).alias("payload"),
        *more,
    )


def batch_versions(batches: DataFrame) -> DataFrame:
    """One row per (batch_id, country, id) with a valid key: ``accepted`` and its payload.

    ``payload`` holds the non-key columns; it is NULL when the key conflicts.
    """
    return versions_from_bounds(payload_bounds(batches))


def accepted_versions(batches: DataFrame) -> DataFrame:
    """Accepted (batch_id, key, payload) versions."""
    return batch_versions(batches).where("accepted").drop("accepted")


def quarantine_rows(batches: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Every rejected load row, repeats repeated, with all its columns and a reason.

    ``versions`` are the :func:`batch_versions` of these rows, where they are at hand.
    """
    conflicts = (
        (batch_versions(batches) if versions is None else versions)
        .where(~F.col("accepted"))
        .select(
            F.col("batch_id").alias("__b"),
            F.col("country").alias("__c"),
            F.col("id").alias("__i"),
        )
    )
    keyed = rows_with_keys(batches.where(_has_key()), conflicts.select(F.col("__c").alias("country"), F.col("__i").alias("id")))
    conflicting = keyed.join(
        conflicts,
        (keyed["batch_id"].eqNullSafe(conflicts["__b"]))
        & (keyed["country"] == conflicts["__c"])
        & (keyed["id"] == conflicts["__i"]),
        "left_semi",
    ).withColumn("reason", F.lit("conflicting_key"))
    null_keys = batches.where(~_has_key()).withColumn("reason", F.lit("null_key"))
    return null_keys.unionByName(conflicting)


QUARANTINE_HISTORY_ROWS_SQL = """
WITH conflicts AS (
  SELECT batch_id, country, id FROM history_batches
  WHERE country IS NOT NULL AND id IS NOT NULL
  GROUP BY batch_id, country, id
  HAVING count(DISTINCT (age, phonenumber, purchases, username)) > 1)
SELECT *, 'null_key' AS reason FROM history_batches WHERE country IS NULL OR id IS NULL
UNION ALL
SELECT b.*, 'conflicting_key' AS reason FROM history_batches b
SEMI JOIN conflicts c ON b.batch_id IS NOT DISTINCT FROM c.batch_id
  AND b.country = c.country AND b.id = c.id
"""


def _stored_versions(stored: DataFrame) -> DataFrame:
    return stored.select(
        F.lit(None).cast("bigint").alias("batch_id"), "country", "id", _payload().alias("payload")
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """The user row that each key has after all these ``(batch_id, country, id, payload)`` versions."""
    # Stored rows rank below every batch; among batches the highest id wins.
    order = F.struct(F.col("batch_id").isNotNull(), F.col("batch_id"))
    newest = versions.groupBy("country", "id").agg(
        F.max_by(F.col("payload"), order).alias("payload")
    )
    return newest.select("country", "id", *[F.col(f"payload.{c}").alias(c) for c in _VALUE_COLUMNS])


def apply_versions(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """The stored table with accepted ``(batch_id, country, id, payload)`` versions applied.

    The batch side is reduced to its newest version per key first (at most
    one version per batch and key, so small groups).  Stored rows whose key
    has such a version are dropped by an anti-join and the newest versions
    are added: of the stored table only rows that may have such a key are
    shuffled, and none is aggregated.
    """
    return put_rows(stored, newest_versions(accepted))


def put_rows(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """The stored table with the user rows ``newest``, one per key, added or in place of those with their key."""
    kept = rows_without_keys(stored, newest)
    return kept.select(*PAYLOAD_COLUMNS).unionByName(newest.select(*PAYLOAD_COLUMNS))


def merge_batches(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """The stored table after applying all load batches: one row per final key."""
    return apply_versions(stored, accepted_versions(batches))


def upsert_batch(stored: DataFrame, batches: DataFrame, batch_id: int = 1) -> DataFrame:
    """The stored table after applying one load batch."""
    return merge_batches(stored, batches.where(F.col("batch_id") == F.lit(batch_id)))


def dedupe_batch_rows(batches: DataFrame) -> DataFrame:
    """Exact repeats within a batch collapsed, with their number and first arrival."""
    return batches.groupBy("batch_id", *PAYLOAD_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded_at")
    )


def batch_change_summary(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: input rows, rejected rows, and accepted keys inserted, updated or unchanged.

    One aggregation of the load rows by (batch, key) yields row counts,
    rejections and versions together.  A key's state before a batch is its
    newest earlier version (a batch or the stored row); per key there is at
    most one version per batch, so the window that finds it works on small
    groups, and stored rows of untouched keys never enter it.
    """
    grouped = payload_bounds(batches, keyed_only=False)
    keyed = F.col("country").isNotNull() & F.col("id").isNotNull()
    accepted = keyed & F.col("lo").eqNullSafe(F.col("hi"))
    counts = grouped.groupBy("batch_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(~accepted, F.col("n")).otherwise(F.lit(0))).alias("rejected"),
    )
    batch_side = grouped.where(accepted).select(
        "batch_id", "country", "id", F.col("lo").alias("payload")
    )
    # Only stored rows of keys some batch touches can be updated or left unchanged.
    touched = rows_with_keys(stored, batch_side)
    versions = _stored_versions(touched).unionByName(batch_side)
    order = F.struct(F.col("batch_id").isNotNull(), F.col("batch_id"))
    w = Window.partitionBy("country", "id").orderBy(order)
    chained = versions.select(
        "batch_id",
        "payload",
        F.lag(F.struct(F.lit(True).alias("present"), F.col("payload").alias("p"))).over(w).alias(
            "before"
        ),
    ).where(F.col("batch_id").isNotNull())
    kind = (
        F.when(F.col("before").isNull(), F.lit("inserted"))
        .when(F.col("before.p").eqNullSafe(F.col("payload")), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    per_batch = chained.groupBy(F.col("batch_id").alias("__b")).agg(
        F.count_if(kind == "inserted").alias("inserted"),
        F.count_if(kind == "updated").alias("updated"),
        F.count_if(kind == "unchanged").alias("unchanged"),
    )
    out = counts.join(per_batch, F.col("batch_id").eqNullSafe(F.col("__b")), "left")
    return out.select(
        "batch_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("rejected", "inserted", "updated", "unchanged")],
    )


BATCH_CHANGE_SUMMARY_SQL = """
WITH grouped AS (
  SELECT batch_id, country, id,
    count(DISTINCT (age, phonenumber, purchases, username)) AS nd,
    min((age, phonenumber, purchases, username)) AS payload
  FROM history_batches WHERE country IS NOT NULL AND id IS NOT NULL
  GROUP BY batch_id, country, id),
versions AS (
  SELECT NULL::BIGINT AS batch_id, country, id, (age, phonenumber, purchases, username) AS payload
  FROM user_history
  UNION ALL SELECT batch_id, country, id, payload FROM grouped WHERE nd = 1),
chained AS (
  SELECT batch_id, payload,
    lag(payload) OVER w AS before, lag(1) OVER w AS present
  FROM versions
  WINDOW w AS (PARTITION BY country, id ORDER BY batch_id NULLS FIRST)),
kinds AS (
  SELECT batch_id,
    count(*) FILTER (WHERE present IS NULL) AS inserted,
    count(*) FILTER (WHERE present IS NOT NULL AND before IS DISTINCT FROM payload) AS updated,
    count(*) FILTER (WHERE present IS NOT NULL AND before IS NOT DISTINCT FROM payload)
      AS unchanged
  FROM chained WHERE batch_id IS NOT NULL GROUP BY batch_id),
rejected AS (
  SELECT b.batch_id, count(*) AS rejected FROM history_batches b
  LEFT JOIN grouped g ON b.batch_id IS NOT DISTINCT FROM g.batch_id
    AND b.country = g.country AND b.id = g.id
  WHERE b.country IS NULL OR b.id IS NULL OR g.nd > 1
  GROUP BY b.batch_id),
sizes AS (SELECT batch_id, count(*) AS n_rows FROM history_batches GROUP BY batch_id)
SELECT s.batch_id, s.n_rows, coalesce(r.rejected, 0) AS rejected,
  coalesce(k.inserted, 0) AS inserted, coalesce(k.updated, 0) AS updated,
  coalesce(k.unchanged, 0) AS unchanged
FROM sizes s LEFT JOIN rejected r ON s.batch_id IS NOT DISTINCT FROM r.batch_id
LEFT JOIN kinds k ON s.batch_id IS NOT DISTINCT FROM k.batch_id
"""


def user_total_changes(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Keys whose total differs after merging all batches, or that are new: old and new totals.

    Only totals of touched keys travel through the shuffle, not whole rows.
    """
    order = F.struct(F.col("batch_id").isNotNull(), F.col("batch_id"))
    new = accepted_versions(batches).select(
        "batch_id", "country", "id", user_total(F.col("payload.purchases")).alias("t")
    )
    # Keys no batch touches keep their total, so only touched stored rows take part.
    touched = rows_with_keys(stored, new)
    old = touched.select(
        F.lit(None).cast("bigint").alias("batch_id"), "country", "id", user_total().alias("t")
    )
    per_key = old.unionByName(new).groupBy("country", "id").agg(
        F.max_by("t", order).alias("new_total"),
        F.max(F.when(F.col("batch_id").isNull(), F.col("t"))).alias("old_total"),
        F.count_if(F.col("batch_id").isNull()).alias("stored"),
    )
    changed = (F.col("stored") == 0) | ~F.col("old_total").eqNullSafe(F.col("new_total"))
    return per_key.where(changed).select("country", "id", "old_total", "new_total")


def late_arrival_by_batch(batches: DataFrame) -> DataFrame:
    """Per batch: rows, rows that arrived after a newer batch had begun arriving, last arrival.

    The first arrival of every batch is a small per-batch table; the cut-off
    of a batch is the earliest first arrival of any higher batch, a running
    minimum over that small table.
    """
    firsts = batches.groupBy("batch_id").agg(F.min("loaded_at").alias("first_arrival"))
    later = Window.orderBy(F.col("batch_id").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoffs = firsts.select(
        F.col("batch_id").alias("__b"), F.min("first_arrival").over(later).alias("cutoff")
    )
    marked = batches.select("batch_id", "loaded_at").join(
        cutoffs, F.col("batch_id").eqNullSafe(F.col("__b")), "left"
    )
    return marked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("loaded_at") > F.col("cutoff")).alias("late_rows"),
        F.max("loaded_at").alias("last_arrival"),
    )


def hourly_arrival_counts(batches: DataFrame) -> DataFrame:
    """Rows per whole UTC hour of arrival, and how many of them lack a key."""
    return (
        batches.groupBy(F.window("loaded_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~_has_key()).alias("null_key_rows"),
        )
        .select(F.col("w.start").alias("window_start"), "n_rows", "null_key_rows")
    )


USER_TOTAL_CHANGES_SQL = """
WITH grouped AS (
  SELECT batch_id, country, id,
    count(DISTINCT {'age': age, 'phonenumber': phonenumber, 'purchases': purchases,
                    'username': username}) AS nd,
    min({'age': age, 'phonenumber': phonenumber, 'purchases': purchases,
         'username': username}) AS payload
  FROM history_batches WHERE country IS NOT NULL AND id IS NOT NULL
  GROUP BY batch_id, country, id),
newest AS (
  SELECT country, id, payload FROM grouped WHERE nd = 1
  QUALIFY row_number() OVER (PARTITION BY country, id ORDER BY batch_id DESC) = 1),
old AS (
  SELECT country, id, CAST(coalesce(list_sum([coalesce(CAST(p.item_price AS BIGINT), 0)
    FOR p IN purchases]), 0) AS BIGINT) AS old_total FROM user_history)
SELECT n.country, n.id, o.old_total,
  CAST(coalesce(list_sum([coalesce(CAST(p.item_price AS BIGINT), 0)
    FOR p IN n.payload.purchases]), 0) AS BIGINT) AS new_total
FROM newest n LEFT JOIN old o ON n.country = o.country AND n.id = o.id
WHERE o.old_total IS NULL OR o.old_total <> new_total
"""

LATE_ARRIVAL_BY_BATCH_SQL = """
WITH firsts AS (SELECT batch_id, min(loaded_at) AS f FROM history_batches GROUP BY batch_id),
cut AS (
  SELECT batch_id, min(f) OVER (ORDER BY batch_id DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cutoff FROM firsts)
SELECT b.batch_id, count(*) AS n_rows,
  count(*) FILTER (WHERE b.loaded_at > c.cutoff) AS late_rows, max(b.loaded_at) AS last_arrival
FROM history_batches b JOIN cut c ON b.batch_id = c.batch_id GROUP BY b.batch_id
"""

DEDUPE_BATCH_ROWS_SQL = """
SELECT batch_id, country, id, age, phonenumber, purchases, username,
  count(*) AS copies, min(loaded_at) AS first_loaded_at
FROM history_batches GROUP BY ALL
"""

HOURLY_ARRIVAL_COUNTS_SQL = """
SELECT date_trunc('hour', loaded_at) AS window_start, count(*) AS n_rows,
  count(*) FILTER (WHERE country IS NULL OR id IS NULL) AS null_key_rows
FROM history_batches GROUP BY 1
"""


_PAYLOAD_SQL = (
    "{'age': age, 'phonenumber': phonenumber, 'purchases': purchases, 'username': username}"
)
_TOTAL_SQL = (
    "CAST(coalesce(list_sum([coalesce(CAST(p.item_price AS BIGINT), 0) FOR p IN purchases]), 0)"
    " AS BIGINT)"
)


def _merge_sql(batch_filter: str) -> str:
    """Expected-result SQL of the merge of the batches selected by ``batch_filter`` into user_history."""
    return f"""
WITH grouped AS (
  SELECT batch_id, country, id, count(DISTINCT {_PAYLOAD_SQL}) AS nd, min({_PAYLOAD_SQL}) AS payload
  FROM history_batches
  WHERE country IS NOT NULL AND id IS NOT NULL AND {batch_filter}
  GROUP BY batch_id, country, id),
newest AS (
  SELECT country, id, payload FROM grouped WHERE nd = 1
  QUALIFY row_number() OVER (PARTITION BY country, id ORDER BY batch_id DESC) = 1)
SELECT country, id, payload.age AS age, payload.phonenumber AS phonenumber,
  payload.purchases AS purchases, payload.username AS username FROM newest
UNION ALL
SELECT u.* FROM user_history u ANTI JOIN newest n ON u.country = n.country AND u.id = n.id
"""


MERGE_ALL_BATCHES_SQL = _merge_sql("true")
UPSERT_HISTORY_BATCH_SQL = _merge_sql("batch_id = 1")

APPEND_HISTORY_ROWS_SQL = """
SELECT * FROM user_history
UNION ALL
SELECT country, id, age, phonenumber, purchases, username FROM history_batches WHERE batch_id = 1
"""

OVERWRITE_HISTORY_TABLE_SQL = """
SELECT country, id, age, phonenumber, purchases, username FROM history_batches WHERE batch_id = 1
"""

MERGED_COUNTRY_SPEND_SUMMARY_SQL = f"""
WITH merged AS ({MERGE_ALL_BATCHES_SQL})
SELECT country, count(*) AS users, CAST(sum({_TOTAL_SQL}) AS BIGINT) AS total_spend,
  max({_TOTAL_SQL}) AS max_total, min({_TOTAL_SQL}) AS min_total
FROM merged GROUP BY country
"""

MERGED_TOP_SPENDER_SQL = f"""
WITH merged AS ({MERGE_ALL_BATCHES_SQL})
SELECT country, id, username, total_price FROM (
  SELECT country, id, username, {_TOTAL_SQL} AS total_price FROM merged)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY total_price DESC, id DESC) = 1
"""

MERGED_SPEND_CHANGES_SQL = f"""
WITH merged AS ({MERGE_ALL_BATCHES_SQL}),
now AS (SELECT country, count(*) AS users, CAST(sum({_TOTAL_SQL}) AS BIGINT) AS spend FROM merged GROUP BY country),
old AS (SELECT country, count(*) AS users, CAST(sum({_TOTAL_SQL}) AS BIGINT) AS spend FROM user_history GROUP BY country)
SELECT now.country, now.users, now.spend AS total_spend,
  now.users - coalesce(old.users, 0) AS users_change, now.spend - coalesce(old.spend, 0) AS spend_change
FROM now LEFT JOIN old ON now.country IS NOT DISTINCT FROM old.country
"""
