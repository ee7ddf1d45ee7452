"""Load batches and blanking requests applied together, each at its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import blanking, merge
from basketry.operators.touched import rows_without_keys
from basketry.schema import KEY_COLUMNS, PAYLOAD_COLUMNS


def timed_versions(batches: DataFrame) -> DataFrame:
    """The batch versions of the load rows, each with the first arrival of its key in the batch."""
    bounds = merge.payload_bounds(batches, more=[F.min("loaded_at").alias("loaded_at")])
    return merge.versions_from_bounds(bounds, "loaded_at")


def replay_loads_and_blanks(
    stored: DataFrame, batches: DataFrame, requests: DataFrame, versions: DataFrame | None = None
) -> DataFrame:
    """The merged user table, with each request applied to the rows that were there at its time.

    A loaded row is as old as the first arrival of its values in the batch it
    comes from; a row that no batch replaced is older than every request.  A
    loaded row without an arrival time, or a request without one, leaves the
    loaded row as it is.  ``versions`` are the :func:`timed_versions` of the
    load rows, where they are at hand.
    """
    versions = timed_versions(batches) if versions is None else versions
    order = F.struct(F.col("batch_id").isNotNull(), F.col("batch_id"))
    newest = (
        versions.where("accepted")
        .groupBy(*KEY_COLUMNS)
        .agg(F.max_by(F.struct("payload.*", "loaded_at"), order).alias("row"))
        .select(*KEY_COLUMNS, "row.*")
    )
    untouched = rows_without_keys(stored, newest).select(*PAYLOAD_COLUMNS)
    loaded = blanking.degrade_by_requests(newest, requests, loaded_at="loaded_at")
    return blanking.degrade_by_requests(untouched, requests).unionByName(loaded.select(*PAYLOAD_COLUMNS))


REPLAY_LOADS_AND_BLANKS_SQL = """
WITH grouped AS (
  SELECT batch_id, country, id, min(loaded_at) AS since,
    count(DISTINCT {'a': age, 'p': phonenumber, 'l': purchases, 'u': username}) AS nd,
    min({'a': age, 'p': phonenumber, 'l': purchases, 'u': username}) AS v
  FROM history_batches WHERE country IS NOT NULL AND id IS NOT NULL GROUP BY batch_id, country, id),
newest AS (
  SELECT country, id, v, since FROM grouped WHERE nd = 1
  QUALIFY row_number() OVER (PARTITION BY country, id ORDER BY batch_id DESC NULLS LAST) = 1),
merged AS (
  SELECT country, id, v.a AS age, v.p AS phonenumber, v.l AS purchases, v.u AS username, since, false AS old FROM newest
  UNION ALL
  SELECT s.country, s.id, s.age, s.phonenumber, s.purchases, s.username, NULL, true
  FROM user_history s ANTI JOIN newest n ON s.country = n.country AND s.id = n.id),
numbered AS (SELECT row_number() OVER () AS k, * FROM merged),
hit AS (
  SELECT m.k, list(r.target_column) AS c FROM numbered m JOIN blank_requests r
  ON r.width > 0 AND m.id >= r.start_id AND m.id < r.start_id + r.width AND (m.old OR m.since <= r.requested_at)
  GROUP BY m.k)
SELECT country, id,
  CASE WHEN coalesce(list_contains(c, 'age'), false) THEN NULL ELSE age END AS age,
  CASE WHEN coalesce(list_contains(c, 'phonenumber'), false) THEN NULL ELSE phonenumber END AS phonenumber,
  CASE WHEN coalesce(list_contains(c, 'purchases'), false) THEN [] ELSE purchases END AS purchases,
  CASE WHEN coalesce(list_contains(c, 'username'), false) THEN NULL ELSE username END AS username
FROM numbered LEFT JOIN hit USING (k)
"""
