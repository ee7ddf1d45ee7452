"""Batch jobs that change a stored user table.

Each job takes the table's location and format, does its work as Spark
jobs, writes through :mod:`basketry.sources.sinks` and returns the table as
read back afterwards.  Whole-table replacements are staged: the old table
stays intact until the new rows are completely written, and is kept beside
the table afterwards for rollback.
"""

from __future__ import annotations

import logging
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import activity, anonymous, blanking, country_repair, generation, merge, products, replay, restoring
from basketry.operators.touched import parts_without_keys
from basketry.schema import USER_HISTORY_SCHEMA
from basketry.sources import published, sinks
from basketry.sources.intermediate import kept
from basketry.sources.tables import read_stored_users
from basketry.streaming import upserts

log = logging.getLogger("basketry.jobs")


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return read_stored_users(spark, path, fmt)


def _stored_or_empty(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """The table at ``path``, or an empty user table when nothing is stored there yet."""
    if sinks.table_exists(spark, path):
        return _read(spark, path, fmt)
    return spark.createDataFrame([], USER_HISTORY_SCHEMA)


def _replace(rows: DataFrame, table: str, **how) -> None:
    """Replace a table and log where its previous version went, so that it can be removed or restored."""
    done = sinks.replace_table(rows, table, **how)
    if done.previous:
        log.info("%s replaced; its previous version is %s", done.path, done.previous)


def append_history_rows(
    spark: SparkSession, table: str, batches: DataFrame, batch_id: int = 1, fmt: str = "parquet"
) -> DataFrame:
    """Append the payload of one load batch as plain rows: no key check, nothing rewritten."""
    rows = batches.where(f"batch_id = {int(batch_id)}").select(
        "country", "id", "age", "phonenumber", "purchases", "username"
    )
    sinks.append_rows(rows, table, fmt)
    return _read(spark, table, fmt)


def upsert_history_batch(
    spark: SparkSession, table: str, batches: DataFrame, batch_id: int = 1, fmt: str = "parquet"
) -> DataFrame:
    """Merge one load batch into the table by (country, id) and write the result.

    Where the table is partitioned by country, only the countries that the
    batch changes are read and written, and their untouched rows are not
    shuffled; otherwise the whole table is.  :func:`log_history_batch` writes
    only the batch.
    """
    if not sinks.stored_by_country(spark, table):
        _replace(merge.upsert_batch(_read(spark, table, fmt), batches, batch_id), table, confirm=True, fmt=fmt)
        return _read(spark, table, fmt)
    newest = kept(merge.newest_versions(merge.accepted_versions(batches.where(f"batch_id = {int(batch_id)}"))))
    # one name per directory to be written, which the driver handles one by one anyway
    countries = [row["country"] for row in newest.select("country").distinct().collect()]
    if countries:
        stored = read_stored_users(spark, table, fmt, countries=countries)
        shuffled, unmoved = parts_without_keys(stored, newest)
        sinks.replace_countries(newest.unionByName(shuffled), table, fmt, unmoved=unmoved)
    log.info("%s: batch %d changed %d countries", table, batch_id, len(countries))
    return _read(spark, table, fmt)


def log_history_batch(
    spark: SparkSession, table: str, loads: str, batches: DataFrame, batch_id: int = 1, fmt: str = "parquet"
) -> DataFrame:
    """Merge one load batch into the table by (country, id) without touching it; returns the merged table.

    The batch gets a directory of its own under ``loads``, and all that are
    there apply whenever the table is read like this.  Loading a batch again
    replaces its directory.
    """
    upserts.write_epoch(batches.where(f"batch_id = {int(batch_id)}"), loads, int(batch_id))
    return upserts.current_table(_read(spark, table, fmt), spark, loads)


def write_current_table(
    spark: SparkSession, table: str, arrived: str, target: str, *, confirm: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Write the table with all arrived rows merged in to ``target``, for readers that want plain files.

    ``table`` and the arrived rows stay as they are, so the next run weighs
    late rows and late conflicts of any batch like all others.
    """
    if target.rstrip("/") == table.rstrip("/"):
        raise ValueError("target must not be the stored table, which later conflicts may have to restore rows from")
    _replace(upserts.current_table(_read(spark, table, fmt), spark, arrived), target, confirm=confirm, fmt=fmt)
    return _read(spark, target, fmt)


def ingest_history_batches(
    spark: SparkSession,
    table: str,
    batches: DataFrame,
    quarantine: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Merge all load batches into the table, newest accepted version per key winning.

    Rejected rows are written with their reason to ``quarantine`` first.  The
    quarantine is derived from the whole load table, so it is replaced (not
    appended to), and re-running an ingest leaves both tables as they were.
    Then the merged table replaces the old one.
    """
    versions = kept(merge.batch_versions(batches))
    _replace(merge.quarantine_rows(batches, versions), quarantine, confirm=True, fmt=fmt, by_country=False)
    merged = merge.apply_versions(_read(spark, table, fmt), versions.where("accepted"))
    _replace(merged, table, confirm=True, fmt=fmt)
    return _read(spark, table, fmt)


def replay_loads_and_blanks(
    spark: SparkSession,
    table: str,
    batches: DataFrame,
    requests: DataFrame,
    quarantine: str,
    invalid_requests: str,
    *,
    confirm: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Bring the table up to date from all load batches and blanking requests, each at its own time.

    Rejected load rows and requests that cannot be applied are written with
    their reasons first.  Without ``confirm`` nothing is written at all.
    """
    if not confirm:
        raise sinks.ConfirmationRequired("replay_loads_and_blanks replaces the whole table; pass confirm=True")
    versions = kept(replay.timed_versions(batches))
    _replace(merge.quarantine_rows(batches, versions), quarantine, confirm=True, fmt=fmt, by_country=False)
    _replace(blanking.invalid_blank_requests(requests), invalid_requests, confirm=True, fmt=fmt, by_country=False)
    current = replay.replay_loads_and_blanks(_read(spark, table, fmt), batches, requests, versions)
    _replace(current, table, confirm=True, fmt=fmt)
    return _read(spark, table, fmt)


def build_product_catalog(
    spark: SparkSession, users: DataFrame, catalog: str, purchases: str, *, confirm: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Write the product table to ``catalog`` and every purchase with its product to ``purchases``."""
    _replace(products.purchases_with_product(users), purchases, confirm=confirm, fmt=fmt, by_country=False)
    _replace(products.product_catalog(users), catalog, confirm=confirm, fmt=fmt, by_country=False)
    return spark.read.format(fmt).load(catalog)


def overwrite_history_table(
    spark: SparkSession, table: str, rows: DataFrame, *, confirm: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Replace the whole table with ``rows`` (which may be computed from the table itself)."""
    _replace(rows, table, confirm=confirm, fmt=fmt, by_country=True)
    return _read(spark, table, fmt)


def overwrite_published_table(
    spark: SparkSession, name: str, folder: str, rows: DataFrame, *, confirm: bool = False
) -> DataFrame:
    """Replace all rows of a table in the catalog in one step; readers find the old rows or the new ones."""
    done = published.publish(rows, name, folder, confirm=confirm, buckets=published.buckets_of(spark, name))
    log.info("%s is now %s; its previous version is %s", name, done.table, done.previous)
    return published.read_published(spark, name)


def merge_into_published(
    spark: SparkSession, name: str, folder: str, batches: DataFrame, batch_id: int | None = None
) -> DataFrame:
    """Merge one load batch, or all of them, into a table in the catalog and switch to the result.

    A table bucketed by (country, id) is merged where it lies: only the
    batch rows are shuffled, however large the table.
    """
    chosen = batches if batch_id is None else batches.where(f"batch_id = {int(batch_id)}")
    merged = merge.merge_batches(published.read_published(spark, name), chosen)
    return overwrite_published_table(spark, name, folder, merged, confirm=True)


def repair_country_names(
    spark: SparkSession, table: str, country_names: DataFrame, *, confirm: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Give misspelt countries their listed name in the stored table; returns the rows left as they were.

    Those would share a key with another row.  The old table stays intact if
    the write fails.
    """
    repaired = country_repair.repair_country_names(_read(spark, table, fmt), country_names)
    _replace(repaired.drop("old_country"), table, confirm=confirm, fmt=fmt)
    return country_repair.unrepaired_rows(_read(spark, table, fmt), country_names)


def degrade_by_requests(
    spark: SparkSession,
    table: str,
    requests: DataFrame,
    *,
    confirm: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Apply blanking requests to the table and replace it; the row count does not change."""
    blanked = blanking.degrade_by_requests(_read(spark, table, fmt), requests)
    _replace(blanked, table, confirm=confirm, fmt=fmt)
    return _read(spark, table, fmt)


def partition_history_by_country(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    *,
    confirm: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``source`` as a country-partitioned table sorted by id, replacing ``table``."""
    _replace(source, table, confirm=confirm, fmt=fmt, by_country=True)
    return _read(spark, table, fmt)


def cluster_user_history(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    columns: Sequence[str] = ("id", "age"),
    *,
    confirm: bool = False,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``source`` as a table in which ranges of any of ``columns`` are found in few row groups."""
    _replace(source, table, confirm=confirm, fmt=fmt, options=options, cluster_by=columns)
    return _read(spark, table, fmt)


def draw_blank_starts(n: int, seed: int) -> dict[str, int]:
    """Range starts for the four blanks, drawn from the seed: 0..n-100 (0..n-500 for usernames)."""
    rng = random.Random(seed)
    return {
        "phonenumber": rng.randint(0, max(n - 100, 0)),
        "age": rng.randint(0, max(n - 100, 0)),
        "purchases": rng.randint(0, max(n - 100, 0)),
        "username": rng.randint(0, max(n - 500, 0)),
    }


BLANK_WIDTHS = {"phonenumber": 100, "age": 100, "purchases": 100, "username": 500}


def seed_and_degrade(
    spark: SparkSession,
    table: str,
    country_names: DataFrame,
    *,
    n: int = 20000,
    seed: int = 0,
    starts: dict[str, int] | None = None,
    confirm: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Generate n users, load them by key, read back, blank four ranges and replace the table.

    Generated rows replace stored rows with the same (country, id).  The
    four blanks are one projection over the re-read table.  Without
    ``confirm`` the replacement is refused and the loaded table is left as
    it is.
    """
    if not confirm:
        raise sinks.ConfirmationRequired("seed_and_degrade replaces the whole table; pass confirm=True")
    generated = generation.generate_user_history(spark, country_names, n, seed)
    stored = _stored_or_empty(spark, table, fmt)
    loaded = stored.join(generated.select("country", "id"), ["country", "id"], "left_anti")
    _replace(loaded.unionByName(generated), table, confirm=True, fmt=fmt)
    reread = _read(spark, table, fmt)
    before = reread.count()
    log.info("rows after load: %d", before)
    chosen = draw_blank_starts(n, seed)
    chosen.update(starts or {})
    ranges = {c: (chosen[c], BLANK_WIDTHS[c]) for c in blanking.BLANKABLE_COLUMNS}
    blanked = blanking.blank_ranges(reread, ranges)
    _replace(blanked, table, confirm=True, fmt=fmt)
    result = _read(spark, table, fmt)
    log.info("rows after blanking: %d (ranges %s)", result.count(), ranges)
    return result


def add_load_summaries(spark: SparkSession, batches: DataFrame, summaries: str) -> DataFrame:
    """Store one summary of users per load and country of ``batches`` and return all that are stored.

    Summaries of other loads are neither read nor changed; a load that is
    summarized again replaces its own.
    """
    found = activity.load_summaries(batches)
    writer = found.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id").parquet(summaries)
    return spark.read.schema(found.schema).parquet(summaries)


def restore_lost_values(
    spark: SparkSession,
    stored: DataFrame,
    batches: DataFrame,
    target: str,
    quarantine: str,
    *,
    confirm: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Write the merged user table with its gaps filled to ``target``; rejected load rows go to ``quarantine``."""
    if not confirm:
        raise sinks.ConfirmationRequired("restore_lost_values replaces both tables; pass confirm=True")
    versions = kept(merge.batch_versions(batches))
    _replace(merge.quarantine_rows(batches, versions), quarantine, confirm=True, fmt=fmt, by_country=False)
    restored = restoring.restore_lost_values(stored, batches, versions.where("accepted").drop("accepted"))
    _replace(restored, target, confirm=True, fmt=fmt, by_country=False)
    return spark.read.format(fmt).load(target)


def publish_anonymous_history(
    spark: SparkSession, users: DataFrame, target: str, k: int = 20, *, confirm: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Write the copy of the purchase data that outsiders may see."""
    _replace(anonymous.anonymous_history(users, k), target, confirm=confirm, fmt=fmt, by_country=False)
    return spark.read.format(fmt).load(target)
