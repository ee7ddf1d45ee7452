"""Queries over the load batches: validation, repeats, arrival and merge effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import accounts, load_checks, merge, replay, restoring, versions
from basketry.sources.tables import read_blank_requests, read_history_batches, read_user_history


def dedupe_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats of load rows within each batch, collapsed and counted."""
    return merge.dedupe_batch_rows(read_history_batches(spark, data_dir))


def quarantine_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows the merge rejects, each with the reason."""
    return merge.quarantine_rows(read_history_batches(spark, data_dir))


def late_arrival_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch that arrived after a newer batch had begun arriving."""
    return merge.late_arrival_by_batch(read_history_batches(spark, data_dir))


def hourly_arrival_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows per UTC hour of arrival, computed over the whole table at once."""
    return merge.hourly_arrival_counts(read_history_batches(spark, data_dir))


def batch_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected, inserted, updated and unchanged counts per batch."""
    return merge.batch_change_summary(
        read_user_history(spark, data_dir), read_history_batches(spark, data_dir)
    )


def user_total_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose total changes when all batches are merged."""
    return merge.user_total_changes(
        read_user_history(spark, data_dir), read_history_batches(spark, data_dir)
    )


def merged_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table with all load batches merged in (not written anywhere)."""
    return merge.merge_batches(
        read_user_history(spark, data_dir), read_history_batches(spark, data_dir)
    )


def upserted_user_history(spark: SparkSession, data_dir: str, batch_id: int = 1) -> DataFrame:
    """The user table with one load batch merged in (not written anywhere)."""
    return merge.upsert_batch(
        read_user_history(spark, data_dir), read_history_batches(spark, data_dir), batch_id
    )


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user, with the batches it was valid for."""
    return versions.user_versions(read_user_history(spark, data_dir), read_history_batches(spark, data_dir))


def replayed_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table with all batches and blanking requests applied in time order (not written anywhere)."""
    return replay.replay_loads_and_blanks(
        read_user_history(spark, data_dir), read_history_batches(spark, data_dir), read_blank_requests(spark, data_dir)
    )


def link_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that share a phone number or a purchase list, in groups."""
    return accounts.link_duplicate_accounts(read_user_history(spark, data_dir), read_history_batches(spark, data_dir))


def flag_unusual_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every load, and which depart from the loads before."""
    return load_checks.flag_unusual_loads(read_history_batches(spark, data_dir))


def restored_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged user table with gaps filled by the last known values (not written anywhere)."""
    return restoring.restore_lost_values(read_user_history(spark, data_dir), read_history_batches(spark, data_dir))
