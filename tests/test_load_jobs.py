"""The jobs that merge load rows into the user table group those rows only once."""

from __future__ import annotations

import pytest

from basketry.operators import merge
from basketry.plans import jobs
from basketry.schema import BLANK_REQUESTS_SCHEMA
from tests.fixtures import batches_df, edge_users, items


@pytest.fixture
def grouped(monkeypatch):
    """One entry for every time that load rows are grouped by batch and key."""
    calls, bounds = [], merge.payload_bounds
    monkeypatch.setattr(merge, "payload_bounds", lambda *a, **k: calls.append(1) or bounds(*a, **k))
    return calls


def _loads(spark):
    return batches_df(spark, [(1, None, "A", 3, 31, None, items(7), "bob"), (1, None, None, 4, 31, None, [], "cy")])


def test_ingest_groups_load_rows_once(spark, tmp_path, grouped):
    edge_users(spark).write.parquet(f"{tmp_path}/users")
    found = jobs.ingest_history_batches(spark, f"{tmp_path}/users", _loads(spark), f"{tmp_path}/rejected")
    assert (found.count(), spark.read.parquet(f"{tmp_path}/rejected").count(), len(grouped)) == (8, 1, 1)


def test_replay_groups_load_rows_once(spark, tmp_path, grouped):
    edge_users(spark).write.parquet(f"{tmp_path}/users")
    requests = spark.createDataFrame([], BLANK_REQUESTS_SCHEMA)
    folders = (f"{tmp_path}/rejected", f"{tmp_path}/invalid")
    found = jobs.replay_loads_and_blanks(spark, f"{tmp_path}/users", _loads(spark), requests, *folders, confirm=True)
    assert (found.count(), len(grouped)) == (8, 1)


def test_restoring_groups_load_rows_once(spark, tmp_path, grouped):
    folders = (f"{tmp_path}/restored", f"{tmp_path}/rejected")
    found = jobs.restore_lost_values(spark, edge_users(spark), _loads(spark), *folders, confirm=True)
    assert (found.count(), len(grouped)) == (8, 1)
