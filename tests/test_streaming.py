"""Streaming merge: restarts, late rows of older batches, late conflicts, and arrival counts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from basketry.operators import merge
from basketry.schema import USER_HISTORY_SCHEMA
from basketry.streaming import arrivals, summaries, upserts
from basketry.operators.spenders import top_spender_by_country
from tests.conftest import rows_of
from tests.fixtures import batches_df, items

T0 = dt.datetime(2026, 3, 2, 2, 0)

STORED = [
    ("X", 1, 30, "100-100-1000", items(10), "ann"),
    ("X", 2, 31, "100-100-1000", items(20), "bob"),
    ("Y", 3, 32, "100-100-1000", [], "cy"),
]

# Three arrival files.  Key (X, 1): batch 3 arrives before a late row of
# batch 1, which must not win.  Key (X, 2): batch 2 looks accepted after the
# first file, then a second, different batch-2 row arrives late and undoes it.
FILES = [
    [
        (3, T0, "X", 1, 40, None, items(500), "ann3"),
        (2, T0, "X", 2, 41, None, items(700), "bob2"),
        (2, T0, None, 9, 1, None, [], "nokey"),
    ],
    [
        (1, T0 + dt.timedelta(days=1), "X", 1, 50, None, items(900), "ann1"),
        (1, T0 + dt.timedelta(days=1), "Z", 4, 50, None, items(1), "new"),
        (1, T0 + dt.timedelta(days=1), "Z", 4, 50, None, items(1), "new"),
    ],
    [
        (2, T0 + dt.timedelta(days=2), "X", 2, 42, None, items(800), "bob2b"),
        (2, T0 + dt.timedelta(days=2), "Y", 3, 43, None, items(5, 6), "cy2"),
    ],
]


def _write(spark, src, rows):
    batches_df(spark, rows).coalesce(1).write.mode("append").parquet(src)


def _run(spark, root):
    query = upserts.run_upserts(
        spark, root + "/src", root + "/versions", root + "/ckpt", max_files_per_trigger=1
    )
    query.awaitTermination()


def test_the_current_table_groups_arrived_rows_once(spark, tmp_path):
    upserts.write_epoch(batches_df(spark, FILES[0]), str(tmp_path / "arrived"), 0)
    found = upserts.current_table(spark.createDataFrame(STORED, USER_HISTORY_SCHEMA), spark, str(tmp_path / "arrived"))
    assert found.count() == 3 and "batch_id" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_stream_with_restarts_equals_batch_merge(spark):
    root = tempfile.mkdtemp(prefix="basketry-stream-")
    stored = spark.createDataFrame(STORED, USER_HISTORY_SCHEMA)
    _write(spark, root + "/src", FILES[0])
    _run(spark, root)
    first = upserts.current_table(stored, spark, root + "/versions")
    after_first = {(r.country, r.id): r.username for r in first.collect()}
    assert after_first[("X", 1)] == "ann3" and after_first[("X", 2)] == "bob2"

    for rows in FILES[1:]:
        _write(spark, root + "/src", rows)
        _run(spark, root)
    epochs = sorted(os.listdir(root + "/versions"))
    _run(spark, root)
    assert sorted(os.listdir(root + "/versions")) == epochs

    current = upserts.current_table(stored, spark, root + "/versions")
    every = batches_df(spark, [r for rows in FILES for r in rows])
    assert rows_of(current) == rows_of(merge.merge_batches(stored, every))
    final = {(r.country, r.id): r.username for r in current.collect()}
    assert final[("X", 1)] == "ann3"
    assert final[("X", 2)] == "bob"
    assert final[("Z", 4)] == "new"

    quarantined = upserts.quarantined_rows(spark, root + "/versions")
    assert sorted((r.username, r.reason) for r in quarantined.collect()) == [
        ("bob2", "conflicting_key"), ("bob2b", "conflicting_key"), ("nokey", "null_key")
    ]
    assert rows_of(quarantined) == rows_of(merge.quarantine_rows(every))

    assert rows_of(summaries.top_spenders(current)) == rows_of(
        top_spender_by_country(merge.merge_batches(stored, every))
    )


def test_hourly_counts_stream_counts_every_row(spark):
    root = tempfile.mkdtemp(prefix="basketry-hourly-")
    for rows in FILES:
        _write(spark, root + "/src", rows)
    q = arrivals.run_hourly_counts(spark, root + "/src", root + "/out", root + "/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of(arrivals.read_hourly_counts(spark, root + "/out"))
    every = batches_df(spark, [r for rows in FILES for r in rows])
    assert got == rows_of(merge.hourly_arrival_counts(every))


def test_a_stream_that_saw_nothing_leaves_the_table_as_stored(spark):
    root = tempfile.mkdtemp(prefix="basketry-empty-")
    os.makedirs(root + "/src")
    stored = spark.createDataFrame(STORED, USER_HISTORY_SCHEMA)
    _run(spark, root)
    assert rows_of(upserts.current_table(stored, spark, root + "/versions")) == rows_of(stored)
    assert arrivals.read_hourly_counts(spark, root + "/never").count() == 0


def _crash_before_commit(checkpoint):
    """Take back the last commit, as if the stream had died after publishing."""
    commits = [x for x in os.listdir(checkpoint + "/commits") if x.isdigit()]
    last = max(commits, key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_a_crash_between_publishing_and_commit_neither_loses_nor_repeats_rows(spark):
    root = tempfile.mkdtemp(prefix="basketry-crash-")
    _write(spark, root + "/src", FILES[0])

    def count_hours():
        arrivals.run_hourly_counts(spark, root + "/src", root + "/hours", root + "/hours-ckpt").awaitTermination()

    _run(spark, root)
    count_hours()
    _crash_before_commit(root + "/ckpt")
    _crash_before_commit(root + "/hours-ckpt")
    _write(spark, root + "/src", FILES[1])
    _run(spark, root)
    count_hours()
    every = batches_df(spark, FILES[0] + FILES[1])
    assert rows_of(upserts.arrived_rows(spark, root + "/versions").select(*every.columns)) == rows_of(every)
    assert rows_of(arrivals.read_hourly_counts(spark, root + "/hours")) == rows_of(merge.hourly_arrival_counts(every))


def test_a_new_checkpoint_on_an_old_folder_is_an_error(spark):
    root = tempfile.mkdtemp(prefix="basketry-claim-")
    _write(spark, root + "/src", FILES[0])
    _run(spark, root)
    with pytest.raises(ValueError, match="another checkpoint"):
        upserts.run_upserts(spark, root + "/src", root + "/versions", root + "/new-ckpt")


def test_arrival_counts_keep_few_state_partitions(spark, tmp_path):
    batches_df(spark, [(1, None, "X", 3, 31, None, [], "bob")]).write.parquet(f"{tmp_path}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        arrivals.run_hourly_counts(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert 0 < len(glob.glob(f"{tmp_path}/checkpoint/state/0/[0-9]*")) <= 8


def test_country_changes_leave_untouched_totals_where_they_are(spark, tmp_path):
    summaries.save_totals(spark.createDataFrame(STORED, USER_HISTORY_SCHEMA), f"{tmp_path}/totals")
    upserts.write_epoch(batches_df(spark, FILES[0]), f"{tmp_path}/arrived", 0)
    plan = summaries.country_changes(spark, f"{tmp_path}/arrived", f"{tmp_path}/totals")._jdf.queryExecution().optimizedPlan()
    assert "strategy=broadcast" in plan.toString()
