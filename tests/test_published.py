"""Published tables: one-step replacement, rollback, and merges that leave stored rows in place."""

from __future__ import annotations

import tempfile
import uuid

import pytest

from basketry.operators import merge
from basketry.plans import jobs
from basketry.sources import published
from basketry.sources.tables import read_history_batches, read_user_history
from tests.conftest import rows_of
from tests.fixtures import edge_users


@pytest.fixture
def name():
    return f"users_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="basketry-published-")


@pytest.mark.parametrize("buckets", [None, 3])
def test_a_reader_finds_old_rows_or_new_ones(spark, name, folder, buckets):
    users = edge_users(spark)
    published.publish(users, name, folder, buckets=buckets)
    reading = published.read_published(spark, name)
    first = rows_of(reading)
    assert first == rows_of(users)
    done = published.publish(reading.where("country = 'A'"), name, folder, confirm=True, buckets=buckets)
    assert rows_of(reading) == first  # a read that began before the change ends with the old rows
    assert rows_of(published.read_published(spark, name)) == rows_of(users.where("country = 'A'"))
    published.point_to(spark, name, done.previous)
    assert rows_of(published.read_published(spark, name)) == first


def test_other_tables_are_not_replaced(spark, name, folder):
    spark.range(3).write.option("path", f"{folder}/other").saveAsTable(name)
    with pytest.raises(ValueError, match="another kind"):
        published.publish(edge_users(spark), name, folder, confirm=True)
    assert spark.table(name).count() == 3


def test_country_filters_skip_directories(spark, name, folder):
    published.publish(edge_users(spark), name, folder)
    found = published.read_published(spark, name, with_key=True).where("country_key = '_B'")
    assert {r.country for r in found.collect()} == {"B"}
    assert "PartitionFilters: [isnotnull(country_key" in found._jdf.queryExecution().executedPlan().toString()


def test_merges_move_no_stored_row(spark, sf01, name, folder):
    """With broadcasts off, as for large batches, only the batch side of the join is shuffled."""
    stored, batches = read_user_history(spark, sf01), read_history_batches(spark, sf01)
    published.publish(stored, name, folder, buckets=8)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge.upsert_batch(published.read_published(spark, name), batches, 2)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        stored_side = plan[plan.index("SortMergeJoin") : plan.index("Bucketed: true")]
        found = jobs.merge_into_published(spark, name, folder, batches, 2)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange" not in stored_side
    assert published.buckets_of(spark, name) == 8
    assert rows_of(found) == rows_of(merge.upsert_batch(stored, batches, 2))
