"""Separating the stored rows that loads touch from the others."""

from __future__ import annotations

import pytest

from basketry.operators import merge, touched
from basketry.schema import USER_HISTORY_SCHEMA
from tests.conftest import rows_of
from tests.fixtures import batches_df, items


def _stored(spark):
    keys = [(c, i) for c in ("X", "Y", "", None) for i in (*range(60), None)]
    rows = [(*key, 30, None, items(5), "ann") for key in keys]
    return spark.createDataFrame(rows + rows[:9], USER_HISTORY_SCHEMA)


@pytest.mark.parametrize("bits", [2**27, 2**3])
def test_rows_part_exactly_by_key_however_few_bits_there_are(spark, monkeypatch, bits):
    monkeypatch.setattr(touched, "_BITS", bits)
    stored = _stored(spark)
    keys = stored.where("id % 7 = 0 or id is null or country = ''").select("country", "id")
    assert rows_of(touched.rows_with_keys(stored, keys)) == rows_of(stored.join(keys, ["country", "id"], "left_semi"))
    assert rows_of(touched.rows_without_keys(stored, keys)) == rows_of(stored.join(keys, ["country", "id"], "left_anti"))
    assert rows_of(touched.rows_without_keys(stored, keys.limit(0))) == rows_of(stored)


@pytest.fixture
def no_broadcasts(spark):
    """Joins as for large tables, which Spark does not broadcast by itself."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_merges_and_summaries_leave_untouched_rows_where_they_are(spark, no_broadcasts):
    stored, batches = _stored(spark), batches_df(spark, [(1, None, "X", 3, 31, None, items(7), "bob")])
    for found in (merge.merge_batches(stored, batches), merge.batch_change_summary(stored, batches)):
        assert "strategy=broadcast" in found._jdf.queryExecution().optimizedPlan().toString()
