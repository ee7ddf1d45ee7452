"""Results do not depend on how the input is split or how many shuffle partitions run."""

from __future__ import annotations

import pytest

from basketry.operators import merge, profile, spenders
from basketry.sources.tables import read_history_batches, read_user_history
from tests.conftest import rows_of

QUERIES = [
    ("top", lambda u, b: spenders.top_spender_by_country(u)),
    ("bottom", lambda u, b: spenders.bottom_spender_by_country(u)),
    ("top_k", lambda u, b: spenders.top_k_spenders_by_country(u, 3)),
    ("rank", lambda u, b: spenders.spend_rank_within_country(u)),
    ("runs", lambda u, b: profile.null_run_audit(u)),
    ("merge", lambda u, b: merge.merge_batches(u, b)),
    ("changes", lambda u, b: merge.batch_change_summary(u, b)),
]


@pytest.mark.parametrize("name,query", QUERIES, ids=[n for n, _ in QUERIES])
def test_same_rows_for_any_split(spark, odd, name, query):
    users, batches = read_user_history(spark, odd), read_history_batches(spark, odd)
    baseline = rows_of(query(users, batches))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        resplit = query(users.repartition(5, "id"), batches.repartition(4))
        assert rows_of(resplit) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
