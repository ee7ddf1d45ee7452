"""How the anonymous copy of the purchase data is put together."""

from __future__ import annotations

from basketry.operators import anonymous
from tests.fixtures import edge_users


def test_rows_meet_their_group_without_a_shuffle(spark):
    plan = anonymous.anonymous_history(edge_users(spark), 2)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
