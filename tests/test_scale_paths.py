"""Skew-safe ranking, range joins and sketches, checked against exact brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketry.operators import approx, spenders
from basketry.operators.ordering import with_position
from basketry.schema import BLANK_REQUESTS_SCHEMA, USER_HISTORY_SCHEMA
from basketry.sources.tables import read_user_history
from tests.conftest import rows_of


def _hot_users(spark, n=3000):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        # Two thirds of the rows share one country, the rest spread thin.
        country = "Hot" if i % 3 else rng.choice(["a", "b", "c", "d"])
        prices = [rng.randint(-5, 50) for _ in range(rng.randint(0, 3))]
        rows.append((country, i, 30, None, [(j + 1, "widget", p) for j, p in enumerate(prices)], None))
    return spark.createDataFrame(rows, USER_HISTORY_SCHEMA)


def test_rank_with_a_hot_country_matches_sorting(spark):
    users = _hot_users(spark).repartition(5)
    got = {(r.country, r.id): r.spend_rank for r in spenders.spend_rank_within_country(users).collect()}
    by_country = {}
    for r in spenders.user_totals(users).collect():
        by_country.setdefault(r.country, []).append((r.total_price, r.id))
    for country, rows in by_country.items():
        for rank, (_, id_) in enumerate(sorted(rows, reverse=True), start=1):
            assert got[(country, id_)] == rank


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = sorted((r.v, r.p) for r in with_position(df, [F.col("v").asc()], "p").collect())
    assert [p for _, p in got] == list(range(1, 5001))


def test_rank_plan_has_no_window_over_a_whole_country(spark):
    plan = spenders.spend_rank_within_country(_hot_users(spark))._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in plan and "ExistingRDD" in plan


def _requests(spark):
    rows = [
        (1, "age", 10, 100, None),
        (2, "age", 50, 100, None),
        (3, "purchases", 0, 20000, None),
        (4, "username", None, 100, None),
        (5, "Age", 10, 100, None),
        (6, "phonenumber", 4090, 20, None),
        (7, "phonenumber", 100, 0, None),
        (8, "phonenumber", 100, -3, None),
        (9, "username", 2990, 1, None),
        (10, " age", 1, 1, None),
        (11, "email", 1, 1, None),
    ]
    return spark.createDataFrame(rows, BLANK_REQUESTS_SCHEMA)


def test_sketches_stay_within_tolerance(spark, sf01):
    users = read_user_history(spark, sf01)
    exact = {r.country: r.n for r in users.groupBy("country").agg(F.count_distinct("username").alias("n")).collect()}
    for r in approx.approx_distinct_usernames_by_country(users).collect():
        e = exact[r.country]
        assert abs(r.distinct_usernames - e) <= (2 if e < 40 else 0.05 * e)
    exact_items = users.select(F.explode("purchases.item_name").alias("n")).where("n is not null").distinct().count()
    est = approx.approx_distinct_item_names(users).first().distinct_item_names
    assert abs(est - exact_items) <= 0.05 * exact_items
    totals = {}
    for r in spenders.user_totals(users).collect():
        totals.setdefault(r.country, []).append(r.total_price)
    import math

    for r in approx.approx_spend_quantiles_by_country(users).collect():
        t = sorted(totals[r.country])
        n = len(t)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(t) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= math.ceil(0.01 * n)
        assert r.p50 <= r.p90 <= r.p99


def test_rank_is_exact_when_range_bounds_come_from_a_sample(spark, data_root):
    # At this size the range partitioner samples keys instead of reading them all,
    # so positions and per-partition counts must come from one materialization.
    import os

    from tests.conftest import duck, sql_rows

    folder = os.path.join(data_root, "sf0.1")
    got = rows_of(spenders.spend_rank_within_country(read_user_history(spark, folder)))
    assert got == sql_rows(duck(folder), spenders.SPEND_RANK_WITHIN_COUNTRY_SQL)
