"""The hand-built edge rows: ties, NULL winners, empty lists, overflow and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import lookup, select, spenders
from basketry.operators.merge import merge_batches
from basketry.schema import MissingColumnError, bind_schema
from basketry.sources.keys import key_table
from tests.fixtures import edge_users, items
from tests.conftest import rows_of


def test_user_totals_sum_in_64_bits(spark):
    got = {r.id: r.total_price for r in spenders.user_totals(edge_users(spark)).collect()}
    assert got == {1: 30, 2: 30, 3: 0, 4: 0, 5: 4000, 6: 0, 7: 15, 8: 2147483648}


def test_top_spender_ties_go_to_highest_id(spark):
    got = rows_of(spenders.top_spender_by_country(edge_users(spark)))
    assert got == [("A", 2, "bob", 30), ("B", 5, None, 4000), ("C", 8, "fay", 2147483648)]


def test_bottom_spender_counts_empty_and_null_lists_as_zero(spark):
    got = rows_of(spenders.bottom_spender_by_country(edge_users(spark)))
    assert got == [("A", 4, "dee", 0), ("B", 6, "eve", 0), ("C", 8, "fay", 2147483648)]


def test_extremes_and_report_agree_with_winners(spark):
    users = edge_users(spark)
    ext = {r.country: (r.max_total, r.min_total) for r in spenders.total_extremes_by_country(users).collect()}
    rep = {r.country: r for r in spenders.spender_report(users).collect()}
    for country, (hi, lo) in ext.items():
        assert rep[country].top_total == hi and rep[country].bottom_total == lo
    assert rep["B"].top_username is None


def test_top_k_and_rank_orders(spark):
    users = edge_users(spark)
    topk = rows_of(spenders.top_k_spenders_by_country(users, 2))
    assert ("A", 2, "bob", 30, 1) in topk and ("A", 1, "ann", 30, 2) in topk
    ranks = {(r.country, r.id): r.spend_rank for r in spenders.spend_rank_within_country(users).collect()}
    assert ranks[("A", 2)] == 1 and ranks[("A", 1)] == 2 and ranks[("A", 4)] == 3
    assert ranks[("A", 3)] == 4 and ranks[("C", 8)] == 1


def test_lookup_join_repeats_rows_per_key_and_ignores_null_and_unknown(spark):
    keys = key_table(spark, ["A", "A", "Z", None])
    joined = lookup.lookup_join(edge_users(spark), keys)
    assert joined.count() == 8
    assert joined.where(F.col("country") == "A").count() == 8
    assert lookup.count_lookup_join(edge_users(spark), keys).first().row_count == 8


def test_filter_in_ignores_null_and_repeats(spark):
    got = select.filter_country_in(edge_users(spark), ["A", "A", None])
    assert got.count() == 4


def test_merge_replaces_whole_row_and_adds_new_key(spark):
    from tests.fixtures import batches_df
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 1, 0)
    batch = batches_df(
        spark,
        [
            (1, t, "A", 1, None, None, items(5), None),
            (1, t, "B", 1, 20, "100-100-1000", items(7), "gus"),
        ],
    )
    merged = {(r.country, r.id): r for r in merge_batches(edge_users(spark), batch).collect()}
    assert len(merged) == 9
    assert merged[("A", 1)].username is None and merged[("A", 1)].purchases[0].item_price == 5
    assert merged[("B", 1)].username == "gus"


def test_bind_schema_fails_naming_missing_column(spark):
    df = edge_users(spark).drop("age")
    with pytest.raises(MissingColumnError, match="age"):
        bind_schema(df)
    nested = spark.createDataFrame(
        [("A", 1, 3, "p", [(1, 5)], "u")],
        "country string, id bigint, age int, phonenumber string, "
        "purchases array<struct<item_id:int,item_price:int>>, username string",
    )
    with pytest.raises(MissingColumnError, match="item_name"):
        bind_schema(nested)


def test_bind_schema_drops_extra_columns_and_keeps_order(spark):
    df = edge_users(spark).withColumn("extra", F.lit(1)).select("username", "extra", "id", "country",
                                                                "purchases", "phonenumber", "age")
    bound = bind_schema(df)
    assert bound.columns == ["country", "id", "age", "phonenumber", "purchases", "username"]
    assert rows_of(bound) == rows_of(edge_users(spark))


def test_cached_slice_is_released_after_use(spark):
    sliced = select.filter_country_in(edge_users(spark), ["A", "B"])
    with select.cached_slice(sliced) as kept:
        assert kept.is_cached and kept.count() == 7
        assert kept.where(F.col("country") == "B").count() == 3
    assert not sliced.is_cached
