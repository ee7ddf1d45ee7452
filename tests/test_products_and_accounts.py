"""Products, linked accounts, timed blanking and streamed spend changes, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from basketry.operators import accounts, merge, products
from basketry.operators.components import connected_components
from basketry.plans import jobs
from basketry.schema import USER_HISTORY_SCHEMA
from basketry.sources.tables import read_history_batches, read_user_history
from basketry.streaming import summaries, upserts
from tests.conftest import duck, rows_of, sql_rows
from tests.fixtures import batches_df, items

DAY = dt.datetime(2026, 3, 2)
LATER = dt.datetime(2026, 3, 3)


def users_df(spark, rows):
    return spark.createDataFrame(rows, USER_HISTORY_SCHEMA)


def test_a_catalogue_joins_spellings_and_keeps_unnamed_purchases(spark, tmp_path):
    users = users_df(spark, [
        ("X", 1, 30, None, [(1, " Tea", 5), (2, "tea", None), (3, "tea", -2)], None),
        ("X", 2, 30, None, [(1, "TEA\n", 9), (2, None, 7), None], None),
        ("Y", 3, 30, None, [(1, " ", None)], None),
        ("Y", 4, 30, None, None, None),
    ])
    found = jobs.build_product_catalog(spark, users, f"{tmp_path}/products", f"{tmp_path}/purchases", confirm=True)
    assert sorted(map(tuple, found.collect())) == [("", " ", 1, 1, 1, None, None, 0), ("tea", "tea", 3, 4, 2, -2, 9, 12)]
    written = spark.read.parquet(f"{tmp_path}/purchases")
    assert sorted((x.id, "-" if x["product"] is None else x["product"]) for x in written.collect()) == [
        (1, "tea"), (1, "tea"), (1, "tea"), (2, "-"), (2, "-"), (2, "tea"), (3, ""),
    ]


def test_pairs_count_baskets_once_and_leave_rare_items_out(spark):
    lists = [["a", "b", "a"], ["b", "a"], ["a", "c"], ["b", None], [None], []]
    users = users_df(spark, [("X", i, 30, None, [(0, x, 1) for x in names], None) for i, names in enumerate(lists)])
    found = products.frequently_bought_together(users, one_in=2).collect()
    # Four baskets; two of them hold both a and b, of three that hold each.
    assert sorted((x.item, x.other_item, x.users_both) for x in found) == [("a", "b", 2), ("b", "a", 2)]
    assert all(x.confidence == pytest.approx(2 / 3) and x.lift == pytest.approx(8 / 9) for x in found)


def test_accounts_chain_through_numbers_and_lists(spark):
    pair = items(1, 2)
    stored = users_df(spark, [
        ("B", 7, 30, "+1 555-100-2000", [], None),
        ("A", 7, 30, "(555) 100 2000", pair, None),
        ("C", 9, 30, None, pair, None),
        ("C", 10, 30, "100-2000", items(1), None),  # too few digits and items
        ("D", 11, 30, "100-2000", items(1), None),
        (None, 1, 30, "5551002000", pair, None),
    ])
    loaded = batches_df(spark, [(1, DAY, "D", 12, 30, "1111111111", pair[::-1], None), (2, DAY, "D", 11, 30, "91111111111", None, None)])
    found = sorted(map(tuple, accounts.link_duplicate_accounts(stored, loaded).collect()))
    assert found == [
        ("A", 7, "A", 7, 3), ("B", 7, "A", 7, 3), ("C", 9, "A", 7, 3), ("D", 11, "D", 11, 2), ("D", 12, "D", 11, 2),
    ]
    assert accounts.link_duplicate_accounts(stored.limit(0), loaded.limit(0)).count() == 0


def test_account_groups_match_a_search_from_account_to_account(spark, odd):
    stored, loaded = read_user_history(spark, odd), read_history_batches(spark, odd)
    holders, marks = {}, {}
    for row in [*stored.collect(), *loaded.collect()]:
        if row.country is None or row.id is None:
            continue
        digits = "".join(x for x in row.phonenumber or "" if x in "0123456789")
        bought = tuple(row.purchases or ())
        for mark in [digits[-10:]] * (len(digits) >= 10) + [bought] * (len(bought) >= 2):
            holders.setdefault(mark, set()).add((row.id, row.country))
            marks.setdefault((row.id, row.country), set()).add(mark)
    expected, seen = set(), set()
    for account in sorted(marks):
        group, queue = {account}, [account]
        while queue and account not in seen:
            near = {x for mark in marks[queue.pop()] for x in holders[mark]} - group
            group |= near
            queue.extend(near)
        if account not in seen and len(group) > 1:
            expected |= {(c, i, account[1], account[0], len(group)) for i, c in group}
        seen |= group
    found = [tuple(x) for x in accounts.link_duplicate_accounts(stored, loaded).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).selectExpr("id a", "id + 1 b")
    assert {tuple(x) for x in connected_components(links).collect()} == {(i, 1) for i in range(2, 41)}


def test_streamed_spend_changes_follow_late_rows_and_stops(spark, odd, tmp_path):
    stored, loaded = read_user_history(spark, odd), read_history_batches(spark, odd)
    arrivals, log, totals = (f"{tmp_path}/{x}" for x in ("arrivals", "log", "totals"))
    summaries.save_totals(stored, totals)
    for part in loaded.randomSplit([0.5, 0.5], seed=3):  # a stop between the two, each with rows of all batches
        part.write.mode("append").parquet(arrivals)
        upserts.run_upserts(spark, arrivals, log, f"{tmp_path}/checkpoint").awaitTermination()
        found = summaries.country_changes(spark, log, totals)
        current = upserts.current_table(stored, spark, log)
        sums = found.select("country", "users", "total_spend", F.col("top.total"), "min_total")
        assert rows_of(sums) == rows_of(summaries.country_spend_summary(current))
        tops = found.select("country", "top.id", "top.username", "top.total")
        assert rows_of(tops) == rows_of(summaries.top_spenders(current).select("country", "id", "username", "total_price"))
    changes = found.select("country", "users", "total_spend", "users_change", "spend_change")
    assert rows_of(changes) == sql_rows(duck(odd), merge.MERGED_SPEND_CHANGES_SQL)
