"""Small tables with results worked out by hand from what each query promises."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from basketry.operators import merge, profile, select, spenders
from basketry.schema import USER_HISTORY_SCHEMA
from tests.conftest import rows_of
from tests.fixtures import batches_df, items

PHONE = "100-200-3000"
USERS = [
    ("India", 1, 37, PHONE, [(1, "widget", 10), (2, "gadget", None)], "annie"),
    ("India", 2, None, None, [], " "),
    (" india", 2, -1, "555", None, None),
    ("Zaire", 3, 30, PHONE, [(1, "widget", -5), (3, "widget", 20)], "bobby"),
    ("India", 4, 31, PHONE, [(1, "Widget", 2000)], "carla"),
]
MONDAY, TUESDAY, WEDNESDAY = (dt.datetime(2026, 3, day) for day in (2, 3, 4))
LOADS = [
    (1, MONDAY, "India", 1, 38, None, items(10), "annie"),
    (1, WEDNESDAY, "India", 2, None, None, items(7), "dora"),
    (2, TUESDAY, "Nepal", 9, 20, None, [], "emil"),
    (2, TUESDAY, "India", 4, 1, None, items(1), "carla"),
    (2, TUESDAY, "India", 4, 1, None, items(2), "carla"),
]

EXPECTED = {
    profile.purchase_prices: [
        ("India", 1, (10, None)), ("India", 2, ()), (" india", 2, None), ("Zaire", 3, (-5, 20)), ("India", 4, (2000,)),
    ],
    profile.explode_purchases: [
        ("India", 1, 1, 1, "widget", 10), ("India", 1, 2, 2, "gadget", None), ("India", 4, 1, 1, "Widget", 2000),
        ("Zaire", 3, 1, 1, "widget", -5), ("Zaire", 3, 2, 3, "widget", 20),
    ],
    profile.basket_size_histogram: [("India", 0, 1), ("India", 1, 1), ("India", 2, 1), (" india", None, 1), ("Zaire", 2, 1)],
    profile.missing_value_profile: [
        ("India", 3, 1, 1, 0, 1, 1, 0), (" india", 1, 0, 0, 1, 0, 0, 1), ("Zaire", 1, 0, 0, 0, 0, 0, 0),
    ],
    profile.users_without_purchases: [("India", 2, " ", False), (" india", 2, None, True)],
    profile.id_reuse_report: [(2, (" india", "India"), 2)],
    spenders.age_band_spend: [("India", 30, 2, 2010), ("India", None, 1, 0), (" india", -10, 1, 0), ("Zaire", 30, 1, 15)],
    spenders.country_spend_summary: [
        ("India", 3, 2, 3, 2010, 2000, 0, 670.0), (" india", 1, 0, 0, 0, 0, 0, 0.0), ("Zaire", 1, 1, 2, 15, 15, 15, 15.0),
    ],
    spenders.nest_totals_by_country: [
        ("India", ("annie", 10)), ("India", (" ", 0)), (" india", (None, 0)), ("Zaire", ("bobby", 15)), ("India", ("carla", 2000)),
    ],
}


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(USERS, USER_HISTORY_SCHEMA)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda x: x.__name__)
def test_reports_over_users(users, query):
    assert rows_of(query(users)) == sorted(EXPECTED[query], key=repr)


def test_ordered_reports_over_users(users):
    assert [(x.country, x.id) for x in select.take_first_rows(users, 2).collect()] == [(" india", 2), ("India", 1)]
    assert rows_of(spenders.top_item_names(users, 2)) == [("Widget", 1, 2000, 2), ("widget", 3, 25, 1)]


def test_listed_countries_tell_misspelt_and_unknown_ones(spark, users):
    names = spark.createDataFrame([(1, "India"), (2, "Nepal")], "list_position int, country string")
    assert rows_of(profile.country_spelling_variants(users, names)) == [(" india", "India", 1)]
    assert rows_of(profile.domain_violation_report(users, names)) == sorted([
        ("India", 1, "bad_item"), ("India", 2, "bad_username"), ("India", 4, "bad_item"), ("India", 4, "bad_list_length"),
        (" india", 2, "bad_age"), (" india", 2, "bad_country"), (" india", 2, "bad_phone"),
        ("Zaire", 3, "bad_country"), ("Zaire", 3, "bad_item"),
    ], key=repr)


def test_blank_runs_follow_the_ids_that_exist(spark):
    ages = [("A", 1, 30), ("A", 5, None), ("B", 5, None), ("A", 9, None), ("A", 12, None), ("B", 12, 30), ("A", 20, None)]
    users = spark.createDataFrame([(c, i, age, PHONE, items(1), "annie") for c, i, age in ages], USER_HISTORY_SCHEMA)
    assert rows_of(profile.null_run_audit(users, 2)) == [("age", 5, 9, 2)]


def test_reports_over_loads(spark, users):
    loads = batches_df(spark, LOADS)
    assert rows_of(merge.late_arrival_by_batch(loads)) == [(1, 2, 1, WEDNESDAY), (2, 3, 0, TUESDAY)]
    assert rows_of(merge.user_total_changes(users, loads)) == [("India", 2, 0, 7), ("Nepal", 9, None, 0)]


def _files(path: str) -> list[str]:
    return sorted(os.path.join(folder, x) for folder, _, names in os.walk(path) for x in names)
