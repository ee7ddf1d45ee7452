"""Version history and country repair, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from basketry.operators import country_repair, merge, versions
from basketry.plans import loads
from basketry.schema import COUNTRY_NAMES_SCHEMA, USER_HISTORY_SCHEMA
from basketry.sources.tables import read_history_batches, read_user_history
from tests.conftest import rows_of
from tests.fixtures import batches_df, items

DAY = dt.datetime(2026, 3, 2)


def test_versions_follow_batches_not_arrival(spark):
    stored = spark.createDataFrame([("X", 1, 30, None, items(1), "ann"), ("X", 2, 30, None, [], "bob")], USER_HISTORY_SCHEMA)
    loaded = batches_df(spark, [
        (3, DAY, "X", 1, 33, None, items(1), "ann"),
        (1, DAY, "X", 1, 30, None, items(1), "ann"),  # as stored: no new version
        (2, DAY, "X", 1, 32, None, items(1), "ann"),
        (2, DAY, "Y", 1, 50, None, [], "new"),
        (2, DAY, "X", 2, 31, None, [], "bob"),
        (2, DAY, "X", 2, 32, None, [], "bob"),  # conflicts with the row above
    ])
    found = versions.user_versions(stored, loaded)
    assert sorted((r.country, r.id, r.version, r.from_batch or 0, r.to_batch or 0, r.age) for r in found.collect()) == [
        ("X", 1, 1, 0, 2, 30),
        ("X", 1, 2, 2, 3, 32),
        ("X", 1, 3, 3, 0, 33),
        ("X", 2, 1, 0, 0, 30),
        ("Y", 1, 1, 2, 0, 50),
    ]
    assert {(r.country, r.id, r.age) for r in versions.as_of(found, 2).collect()} == {("X", 1, 32), ("X", 2, 30), ("Y", 1, 50)}


def test_current_versions_are_the_merged_table(spark, odd):
    current = loads.user_version_history(spark, odd).where("to_batch is null")
    merged = merge.merge_batches(read_user_history(spark, odd).distinct(), read_history_batches(spark, odd))
    assert rows_of(current.select(*merged.columns).distinct()) == rows_of(merged.distinct())


def test_countries_are_repaired_unless_keys_collide(spark):
    names = spark.createDataFrame([(1, "India"), (2, "Nepal"), (3, "nepal ")], COUNTRY_NAMES_SCHEMA)
    rows = [("India", 1), (" INDIA\t", 1), ("india", 2), ("NEPAL", 3), ("nepal ", 4), ("Nepall", 5), (None, 6), ("india", 7), ("INDIA", 7)]
    users = spark.createDataFrame([(c, i, 1, None, None, None) for c, i in rows], USER_HISTORY_SCHEMA)
    found = country_repair.repair_country_names(users, names)
    expected = {
        ("India", 1): "India", (" INDIA\t", 1): " INDIA\t", ("india", 2): "India", ("NEPAL", 3): "Nepal", ("nepal ", 4): "nepal ",
        ("Nepall", 5): "Nepall", (None, 6): None, ("india", 7): "india", ("INDIA", 7): "INDIA",
    }
    assert {(r.old_country, r.id): r.country for r in found.collect()} == expected
    again = country_repair.repair_country_names(found.select(*users.columns), names)
    assert rows_of(again.select(*users.columns)) == rows_of(found.select(*users.columns))
    left = country_repair.unrepaired_rows(users, names)
    assert sorted((r.country, r.id) for r in left.collect()) == [(" INDIA\t", 1), ("INDIA", 7), ("india", 7)]
