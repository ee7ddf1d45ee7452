"""Seeded generators: bounds, shapes, independence from partitioning, and seeds."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from basketry.operators import generation
from basketry.sources.tables import read_country_names, read_user_history
from tests.conftest import rows_of


def test_int_column_bounds_cover_and_repeat(spark, sf001):
    users = read_user_history(spark, sf001)
    a = generation.generate_int_column(users, seed=3, lo=18, hi=80)
    values = [r.value for r in a.collect()]
    assert min(values) == 18 and max(values) == 80 and len(set(values)) == 63
    b = generation.generate_int_column(users.repartition(7), seed=3, lo=18, hi=80)
    assert rows_of(a) == rows_of(b)
    c = generation.generate_int_column(users, seed=4, lo=18, hi=80)
    assert rows_of(a) != rows_of(c)


def test_int_column_is_roughly_uniform(spark, sf01):
    users = read_user_history(spark, sf01)
    counts = generation.generate_int_column(users, seed=1, lo=1, hi=4).groupBy("value").count().collect()
    n = sum(r["count"] for r in counts)
    assert all(abs(r["count"] - n / 4) < 0.05 * n for r in counts)


def test_names_phones_and_purchases_have_their_shapes(spark, sf001):
    users = read_user_history(spark, sf001)
    for r in generation.generate_name_column(users, seed=2).collect():
        assert re.fullmatch(r"[a-z]{5,15}", r.value)
    for r in generation.generate_phone_column(users, seed=2).collect():
        a, b, c = (int(x) for x in r.value.split("-"))
        assert 100 <= a <= 999 and 100 <= b <= 999 and 1000 <= c <= 9999
    for r in generation.generate_purchases_column(users, seed=2).collect():
        assert 2 <= len(r.value) <= 15
        for i, item in enumerate(r.value, start=1):
            assert item.item_id == i and 10 <= item.item_price <= 2000
            assert re.fullmatch(r"[a-z]{6,15}", item.item_name)


def test_empty_lengths_give_empty_values(spark, sf001):
    users = read_user_history(spark, sf001).limit(20)
    assert {r.value for r in generation.generate_name_column(users, 1, lo=0, hi=0).collect()} == {""}
    assert all(r.value == [] for r in generation.generate_purchases_column(users, 1, lo=0, hi=0).collect())


def test_country_column_draws_every_listed_name(spark, sf01):
    users = read_user_history(spark, sf01)
    names = {r.country for r in read_country_names(spark, sf01).collect()}
    got = generation.generate_country_column(users, read_country_names(spark, sf01), seed=5)
    values = {r.value for r in got.collect()}
    assert values == names
    assert got.count() == users.count()


def test_user_history_is_reproducible_and_complete(spark, sf001):
    names = read_country_names(spark, sf001)
    a = generation.generate_user_history(spark, names, n=500, seed=9, num_partitions=3)
    b = generation.generate_user_history(spark, names, n=500, seed=9, num_partitions=5)
    assert rows_of(a) == rows_of(b)
    assert sorted(r.id for r in a.collect()) == list(range(1, 501))
    nulls = a.select([F.count_if(F.col(c).isNull()).alias(c) for c in a.columns]).first()
    assert all(v == 0 for v in nulls)
    assert rows_of(a) != rows_of(generation.generate_user_history(spark, names, n=500, seed=10))


def test_letters_are_uniform_in_every_position(spark, sf01):
    from collections import Counter

    users = read_user_history(spark, sf01)
    names = [r.value for r in generation.generate_name_column(users, seed=4, lo=15, hi=15).collect()]
    for pos in (0, 10, 11, 14):
        counts = Counter(n[pos] for n in names)
        assert set(counts) == set("abcdefghijklmnopqrstuvwxyz")
        expected = len(names) / 26
        assert all(abs(c - expected) < 0.25 * expected for c in counts.values())
