"""Random samples, stored load summaries, exact percentiles and similar baskets, on rows made up here."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from basketry.operators import activity, next_items, percentiles, sampling, segments
from basketry.plans import jobs
from basketry.schema import HISTORY_BATCHES_SCHEMA, USER_HISTORY_SCHEMA
from basketry.sources.tables import read_history_batches, read_user_history
from tests.conftest import rows_of


def _users(spark, rows):
    """Users given as (country, id, item names or prices)."""
    element = lambda i, x: (i, x, None) if isinstance(x, str) else (i, "widget", x)
    full = [(c, i, 30, None, None if items is None else [element(k + 1, x) for k, x in enumerate(items)], None) for c, i, items in rows]
    return spark.createDataFrame(full, USER_HISTORY_SCHEMA)


def test_samples_do_not_depend_on_storage(spark, sf01):
    users = read_user_history(spark, sf01)
    found = sampling.sample_users_by_country(users, 10, 5).cache()
    sizes = {r.country: r["count"] for r in users.groupBy("country").count().collect()}
    assert {r.country: r["count"] for r in found.groupBy("country").count().collect()} == {c: min(n, 10) for c, n in sizes.items()}
    assert found.exceptAll(users).count() == 0
    shuffled = users.repartition(13, "username").sortWithinPartitions(F.desc("id"))
    assert rows_of(sampling.sample_users_by_country(shuffled, 10, 5)) == rows_of(found)


def test_every_user_and_pair_is_equally_likely(spark):
    users = _users(spark, [("A", i, []) for i in range(6)]).cache()
    single, pairs, runs = Counter(), Counter(), 300
    drawn = [sampling.sample_users_by_country(users, 2, seed).select(F.lit(seed).alias("seed"), "id") for seed in range(runs)]
    for at in range(0, runs, 100):
        union = drawn[at]
        for more in drawn[at + 1 : at + 100]:
            union = union.union(more)
        ids = {}
        for seed, i in union.collect():
            ids.setdefault(seed, set()).add(i)
        for chosen in ids.values():
            assert len(chosen) == 2
            single.update(chosen)
            pairs[tuple(sorted(chosen))] += 1
    expected = runs / 15
    assert set(pairs) == set(combinations(range(6), 2))
    assert sum((n - expected) ** 2 / expected for n in pairs.values()) < 36.1  # chi-square, 14 degrees, 0.1%
    assert max(single.values()) - min(single.values()) < 60


def test_active_users_from_summaries(spark, sf01, tmp_path):
    batches = read_history_batches(spark, sf01)
    lost = spark.createDataFrame([(99, None, None, 7, None, None, None, None), (99, None, "A", None, None, None, None, None)], HISTORY_BATCHES_SCHEMA)
    batches = batches.unionByName(lost)
    path = str(tmp_path / "summaries")
    jobs.add_load_summaries(spark, batches.where("batch_id <= 20"), path)
    before = {d: os.listdir(f"{path}/{d}") for d in os.listdir(path) if d.startswith("batch_id=")}
    stored = jobs.add_load_summaries(spark, batches.where("batch_id >= 20"), path)
    assert all(os.listdir(f"{path}/{d}") == files for d, files in before.items() if d != "batch_id=20")
    keys = {}
    for r in batches.select("batch_id", "country", "id").distinct().collect():
        keys.setdefault(r.batch_id, set()).update({(r.country, r.id)} if r.country is not None and r.id is not None else set())
    close = lambda found, exact: abs(found - exact) <= (2 if exact < 40 else 0.05 * exact)
    found = {r.batch_id: r for r in activity.active_users_by_load(stored).collect()}
    assert set(found) == set(keys) and found[99].users_7 == 0
    for b, r in found.items():
        for days, estimate in ((7, r.users_7), (30, r.users_30)):
            assert close(estimate, len(set().union(*(keys.get(x, set()) for x in range(b - days + 1, b + 1)))))
    some = stored.where("batch_id in (3, 40) and country in ('India', 'Nepal')")
    assert close(activity.distinct_users(some).first().users, len({k for b in (3, 40) for k in keys[b] if k[0] in ("India", "Nepal")}))


def test_percentiles_with_a_hot_country_and_wide_ranges(spark):
    pick = random.Random(8)
    totals = {"hot": [7] * 3000 + [pick.randint(-5, 10**9) for _ in range(500)], "one": [42], "wide": [-(2**31), 0, 5, 2**31 - 1], "none": [None]}
    users = _users(spark, [(c, i, [x] * 3 if c == "wide" else [x]) for c, v in totals.items() for i, x in enumerate(v)])
    found = {r.country: tuple(r)[1:] for r in percentiles.spend_percentiles_by_country(users.repartition(7), (1, 50, 100)).collect()}
    for country, values in totals.items():
        ordered = sorted((x or 0) * (3 if country == "wide" else 1) for x in values)
        assert found[country] == tuple(ordered[max(math.ceil(p * len(ordered) / 100), 1) - 1] for p in (1, 50, 100))
    assert percentiles.spend_percentiles_by_country(users.limit(0)).count() == 0


def test_suggestions_follow_the_order_of_buying(spark):
    rows = [("A", i, ["tea", "cup", "tea"]) for i in range(4)] + [("A", 10, ["cup", "pot"]), ("A", 11, ["tea"]), ("A", 12, ["pot"]), ("A", 13, [])]
    follows = {(r.because, r.item): r.confidence for r in next_items.following_items(_users(spark, rows), 7).collect()}
    assert follows == {("tea", "cup"): 4 / 5, ("cup", "tea"): 4 / 5, ("cup", "pot"): 1 / 5}
    found = {(r.id, r.rank): (r.item, r.because) for r in next_items.recommend_next_items(_users(spark, rows), one_in=7).collect()}
    assert found == {(i, 1): ("pot", "cup") for i in range(4)} | {(10, 1): ("tea", "cup"), (11, 1): ("cup", "tea")}


def test_segments_are_tight_and_ordered(spark):
    """Three made-up kinds of users, far apart in every measure."""
    pick = random.Random(4)
    kinds = [(20, 1, 10), (45, 6, 500), (75, 40, 60000)]
    rows, kind_of = [], {}
    for i in range(300):
        age, n, price = kinds[i % 3]
        kind_of[i] = i % 3 + 1
        rows.append(("A", i, age + pick.randint(-3, 3), None, [(k, "x", price + pick.randint(0, price // 5)) for k in range(n)], None))
    users = spark.createDataFrame(rows, USER_HISTORY_SCHEMA)
    assert {r.id: r.segment for r in segments.segment_users(users, 3).collect()} == kind_of
    alike = spark.createDataFrame([("A", i, None, None, None, None) for i in range(5)], USER_HISTORY_SCHEMA)
    assert {tuple(r)[2:] for r in segments.segment_users(alike).collect()} == {(0, 0, 1)}
    assert segments.segment_users(users.limit(0)).count() == 0
