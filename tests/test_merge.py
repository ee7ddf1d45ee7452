"""Batch merging checked against a plain Python model of the rules, on built rows."""

from __future__ import annotations

import datetime as dt
import random

from basketry.operators import merge
from basketry.schema import USER_HISTORY_SCHEMA
from tests.conftest import rows_of
from tests.fixtures import batches_df

T0 = dt.datetime(2026, 3, 2, 2, 0)


def _payloads():
    return [
        (30, "100-100-1000", [(1, "widget", 10)], "ann"),
        (31, None, [(1, "widget", 12), (2, "gadget", None)], "ann"),
        (None, None, [], None),
        (40, "200-200-2000", None, ""),
    ]


def _random_case(seed: int):
    rng = random.Random(seed)
    stored = [(c, i, *rng.choice(_payloads())) for c in ("X", "Y") for i in range(1, 5)]
    rows = []
    for _ in range(40):
        b = rng.randint(1, 4)
        country = rng.choice(["X", "Y", "x", None])
        id_ = rng.choice([1, 2, 3, 5, None])
        rows.append((b, T0 + dt.timedelta(hours=rng.randint(0, 200)), country, id_, *rng.choice(_payloads())))
        if rng.random() < 0.3:
            rows.append(rows[-1])
    return stored, rows


def _model(stored, rows):
    table = {(r[0], r[1]): tuple(r) for r in stored}
    for b in sorted({r[0] for r in rows}):
        seen = {}
        for r in rows:
            if r[0] != b or r[2] is None or r[3] is None:
                continue
            seen.setdefault((r[2], r[3]), set()).add(repr(r[4:]))
        for key, payloads in seen.items():
            if len(payloads) == 1:
                row = next(r for r in rows if r[0] == b and (r[2], r[3]) == key)
                table[key] = tuple(row[2:])
    return table


def _norm(v):
    from tests.conftest import norm

    return norm(v)


def test_merge_matches_model_on_random_batches(spark):
    for seed in range(6):
        stored, rows = _random_case(seed)
        got = rows_of(
            merge.merge_batches(spark.createDataFrame(stored, USER_HISTORY_SCHEMA), batches_df(spark, rows))
        )
        want = sorted((_norm(v) for v in _model(stored, rows).values()), key=repr)
        assert got == want, seed


def test_arrival_order_and_reapplying_do_not_matter(spark):
    stored, rows = _random_case(11)
    s = spark.createDataFrame(stored, USER_HISTORY_SCHEMA)
    once = rows_of(merge.merge_batches(s, batches_df(spark, rows)))
    shuffled = list(reversed(rows))
    assert rows_of(merge.merge_batches(s, batches_df(spark, shuffled))) == once
    again = merge.merge_batches(merge.merge_batches(s, batches_df(spark, rows)), batches_df(spark, rows))
    assert rows_of(again) == once


def test_quarantine_lists_every_rejected_row(spark):
    _, rows = _random_case(3)
    got = merge.quarantine_rows(batches_df(spark, rows)).collect()
    null_keys = [r for r in rows if r[2] is None or r[3] is None]
    assert sum(1 for r in got if r.reason == "null_key") == len(null_keys)
    for r in got:
        if r.reason == "conflicting_key":
            same = {repr(x[4:]) for x in rows if x[0] == r.batch_id and (x[2], x[3]) == (r.country, r.id)}
            assert len(same) > 1


def test_change_summary_law(spark):
    stored, rows = _random_case(5)
    s = spark.createDataFrame(stored, USER_HISTORY_SCHEMA)
    b = batches_df(spark, rows)
    summary = merge.batch_change_summary(s, b).collect()
    final_keys = merge.merge_batches(s, b).count()
    assert sum(r.inserted for r in summary) == final_keys - len(stored)
    assert sum(r.n_rows for r in summary) == len(rows)


def test_dedupe_counts_copies(spark):
    _, rows = _random_case(8)
    got = merge.dedupe_batch_rows(batches_df(spark, rows)).collect()
    assert sum(r.copies for r in got) == len(rows)
