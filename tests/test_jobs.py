"""Table-writing jobs: seeding, blanking, partitioning and ingesting, end to end on built tables."""

from __future__ import annotations

import os
import tempfile
from functools import reduce

import pyarrow.parquet as pq
import pytest
from basketry.plans import jobs
from basketry.sources.tables import read_country_names, read_user_history
from tests.fixtures import  items


def _table() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="basketry-job-"), "users")


def test_seed_and_degrade_blanks_exactly_the_ranges(spark, sf001):
    table = _table()
    starts = {"phonenumber": 10, "age": 0, "purchases": 250, "username": 100}
    out = jobs.seed_and_degrade(
        spark, table, read_country_names(spark, sf001), n=600, seed=3, starts=starts, confirm=True
    )
    rows = out.collect()
    assert sorted(r.id for r in rows) == list(range(1, 601))
    for column, (start, width) in {c: (starts[c], jobs.BLANK_WIDTHS[c]) for c in starts}.items():
        hit = [r for r in rows if start <= r.id < start + width]
        if column == "purchases":
            assert all(r.purchases == [] for r in hit)
            assert all(r.purchases for r in rows if not start <= r.id < start + width)
        else:
            assert all(getattr(r, column) is None for r in hit)
            assert all(getattr(r, column) is not None for r in rows if not start <= r.id < start + width)


def _files(table: str) -> dict[str, set[str]]:
    """Data files by country directory."""
    return {d: set(os.listdir(os.path.join(table, d))) for d in os.listdir(table) if d.startswith("country_key=")}
