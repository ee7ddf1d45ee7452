"""Reading stored tables: country pruning, layouts, JSON without values, and wide id ranges."""

from __future__ import annotations

from basketry.operators import select
from basketry.schema import COUNTRY_NAMES_SCHEMA
from basketry.sources.tables import read_table
from tests.fixtures import items

USERS = [
    ("India", 1, 30, "100-100-1000", items(10), "ann"),
    ("India", 2, 31, "100-100-1000", items(20), "bob"),
    ("Nepal", 3_000_000_000, 32, "100-100-1000", items(30), "cy"),
    ("Japan", -5, 33, "100-100-1000", items(40), "di"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_json_column_without_values(spark, tmp_path):
    (tmp_path / "names.json").write_text('{"country": "India"}\n{"country": "Nepal"}\n')
    found = read_table(spark, f"{tmp_path}/names.json", COUNTRY_NAMES_SCHEMA, "json")
    assert sorted((r.list_position, r.country) for r in found.collect()) == [(None, "India"), (None, "Nepal")]
