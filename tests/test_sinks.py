"""Writing tables: appends, confirmed staged replacement and the country-partitioned layout."""

from __future__ import annotations

import os
import tempfile

import pytest

from basketry.schema import USER_HISTORY_SCHEMA
from basketry.sources.tables import read_table
from tests.fixtures import edge_users

ODD_COUNTRIES = ["India", "india", "India ", " Nepal", "Germany\t", "", "Côte d'Ivoire", "007",
                 "a/b", "x=y", "%41", "null", "__HIVE_DEFAULT_PARTITION__"]


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="basketry-sink-"), name)


def _odd_users(spark):
    rows = [(c, i, 20, "100-100-1000", [(1, "widget", 10)], "user") for i, c in enumerate(ODD_COUNTRIES)]
    return spark.createDataFrame(rows, USER_HISTORY_SCHEMA)


def test_read_table_fails_on_missing_declared_column(spark):
    path = _fresh("plain")
    edge_users(spark).drop("username").write.parquet(path)
    from basketry.schema import MissingColumnError

    with pytest.raises(MissingColumnError, match="username"):
        read_table(spark, path, USER_HISTORY_SCHEMA)
