"""The wide-column store adapter: it needs its connector, and truncation needs confirmation."""

from __future__ import annotations

import pytest

from basketry.sources.keyed_store import read_keyed_store, write_keyed_store
from tests.fixtures import edge_users


def test_reading_without_the_connector_names_the_missing_source(spark):
    with pytest.raises(Exception, match="(?i)cassandra|DATA_SOURCE_NOT_FOUND"):
        read_keyed_store(spark, "shop", "user_history").count()


def test_truncating_write_needs_confirmation(spark):
    with pytest.raises(PermissionError):
        write_keyed_store(edge_users(spark), "shop", "user_history", replace=True)
