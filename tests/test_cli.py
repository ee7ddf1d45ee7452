"""The command line runs a job against table locations and refuses unconfirmed replacement."""

from __future__ import annotations

import os
import tempfile

import pytest

from basketry.plans import cli
from basketry.sources.tables import read_stored_users


def test_partition_job_writes_country_directories(spark, sf001, capsys):
    table = os.path.join(tempfile.mkdtemp(prefix="basketry-cli-"), "users")
    source = os.path.join(sf001, "user_history.parquet")
    assert cli.main(["partition", "--source", source, "--table", table, "--confirm"]) == 0
    assert '"rows": 1200' in capsys.readouterr().out
    assert any(d.startswith("country_key=") for d in os.listdir(table))
    assert read_stored_users(spark, table).count() == 1200
