"""The five-country reports log their progress and return one row per listed country present."""

from __future__ import annotations

import logging

from basketry.plans import reports


def test_spender_report_logs_counts_and_first_rows(spark, sf001, caplog):
    with caplog.at_level(logging.INFO, logger="basketry.reports"):
        out = reports.five_country_spender_report(spark, sf001)
    text = caplog.text
    assert "user rows: 1200" in text
    assert text.count("India user:") == 3
    assert "five-country rows:" in text and "rows joined to all country names:" in text
    assert text.count("joined row:") == 10
    rows = out.collect()
    assert {r.country for r in rows} <= {"Germany", "India", "Japan", "Nepal", "Pakistan"}
    assert all(r.top_total >= r.bottom_total for r in rows)


def test_total_extremes_logs_and_agrees_with_report(spark, sf001, caplog):
    with caplog.at_level(logging.INFO, logger="basketry.reports"):
        extremes = {r.country: r for r in reports.five_country_total_extremes(spark, sf001).collect()}
    assert caplog.text.count("user total:") == 5 and caplog.text.count("India user:") == 5
    for r in reports.five_country_spender_report(spark, sf001).collect():
        assert extremes[r.country].max_total == r.top_total
        assert extremes[r.country].min_total == r.bottom_total


def test_the_slice_is_read_from_the_cache_and_released(spark, sf001, monkeypatch):
    plans = []
    extremes = reports.spenders.total_extremes_by_country

    def watched(users):
        plans.append(users._jdf.queryExecution().executedPlan().toString())
        return extremes(users)

    monkeypatch.setattr(reports.spenders, "total_extremes_by_country", watched)
    reports.five_country_total_extremes(spark, sf001)
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]
    assert not spark.sparkContext._jsc.getPersistentRDDs()
