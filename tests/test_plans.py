"""Physical plans: pushed filters, pruned scans, partial aggregation and no Python evaluation."""

from __future__ import annotations

from basketry.plans import profiling, reads, spending


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filters_reach_the_scan(spark, sf01):
    for df in (reads.filter_country_equals(spark, sf01), reads.filter_country_in(spark, sf01)):
        plan = _plan(df)
        assert "PushedFilters: [IsNotNull(country), EqualTo(country,India)]" in plan or "In(country" in plan


def test_totals_read_only_the_price_field(spark, sf01):
    plan = _plan(spending.user_totals(spark, sf01))
    assert "purchases:array<struct<item_price:int>>" in plan
    assert "phonenumber" not in plan and "age:" not in plan


def test_count_reads_no_columns(spark, sf01):
    plan = _plan(reads.count_history_rows(spark, sf01))
    assert "ReadSchema: struct<>" in plan


def test_winners_shuffle_once_after_partial_aggregation(spark, sf01):
    for df in (
        spending.top_spender_by_country(spark, sf01),
        spending.bottom_spender_by_country(spark, sf01),
        spending.max_total_by_country(spark, sf01),
        spending.country_spend_summary(spark, sf01),
    ):
        plan = _plan(df)
        assert plan.count("Exchange hashpartitioning") == 1
        assert "partial_" in plan


def test_top_k_limits_each_task_before_the_shuffle(spark, sf01):
    plan = _plan(spending.top_k_spenders_by_country(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_evaluation_in_hot_paths(spark, sf01):
    for df in (
        spending.user_totals(spark, sf01),
        spending.spend_rank_within_country(spark, sf01),
        profiling.domain_violation_report(spark, sf01),
        profiling.null_run_audit(spark, sf01),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
