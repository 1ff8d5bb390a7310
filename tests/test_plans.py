"""Plan shape: built-in expressions only, filters and projections pushed into the scan."""

from __future__ import annotations

import pytest

from ledgerlens.jobs import dropoff, history, monitoring, reconcile, rules

JOBS = [
    dropoff.dropoff_cohort_size,
    dropoff.dropoff_quarter_sweep,
    history.card_customer_history,
    history.top_customers,
    rules.compare_metrics,
    rules.rule_trend,
    reconcile.reconcile_daily_collapsed,
    monitoring.merchant_weekly_metrics,
]


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_customer_lookup_is_pushed_into_the_scan(spark, sf0001):
    plan = _plan(history.card_customer_history(spark, sf0001))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(txn_date), EqualTo(user_id," in plan
    assert "GreaterThanOrEqual(txn_date," in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reconcile.corporate_daily(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<txn_date:date,amount:decimal(18,2),merchant:string,secondary_merchant:string>" in scan


def _final_plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_all_rule_review_aggregates_in_generated_code(spark, sf0001):
    plan = _final_plan(rules.rule_review_all_merchants(spark, sf0001))
    aggregates = [line for line in plan.splitlines() if "HashAggregate(keys=[rule_id#" in line]
    assert aggregates and all("*(" in line for line in aggregates)


def test_conflict_test_is_not_pushed_into_the_scan(spark, sf0001):
    plan = _final_plan(rules.rule_conflicts(spark, sf0001))
    assert "Filter" not in "".join(line for line in plan.splitlines() if "size(" in line)
