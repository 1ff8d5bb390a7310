"""Every job that DuckDB can state is compared with its SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerlens.jobs import dropoff, growth, history, ingest, monitoring, reconcile, rules, streams
from tests.oracle import assert_same_rows, duck

CASES = {
    "merchant_transactions": (dropoff.merchant_transactions, dropoff.MERCHANT_TRANSACTIONS_SQL),
    "merchant_transactions_fallback": (
        dropoff.merchant_transactions_fallback,
        dropoff.MERCHANT_TRANSACTIONS_FALLBACK_SQL,
    ),
    "period_activity": (dropoff.period_activity, dropoff.PERIOD_ACTIVITY_SQL),
    "scoped_period_activity": (dropoff.scoped_period_activity, dropoff.SCOPED_PERIOD_ACTIVITY_SQL),
    "period_labels": (dropoff.period_labels, dropoff.PERIOD_LABELS_SQL),
    "dropoff_power_users": (dropoff.dropoff_power_users, dropoff.DROPOFF_POWER_USERS_SQL),
    "dropoff_cohort_size": (dropoff.dropoff_cohort_size, dropoff.DROPOFF_COHORT_SIZE_SQL),
    "period_activity_all_merchants": (
        dropoff.period_activity_all_merchants,
        dropoff.PERIOD_ACTIVITY_ALL_MERCHANTS_SQL,
    ),
    "dropoff_all_merchants": (dropoff.dropoff_all_merchants, dropoff.DROPOFF_ALL_MERCHANTS_SQL),
    "quarter_sweep_all_merchants": (dropoff.quarter_sweep_all_merchants, dropoff.QUARTER_SWEEP_ALL_MERCHANTS_SQL),
    "bank_dropoff_power_users": (dropoff.bank_dropoff_power_users, dropoff.BANK_DROPOFF_POWER_USERS_SQL),
    "dropoff_quarter_sweep": (dropoff.dropoff_quarter_sweep, dropoff.DROPOFF_QUARTER_SWEEP_SQL),
    "dropoff_cohort_histories": (dropoff.dropoff_cohort_histories, dropoff.DROPOFF_COHORT_HISTORIES_SQL),
}



CASES.update(
    {
        "card_customer_history": (history.card_customer_history, history.CARD_CUSTOMER_HISTORY_SQL),
        "bank_customer_history": (history.bank_customer_history, history.BANK_CUSTOMER_HISTORY_SQL),
        "bank_pattern_history": (history.bank_pattern_history, history.BANK_PATTERN_HISTORY_SQL),
        "top_customers": (history.top_customers, history.TOP_CUSTOMERS_SQL),
        "corporate_daily": (reconcile.corporate_daily, reconcile.CORPORATE_DAILY_SQL),
        "brand_daily": (reconcile.brand_daily, reconcile.BRAND_DAILY_SQL),
        "first_party_daily_reconciliation": (
            reconcile.first_party_daily_reconciliation,
            reconcile.FIRST_PARTY_DAILY_RECONCILIATION_SQL,
        ),
        "reconcile_daily_collapsed": (reconcile.reconcile_daily_collapsed, reconcile.RECONCILE_DAILY_COLLAPSED_SQL),
        "corporate_channel_totals": (reconcile.corporate_channel_totals, reconcile.CORPORATE_CHANNEL_TOTALS_SQL),
        "brand_channel_totals": (reconcile.brand_channel_totals, reconcile.BRAND_CHANNEL_TOTALS_SQL),
        "channel_reconciliation": (reconcile.channel_reconciliation, reconcile.CHANNEL_RECONCILIATION_SQL),
        "tagged_total_gap": (reconcile.tagged_total_gap, reconcile.TAGGED_TOTAL_GAP_SQL),
        "brand_tag_prefixes": (reconcile.brand_tag_prefixes, reconcile.BRAND_TAG_PREFIXES_SQL),
        "merchant_daily_totals": (monitoring.merchant_daily_totals, monitoring.MERCHANT_DAILY_TOTALS_SQL),
        "merchant_weekly_metrics": (monitoring.merchant_weekly_metrics, monitoring.MERCHANT_WEEKLY_METRICS_SQL),
        "panel_weekly_users": (monitoring.panel_weekly_users, monitoring.PANEL_WEEKLY_USERS_SQL),
        "week_labels": (monitoring.week_labels, monitoring.WEEK_LABELS_SQL),
        "late_row_audit": (monitoring.late_row_audit, monitoring.LATE_ROW_AUDIT_SQL),
        "duplicate_load_audit": (monitoring.duplicate_load_audit, monitoring.DUPLICATE_LOAD_AUDIT_SQL),
        "panel_span_audit": (monitoring.panel_span_audit, monitoring.PANEL_SPAN_AUDIT_SQL),
        "bank_repeat_loads": (monitoring.bank_repeat_loads, monitoring.BANK_REPEAT_LOADS_SQL),
        "bank_customer_spellings": (monitoring.bank_customer_spellings, monitoring.BANK_CUSTOMER_SPELLINGS_SQL),
        "tag_variant_audit": (monitoring.tag_variant_audit, monitoring.TAG_VARIANT_AUDIT_SQL),
        "reconcile_daily_gap": (reconcile.reconcile_daily_gap, reconcile.RECONCILE_DAILY_GAP_SQL),
        "approx_top_descriptions": (monitoring.approx_top_descriptions, monitoring.APPROX_TOP_DESCRIPTIONS_SQL),
    }
)

CASES.update(
    {
        "wide_capture": (rules.wide_capture, rules.WIDE_CAPTURE_SQL),
        "clean_transactions": (rules.clean_transactions, rules.CLEAN_TRANSACTIONS_SQL),
        "captured_old": (rules.captured_old, rules.CAPTURED_OLD_SQL),
        "captured_new": (rules.captured_new, rules.CAPTURED_NEW_SQL),
        "possible_matches": (rules.possible_matches, rules.POSSIBLE_MATCHES_SQL),
        "rule_additions": (rules.rule_additions, rules.RULE_ADDITIONS_SQL),
        "rule_removals": (rules.rule_removals, rules.RULE_REMOVALS_SQL),
        "suggested_description_pivot": (rules.suggested_description_pivot, rules.SUGGESTED_DESCRIPTION_PIVOT_SQL),
        "possible_description_pivot": (rules.possible_description_pivot, rules.POSSIBLE_DESCRIPTION_PIVOT_SQL),
        "suggested_description_metrics": (rules.suggested_description_metrics, rules.SUGGESTED_DESCRIPTION_METRICS_SQL),
        "possible_description_metrics": (rules.possible_description_metrics, rules.POSSIBLE_DESCRIPTION_METRICS_SQL),
        "addition_description_metrics": (rules.addition_description_metrics, rules.ADDITION_DESCRIPTION_METRICS_SQL),
        "removal_description_metrics": (rules.removal_description_metrics, rules.REMOVAL_DESCRIPTION_METRICS_SQL),
        "weekly_metrics_long": (rules.weekly_metrics_long, rules.WEEKLY_METRICS_LONG_SQL),
        "compare_metrics": (rules.compare_metrics, rules.COMPARE_METRICS_SQL),
        "compare_metrics_wide": (rules.compare_metrics_wide, rules.COMPARE_METRICS_WIDE_SQL),
        "metrics_pivot_round_trip": (rules.metrics_pivot_round_trip, rules.METRICS_PIVOT_ROUND_TRIP_SQL),
        "rule_trend": (rules.rule_trend, rules.RULE_TREND_SQL),
        "monthly_debit_series": (rules.monthly_debit_series, rules.MONTHLY_DEBIT_SERIES_SQL),
        "rule_tag_agreement": (rules.rule_tag_agreement, rules.RULE_TAG_AGREEMENT_SQL),
    }
)

CASES.update(
    {
        "load_card_txns": (ingest.load_card_txns, ingest.LOAD_CARD_TXNS_SQL),
        "merge_card_txns_batches": (ingest.merge_card_txns_batches, ingest.MERGE_CARD_TXNS_BATCHES_SQL),
        "stream_card_ingest": (streams.stream_card_ingest, streams.STREAM_CARD_INGEST_SQL),
        "stream_merchant_daily_totals": (streams.stream_merchant_daily_totals, streams.STREAM_MERCHANT_DAILY_TOTALS_SQL),
        "stream_rule_trend": (streams.stream_rule_trend, streams.STREAM_RULE_TREND_SQL),
    }
)

CASES.update(
    {
        "tagged_txn_breaks": (reconcile.tagged_txn_breaks, reconcile.TAGGED_TXN_BREAKS_SQL),
        "dropoff_destinations": (dropoff.dropoff_destinations, dropoff.DROPOFF_DESTINATIONS_SQL),
        "dropoff_periods": (dropoff.dropoff_periods, dropoff.DROPOFF_PERIODS_SQL),
        "same_member_growth": (growth.same_member_growth, growth.SAME_MEMBER_GROWTH_SQL),
        "merchant_month_revisions": (growth.merchant_month_revisions, growth.MERCHANT_MONTH_REVISIONS_SQL),
        "draft_rule_review": (rules.draft_rule_review, rules.DRAFT_RULE_REVIEW_SQL),
        "rule_review_report_tables": (rules.rule_review_report_tables, rules.RULE_REVIEW_REPORT_TABLES_SQL),
    }
)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(name, spark, sf001, con):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), con, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_odd_rows(name, spark, odd_dir, odd_con):
    """The same on tables full of nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_con, sql)
