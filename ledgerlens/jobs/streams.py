"""Streaming jobs over the card feed, run until the available input is consumed.

Progress, state and committed results live under the shared folder, so a
second run over the same feed resumes after the last committed batch and
returns the same table.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs import ingest as ingest_jobs
from ledgerlens.jobs import rules as rule_jobs
from ledgerlens.plans import rules as rule_plan
from ledgerlens.sources.storage import workspace
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.streaming import card_stream

TREND_SINCE = dt.date(2023, 1, 1)


def stream_card_ingest(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the card feed as a stream into the clean table, bad rows quarantined."""
    folder = workspace(spark, tables_dir, "streams", "card_batches")
    return card_stream.ingest_card_stream(
        spark, table_path(tables_dir, "card_txns"), folder, max_files_per_trigger
    )


def stream_merchant_daily_totals(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Dollars and transactions per tagged merchant and day, maintained from the card stream."""
    folder = workspace(spark, tables_dir, "streams", "daily_totals")
    return card_stream.merchant_daily_totals_stream(
        spark, table_path(tables_dir, "card_txns"), folder, max_files_per_trigger
    )


def stream_rule_trend(
    spark: SparkSession,
    tables_dir: str,
    wide_id: int = rule_jobs.WIDE_RULE_ID,
    old_id: int = rule_jobs.CURRENT_RULE_ID,
    new_id: int = rule_jobs.SUGGESTED_RULE_ID,
    since: dt.date = TREND_SINCE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Weekly transactions under the current and suggested rule, maintained from the card stream."""
    tag_rules = read_table(spark, tables_dir, "tag_rules")
    wide, old, new = (rule_plan.rule_by_id(tag_rules, i).predicate for i in (wide_id, old_id, new_id))
    # Counts kept in stream state belong to these rule texts: an edited rule
    # starts a fresh stream instead of adding to counts of the old text.
    digest = hashlib.sha1("\n".join((wide, old, new)).encode()).hexdigest()[:10]
    folder = workspace(spark, tables_dir, "streams", f"rule_trend_counts_{wide_id}_{old_id}_{new_id}_{digest}")
    return card_stream.rule_trend_stream(
        spark,
        table_path(tables_dir, "card_txns"),
        folder,
        wide,
        old,
        new,
        rule_jobs.START,
        since,
        max_files_per_trigger,
    )


STREAM_CARD_INGEST_SQL = ingest_jobs.LOAD_CARD_TXNS_SQL

STREAM_MERCHANT_DAILY_TOTALS_SQL = f"""
    SELECT upper(trim(primary_merchant)) AS merchant, txn_date, sum(amount) AS dollars, count(*) AS transactions
    FROM ({ingest_jobs.LOAD_CARD_TXNS_SQL}) c
    WHERE primary_merchant IS NOT NULL
    GROUP BY 1, 2
"""

STREAM_RULE_TREND_SQL = rule_jobs.RULE_TREND_SQL
