"""Ingestion jobs: the raw card feed into a clean one-row-per-transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import ingest as plan
from ledgerlens.sources.storage import overwrite_table, workspace
from ledgerlens.sources.tables import read_table


def load_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the card feed, quarantine bad rows and write the clean table."""
    raw = read_table(spark, tables_dir, "card_txns", declared=True)
    clean, bad = plan.clean_card_txns(raw)
    folder = workspace(spark, tables_dir, "ingest", "load")
    overwrite_table(bad, f"{folder}/quarantine")
    return overwrite_table(clean, f"{folder}/card_txns_clean")


def merge_card_txns_batches(spark: SparkSession, tables_dir: str, max_days: int | None = None) -> DataFrame:
    """Bring new and grown posting days of the card feed into the clean table, resumable after a stop."""
    raw = read_table(spark, tables_dir, "card_txns", declared=True)
    return plan.merge_card_batches(raw, workspace(spark, tables_dir, "ingest", "days"), max_days)


LOAD_CARD_TXNS_SQL = """
    SELECT txn_id, user_id, panel_id, institution_code, txn_date, posted_at, amount,
           lower(trim(txn_type)) AS txn_type, description, primary_merchant, filter_group
    FROM (
      SELECT *, row_number() OVER (
        PARTITION BY txn_id
        ORDER BY posted_at DESC, amount DESC, description DESC, user_id DESC, panel_id DESC,
                 institution_code DESC, txn_date DESC, lower(trim(txn_type)) DESC,
                 primary_merchant DESC, filter_group DESC) AS rn
      FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns)
      WHERE txn_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL
        AND lower(trim(txn_type)) IN ('debit', 'credit')) v
    WHERE rn = 1
"""

MERGE_CARD_TXNS_BATCHES_SQL = LOAD_CARD_TXNS_SQL
