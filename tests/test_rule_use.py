"""Drafting, applying and checking tagging rules on small, invented card rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import ingest, rules
from ledgerlens.sources import read_table
from ledgerlens.sources.storage import read_saved, workspace
from ledgerlens.sources.tables import CARD_TXNS_DDL


def card(spark, *rows):
    """Card rows from (txn_id, description, amount)."""
    day = dt.date(2022, 5, 2)
    at = dt.datetime(2022, 5, 3)
    full = [(i, "u1", 7, "2", day, at, None if a is None else Decimal(a), "debit", text, None, None) for i, text, a in rows]
    return spark.createDataFrame(full, CARD_TXNS_DDL)


def test_retagging_again_changes_nothing_and_names_conflicts(spark, sf0001):
    first = sorted(rules.retag_card_txns(spark, sf0001).drop("posted_at").collect(), key=lambda r: r.txn_id)
    again = rules.retag_card_txns(spark, sf0001)
    assert sorted(again.drop("posted_at").collect(), key=lambda r: r.txn_id) == first
    assert again.drop("merchant", "claims").columns == ingest.load_card_txns(spark, sf0001).columns
    conflicts = read_saved(spark, workspace(spark, sf0001, "rules", "retag", "conflicts")).collect()
    assert {r.txn_id for r in conflicts} == {r.txn_id for r in first if r.claims > 1}
    assert all(len(r.claimants) == r.claims for r in conflicts)


def test_the_written_report_follows_a_growing_feed(spark, sf0001, tmp_path):
    for name in ("card_txns", "tag_rules", "panels"):
        read_table(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    total = lambda: rules.rule_review_report_tables(spark, str(tmp_path)).where(
        "report_table = 'suggested_description_metrics' AND measure = 'Transactions'"
    ).agg(F.sum("value")).first()[0]
    before = total()
    read_table(spark, sf0001, "card_txns").write.mode("append").parquet(f"{tmp_path}/card_txns.parquet")
    spark.catalog.refreshByPath(f"{tmp_path}/card_txns.parquet")
    assert total() == pytest.approx(2 * before) and before > 0
