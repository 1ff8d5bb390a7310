"""Saved state never loses rows, and a new run leaves earlier results readable."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ledgerlens.jobs import dropoff, history, rules
from ledgerlens.operators.periods import Period
from ledgerlens.plans import ingest
from ledgerlens.sources.storage import cut_lineage
from ledgerlens.sources.tables import read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_a_day_that_was_still_loading_is_merged_again(spark, sf0001):
    feed = cut_lineage(read_table(spark, sf0001, "card_txns").limit(400))
    folder, half = _scratch(), feed.where(F.pmod(F.xxhash64("txn_id"), F.lit(2)) == 0)
    ingest.merge_card_batches(half, folder)
    merged = ingest.merge_card_batches(feed, folder)
    assert _rows(merged) == _rows(ingest.clean_card_txns(feed)[0])
    files = spark.read.parquet(f"{folder}/good").inputFiles()
    ingest.merge_card_batches(feed, folder)
    assert spark.read.parquet(f"{folder}/good").inputFiles() == files


def test_report_covers_a_grown_feed(spark, sf0001):
    folder = _scratch()
    for name in ("tag_rules", "panels"):
        read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    card = read_table(spark, sf0001, "card_txns")
    card.where("txn_date < '2021-01-01'").write.parquet(f"{folder}/card_txns.parquet")
    early = {r.table: r.rows for r in rules.rule_review_report(spark, folder).collect()}
    card.where("txn_date >= '2021-01-01'").write.mode("append").parquet(f"{folder}/card_txns.parquet")
    late = {r.table: r.rows for r in rules.rule_review_report(spark, folder).collect()}
    assert sum(late.values()) > sum(early.values())
    assert rules.compare_metrics(spark, folder).count() in late.values()


def test_captures_with_different_starts(spark, sf0001):
    whole = rules.wide_capture(spark, sf0001)
    recent = rules.wide_capture(spark, sf0001, start="2023-01-01")
    expected = whole.where("txn_date >= '2023-01-01'")
    assert _rows(recent) == _rows(expected) and recent.count() < whole.count()


def test_results_survive_a_run_with_other_settings(spark, sf0001):
    first = dropoff.period_activity_all_merchants(spark, sf0001)
    size = first.count()
    dropoff.period_activity_all_merchants(
        spark, sf0001, good=Period("2020-01-01", "2020-06-30"), bad=Period("2020-07-01", "2020-12-31")
    )
    assert first.count() == size > 0


def test_histories_come_newest_first(spark, sf0001):
    dates = [r.txn_date for r in history.card_customer_history(spark, sf0001).collect()]
    assert len(set(dates)) > 1 and dates == sorted(dates, reverse=True)
