"""Cleaning, batch merging and streaming ingestion on made-up card rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from ledgerlens.plans import ingest
from ledgerlens.streaming import card_stream
from tests.test_edge_cases import CARD_DDL, _card_row

D = dt.date


def _feed(spark):
    # Made-up feed: a restatement, an exact repeat, bad rows and a tie on posted_at.
    rows = [
        _card_row(1, D(2024, 1, 1), Decimal("10.00")),
        _card_row(1, D(2024, 1, 1), Decimal("10.00")),
        _card_row(2, D(2024, 1, 2), Decimal("5.00")),
        _card_row(2, D(2024, 1, 2), Decimal("7.00"), posted_at=dt.datetime(2024, 2, 20, 9)),
        _card_row(3, D(2024, 1, 3), Decimal("1.00"), txn_type=" DEBIT"),
        _card_row(4, D(2024, 1, 3), None),
        _card_row(5, D(2024, 1, 4), Decimal("2.00"), txn_type="refund"),
        _card_row(6, D(2024, 1, 5), Decimal("3.00"), description="B"),
        _card_row(6, D(2024, 1, 5), Decimal("3.00"), description="A"),
        _card_row(None, D(2024, 1, 6), Decimal("1.00")),
    ]
    return spark.createDataFrame(rows, CARD_DDL)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_keeps_latest_good_version(spark):
    clean, bad = ingest.clean_card_txns(_feed(spark))
    got = {r.txn_id: r for r in clean.collect()}
    assert sorted(got) == [1, 2, 3, 6]
    assert got[2].amount == Decimal("7.00") and got[3].txn_type == "debit" and got[6].description == "B"
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["invalid txn_type", "missing amount", "missing txn_id"]


def test_batch_merge_resumes_and_matches_load(spark):
    feed = _feed(spark)
    clean, bad = ingest.clean_card_txns(feed)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert ingest.merge_card_batches(feed, folder, max_days=2).count() < clean.count()
    assert _rows(ingest.merge_card_batches(feed, folder)) == _rows(clean)
    assert _rows(ingest.merge_card_batches(feed, folder)) == _rows(clean)
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    assert sorted(r.reason for r in quarantine.collect()) == sorted(r.reason for r in bad.collect())


def test_a_day_written_but_not_recorded_is_merged_once(spark):
    feed = _feed(spark)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # What a run leaves behind that stops between writing a day and recording it.
    good, bad = ingest.split_valid(feed.withColumn("_day", ingest.posting_day()))
    good.drop("_day").write.parquet(f"{folder}/good")
    ingest.write_batches(bad, f"{folder}/quarantine", "_day")
    assert _rows(ingest.merge_card_batches(feed, folder)) == _rows(ingest.clean_card_txns(feed)[0])
    assert spark.read.parquet(f"{folder}/quarantine").count() == ingest.split_valid(feed)[1].count()


def test_stream_over_many_files_with_restart(spark):
    feed = _feed(spark)
    expected = _rows(ingest.clean_card_txns(feed)[0])
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = feed.collect()
    chunks = [rows[:3], rows[4:7], [rows[3], *rows[7:]]]
    for i, chunk in enumerate(chunks[:2]):
        spark.createDataFrame(chunk, CARD_DDL).write.parquet(os.path.join(source, f"part{i}"))
    flat = os.path.join(source, "files")
    os.makedirs(flat)
    for i in range(2):
        for name in os.listdir(os.path.join(source, f"part{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(source, f"part{i}", name), os.path.join(flat, f"{i}-{name}"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    totals_folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    card_stream.ingest_card_stream(spark, flat, folder, max_files_per_trigger=1)
    first = card_stream.merchant_daily_totals_stream(spark, flat, totals_folder, max_files_per_trigger=1)
    assert {r.txn_date: r.dollars for r in first.collect()}[D(2024, 1, 2)] == Decimal("5.00")
    spark.createDataFrame(chunks[2], CARD_DDL).write.parquet(os.path.join(source, "part2"))
    for name in os.listdir(os.path.join(source, "part2")):
        if name.endswith(".parquet"):
            os.link(os.path.join(source, "part2", name), os.path.join(flat, f"2-{name}"))
    assert _rows(card_stream.ingest_card_stream(spark, flat, folder, max_files_per_trigger=1)) == expected
    totals = card_stream.merchant_daily_totals_stream(spark, flat, totals_folder, max_files_per_trigger=1)
    got = {(r.merchant, r.txn_date): (r.dollars, r.transactions) for r in totals.collect()}
    assert got == {
        ("ACME", D(2024, 1, 1)): (Decimal("10.00"), 1),
        ("ACME", D(2024, 1, 2)): (Decimal("7.00"), 1),
        ("ACME", D(2024, 1, 3)): (Decimal("1.00"), 1),
        ("ACME", D(2024, 1, 5)): (Decimal("3.00"), 1),
    }
