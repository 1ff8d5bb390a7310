"""Growth, revisions, destinations and tagging breaks on small, invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.periods import Period
from ledgerlens.plans import dropoff, growth, reconcile
from ledgerlens.sources.tables import CARD_TXNS_DDL, TAGGED_DDL


def card(spark, *rows):
    """Card rows from (txn_id, member, date, posted, amount, merchant)."""
    day = dt.date.fromisoformat
    full = [
        (i, user, 7, "2", day(on), dt.datetime.fromisoformat(f"{posted} 12:00"), Decimal(a), "debit", "x", tag, None)
        for i, user, on, posted, a, tag in rows
    ]
    return spark.createDataFrame(full, CARD_TXNS_DDL)


def revisions(spark, *rows):
    got = growth.month_revisions(card(spark, *rows)).collect()
    return sorted((r.merchant, str(r.txn_month)[:7], str(r.known_month)[:7], int(r.dollars), r.transactions) for r in got)


FIRST = (1, "u", "2022-01-05", "2022-01-06", "10", "tea ")


def test_late_rows_revise_a_month(spark):
    late = (2, "u", "2022-01-20", "2022-03-02", "5", "TEA")
    assert revisions(spark, FIRST, late) == [("TEA", "2022-01", "2022-01", 10, 1), ("TEA", "2022-01", "2022-03", 15, 2)]


def test_restated_rows_replace_their_amount(spark):
    restated = (1, "u", "2022-01-05", "2022-02-06", "7", "TEA")
    same_month = (1, "u", "2022-01-05", "2022-01-20", "9", "TEA")
    assert revisions(spark, FIRST, same_month, restated) == [
        ("TEA", "2022-01", "2022-01", 9, 1),
        ("TEA", "2022-01", "2022-02", 7, 1),
    ]


def test_repeated_rows_change_nothing(spark):
    again = (1, "u", "2022-01-05", "2022-04-06", "10", "Tea")
    assert revisions(spark, FIRST, FIRST, again) == revisions(spark, FIRST)


def test_a_version_without_a_merchant_takes_the_earlier_one_away(spark):
    untagged, moved = (1, "u", "2022-01-05", "2022-02-06", "10", None), (1, "u", "2022-02-05", "2022-05-06", "10", "Pie")
    assert revisions(spark, FIRST, untagged, moved) == [
        ("PIE", "2022-02", "2022-05", 10, 1),
        ("TEA", "2022-01", "2022-01", 10, 1),
        ("TEA", "2022-01", "2022-02", 0, 0),
    ]


def test_growth_counts_only_members_of_both_quarters(spark):
    got = growth.same_member_growth(
        card(
            spark,
            (1, "a", "2021-02-01", "2021-02-02", "10", "Tea"),
            (2, "a", "2022-03-01", "2022-03-02", "15", "TEA "),
            (3, "b", "2021-01-01", "2021-01-02", "4", None),
            (4, "b", "2022-01-01", "2022-01-02", "6", "Pie"),
            (5, "c", "2022-01-01", "2022-01-02", "1000", "Tea"),
        )
    )
    assert sorted((r.merchant, str(r.quarter), r.members, int(r.dollars), int(r.prior_dollars), r.growth) for r in got.collect()) == [
        ("PIE", "2022-01-01", 2, 6, 0, None),
        ("TEA", "2022-01-01", 2, 15, 10, 0.5),
    ]


def test_destinations_follow_a_cohort_to_other_merchants(spark):
    good, bad = Period("2022-01-01", "2022-03-31"), Period("2022-04-01", "2022-06-30")
    left = [(i, "a", f"2022-01-{i + 1:02}", "2022-07-01", "1", "Tea") for i in range(6)]
    stayed = [(i, "b", f"2022-0{1 + i % 6}-01", "2022-07-01", "1", "Tea") for i in range(12)]
    other = [(99, u, "2022-05-01", "2022-07-01", "8", "Pie") for u in ("a", "a", "b")]
    rows = card(spark, *left, *stayed, *other).withColumnRenamed("primary_merchant", "merchant")
    got = dropoff.dropoff_destinations(dropoff.merchant_spending(rows, good, bad)).collect()
    assert [tuple(r) for r in got] == [("Tea", "Pie", 1, 0, 2, None, Decimal(16))]


def test_breaks_name_what_differs(spark):
    def tagged(*rows):
        full = [(i, "u", 7, dt.date(2022, 1, 1), Decimal(a), "debit", m, channel, "x") for i, a, m, channel in rows]
        return spark.createDataFrame(full, TAGGED_DDL)

    corp = tagged((1, 5, "TEA", "IN_STORE"), (2, 5, "TEA", None), (3, 5, None, None), (4, 5, "TEA", "CATERING"), (4, 5, "TEA", "CATERING"))
    brand = tagged((1, 5, "Tea_OTHER", "PICKUP"), (2, 6, "pie_OTHER", "PICKUP"), (3, 5, None, None), (5, 5, "tea", None))
    got = {r.txn_id: r for r in reconcile.tagged_txn_breaks(corp, brand).collect()}
    assert {i: r.breaks for i, r in got.items()} == {
        2: ["amount", "channel", "merchant"],
        4: ["not_in_brand"],
        5: ["not_in_corporate"],
    }
    assert got[2].brand_channel == "IN_STORE" and got[2].brand_merchant == "PIE" and got[5].corp_merchant is None
    assert len(reconcile.tagged_txn_breaks(corp, brand).collect()) == 3
