"""Hand-made edge cases for the semantics that are easy to get wrong.

All values below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import week_end, week_start
from ledgerlens.operators.aggregates import dtu_metrics, pivot_metrics, stack_metrics
from ledgerlens.operators.periods import Period
from ledgerlens.plans import dropoff, reconcile

D = dt.date
ACTIVITY_DDL = "user_id string, panel_id bigint, txns_good bigint, txns_bad bigint, weeks_good bigint, weeks_bad bigint"
CARD_DDL = (
    "txn_id bigint, user_id string, panel_id bigint, institution_code string, txn_date date, "
    "posted_at timestamp, amount decimal(18,2), txn_type string, description string, "
    "primary_merchant string, filter_group string"
)


def test_thresholds_are_inclusive_strict_and_null_safe(spark):
    rows = [
        ("keep-min", 1, 5, 0, 5, 0),
        ("below-min", 1, 4, 0, 4, 0),
        ("ratio-equal", 1, 10, 1, 10, 1),
        ("both-pass", 1, 11, 1, 4, 1),
        ("third-of-weeks", 1, 11, 1, 3, 1),
        ("no-good", 1, 0, 6, 0, 3),
    ]
    kept = dropoff.dropoff_users(spark.createDataFrame(rows, ACTIVITY_DDL))
    assert sorted(r.user_id for r in kept.collect()) == ["both-pass", "keep-min"]


def test_week_conventions(spark):
    df = spark.createDataFrame([(D(2024, 3, 9),), (D(2024, 3, 10),), (D(2024, 3, 11),)], "d date")
    got = {r.d: (r.s, r.e) for r in df.select("d", week_start("d").alias("s"), week_end("d").alias("e")).collect()}
    assert got == {
        D(2024, 3, 9): (D(2024, 3, 4), D(2024, 3, 10)),
        D(2024, 3, 10): (D(2024, 3, 4), D(2024, 3, 17)),
        D(2024, 3, 11): (D(2024, 3, 11), D(2024, 3, 17)),
    }


@pytest.fixture()
def rule_rows(spark):
    # Made-up descriptors exercising the three-valued rule logic.
    data = [
        (1, "ACME ONLINE", Decimal("10")),
        (2, "ACME ONLINE", Decimal("500")),
        (3, "ACME.COM", Decimal("10")),
        (4, "ACME ONWARD", Decimal("10")),
        (5, "ACME ONLINE", None),
        (6, None, Decimal("10")),
        (7, "OTHER SHOP", Decimal("10")),
    ]
    return spark.createDataFrame(data, "id int, description string, amount decimal(18,2)")


WIDE = "description RLIKE 'ACME'"
OLD = "description RLIKE 'ACME.*(ONLINE|\\\\.COM)' AND amount <= 100"
NEW = "description RLIKE 'ACME ?ON' AND description NOT RLIKE 'ACME ?ONWARD'"


def test_metrics_stack_and_pivot_round_trip(spark):
    rows = [("debit", 1, D(2024, 3, 4), Decimal("5.00"), "a"), ("debit", 1, D(2024, 3, 5), None, "b"),
            ("credit", None, D(2024, 3, 6), None, "c")]
    df = spark.createDataFrame(rows, "txn_type string, panel_id bigint, txn_date date, amount decimal(18,2), user_id string")
    keys = ["txn_type", "panel_id", "week_end"]
    wide = dtu_metrics(df, ["txn_type", "panel_id", week_end("txn_date").alias("week_end")], tpu_needs_dollars=False)
    back = pivot_metrics(stack_metrics(wide, keys, "Old"), keys, "Old_Metric")
    direct = {(r.txn_type, r.panel_id): r for r in wide.collect()}
    for r in back.collect():
        d = direct[(r.txn_type, r.panel_id)]
        assert r.Transactions == float(d.Transactions) and r.Users == float(d.Users)
        assert (r.Dollars is None) == (d.Dollars is None)
        assert r.TPU == pytest.approx(d.TPU)
    credit = direct[("credit", None)]
    assert credit.Dollars is None and credit.DPT is None and credit.TPU == 1.0


def test_reconciliation_prefix_collapse_and_totals(spark):
    ddl = "merchant string, secondary_merchant string, txn_date date, amount decimal(18,2)"
    day = D(2024, 3, 4)
    corp = spark.createDataFrame(
        [("ACME", "FIRST_PARTY_RESTAURANT_ONLINE", day, Decimal("30")), ("ACME", None, day, Decimal("5"))], ddl
    )
    brand = spark.createDataFrame(
        [("ACME_1ST_PARTY_WEB", "FIRST_PARTY_RESTAURANT_ONLINE", day, Decimal("10")),
         ("ACME_1ST_PARTY_APP", "FIRST_PARTY_RESTAURANT_ONLINE", day, Decimal("20")),
         ("ACME_OTHER", None, day, Decimal("5"))],
        ddl,
    )
    c = reconcile.corporate_daily(corp, "FIRST_PARTY_RESTAURANT_ONLINE")
    plain = reconcile.reconcile_daily(reconcile.brand_daily(brand, "1st_party"), c).collect()
    assert len(plain) == 2 and all(r.corp_dollars == Decimal("30") for r in plain)
    collapsed = reconcile.reconcile_daily(reconcile.brand_daily(brand, "1st_party", collapse=True), c).collect()
    assert [(r.brand_dollars, r.corp_dollars) for r in collapsed] == [(Decimal("30"), Decimal("30"))]
    totals = reconcile.reconcile_totals(corp, brand, "acme").collect()[0]
    assert (totals.corp_dollars, totals.brand_dollars, totals.gap) == (Decimal("35"), Decimal("30"), Decimal("5"))


def _card_row(txn_id, day, amount, **kw):
    base = dict(
        txn_id=txn_id, user_id="u1", panel_id=1, institution_code="2", txn_date=day,
        posted_at=dt.datetime(day.year, day.month, day.day, 12), amount=amount, txn_type="debit",
        description="ACME STORE", primary_merchant="ACME", filter_group="restaurants",
    )
    base.update(kw)
    return tuple(base[c] for c in ["txn_id", "user_id", "panel_id", "institution_code", "txn_date", "posted_at",
                                   "amount", "txn_type", "description", "primary_merchant", "filter_group"])


def test_periods_fallback_and_straddling_week(spark):
    good, bad = Period(D(2024, 1, 1), D(2024, 3, 6)), Period(D(2024, 3, 7), D(2024, 4, 30))
    rows = [_card_row(1, D(2024, 3, 6), Decimal("10")), _card_row(2, D(2024, 3, 7), Decimal("20"))]
    card = spark.createDataFrame(rows, CARD_DDL)
    act = dropoff.period_activity(dropoff.merchant_rows(card, "acme", good, bad), good, bad).collect()[0]
    assert (act.txns_good, act.txns_bad, act.weeks_good, act.weeks_bad) == (1, 1, 1, 1)
    assert (act.dpt_good, act.dpt_bad) == (10.0, 20.0)
    untagged = card.withColumn("primary_merchant", F.lit(None).cast("string"))
    outside = spark.createDataFrame([_card_row(3, D(2023, 1, 1), Decimal("1"))], CARD_DDL)
    picked = dropoff.merchant_transactions(
        untagged.unionByName(outside), "acme", good, bad, fallback_rule="description RLIKE 'ACME'"
    )
    assert sorted(r.txn_id for r in picked.collect()) == [1, 2]
    tagged_inside = dropoff.merchant_transactions(card, "acme", good, bad, fallback_rule="description RLIKE 'NOPE'")
    assert tagged_inside.count() == 2


def test_blank_arguments_are_rejected(spark):
    card = spark.createDataFrame([], CARD_DDL)
    from ledgerlens.plans.history import customer_history

    with pytest.raises(ValueError):
        customer_history(card, "", "2024-01-01")
    with pytest.raises(ValueError):
        customer_history(card, "u1", "")
    with pytest.raises(ValueError):
        dropoff.merchant_rows(card, " ", Period("2024-01-01", "2024-01-02"), Period("2024-01-03", "2024-01-04"))
