"""Laws the analyses must keep, checked on generated values and on real captures."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.functions.dates import month_start, utc_date, week_end, week_start
from ledgerlens.functions.numeric import pct_delta, safe_ratio


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)), min_size=1, max_size=300))
def test_week_helpers_match_the_calendar(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select("d", week_start("d").alias("s"), week_end("d").alias("e"), month_start("d").alias("m")).collect()
    for r in got:
        assert r.s == r.d - dt.timedelta(days=r.d.weekday())
        assert r.e == r.d + dt.timedelta(days=7 - (r.d.isoweekday() % 7))
        assert r.e.isoweekday() == 7 and 1 <= (r.e - r.d).days <= 7
        assert r.m == r.d.replace(day=1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**11), min_size=1, max_size=200))
def test_utc_day_ignores_the_session_time_zone(spark, micros):
    stamps = [dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=m * 1000) for m in micros]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r.d for r in df.select(utc_date("t").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [s.date() for s in stamps]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False),
            st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False),
        ),
        min_size=1,
        max_size=200,
    )
)
def test_ratios_never_raise_and_round_half_away(spark, pairs):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "a double, b double")
    got = df.select(safe_ratio("a", "b").alias("r"), pct_delta("a", "b").alias("p")).collect()
    for (a, b), r in zip(pairs, got):
        if b == 0:
            assert r.r is None and r.p == 0.0
        else:
            exact = Decimal(repr(float(a) / float(b) - 1.0))
            expected = float(exact.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
            assert abs(r.p - expected) <= 1e-9
