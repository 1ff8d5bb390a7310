"""Drop-off of heavy customers between a good and a bad period.

The question: which customers of a merchant were active in a "good" period
and nearly vanished in the following "bad" one?  Per customer and panel the
analysis counts transactions and active Monday weeks and averages amounts in
each period, then keeps customers with enough activity whose bad-period
transactions and weeks fell below set fractions of the good period's.

Plan shape.  Rows are first reduced to one row per (customer, panel, period,
week) with partial aggregation on the map side, so even a member holding a
large share of all rows shrinks to a few hundred rows before the shuffle.  A
second aggregation per (customer, panel) turns those into counts, distinct
week counts and means without Spark's ``Expand`` for distinct aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import quarter_start, week_start
from ledgerlens.functions.numeric import mean_of, safe_ratio
from ledgerlens.functions.rules import Rule, predicate
from ledgerlens.functions.text import merchant_key
from ledgerlens.operators.filters import filter_merchant, institution_scope
from ledgerlens.operators.periods import (
    BAD_PERIOD,
    GOOD_PERIOD,
    Period,
    envelope,
    filter_date_bounds,
    period_label,
)
from ledgerlens.operators.sorts import sort_by_date
from ledgerlens.sources.storage import has_rows, overwrite_table

ACTIVITY_COLUMNS = ["txns_good", "txns_bad", "weeks_good", "weeks_bad", "dpt_good", "dpt_bad"]


@dataclass(frozen=True)
class Thresholds:
    """Power-user and drop-off thresholds.

    ``txns_good + txns_bad >= min_txns`` (both periods summed),
    ``txns_bad / txns_good < max_txn_ratio`` (strict) and
    ``weeks_bad / weeks_good <= max_week_ratio`` (inclusive).  Ratios ignore
    period lengths; a zero divisor gives a null ratio and drops the pair.
    """

    min_txns: int = 5
    max_txn_ratio: float = 0.1
    max_week_ratio: float = 0.33

    def condition(self, prefix: str = "") -> Column:
        """Whether activity columns, their names after ``prefix``, pass; null on a zero divisor."""
        txns_good, txns_bad, weeks_good, weeks_bad = (F.col(prefix + c) for c in ACTIVITY_COLUMNS[:4])
        return (
            (txns_good + txns_bad >= F.lit(self.min_txns))
            & (safe_ratio(txns_bad, txns_good) < F.lit(self.max_txn_ratio))
            & (safe_ratio(weeks_bad, weeks_good) <= F.lit(self.max_week_ratio))
        )


def merchant_rows(
    txns: DataFrame,
    merchant: str,
    good: Period,
    bad: Period,
    institutions: Iterable[str] | None = None,
    scope: Column | None = None,
    merchant_col: str = "primary_merchant",
    date_col: str = "txn_date",
) -> DataFrame:
    """A merchant's tagged rows within scope and the date envelope of both periods."""
    rows = filter_merchant(txns, merchant, merchant_col).filter(institution_scope(institutions))
    if scope is not None:
        rows = rows.filter(scope)
    return rows.filter(envelope(good, bad).contains(date_col))


def merchant_transactions(
    txns: DataFrame,
    merchant: str,
    good: Period,
    bad: Period,
    fallback_rule: Rule | None = None,
    institutions: Iterable[str] | None = None,
    scope: Column | None = None,
    capture_target: str | None = None,
    merchant_col: str = "primary_merchant",
    date_col: str = "txn_date",
) -> DataFrame:
    """A merchant's transactions for a drop-off analysis, with a rule fallback.

    Rows tagged with the merchant within scope and the date envelope of both
    periods.  Only if there are none at all, rows matching ``fallback_rule``
    (same scope and envelope) are used instead; the choice is all or nothing
    and is made after the date and scope filters.  A fallback capture is
    saved to ``capture_target`` (replacing any prior one) and read back.

    The emptiness probe is the one action this function runs.
    """
    tagged = merchant_rows(txns, merchant, good, bad, institutions, scope, merchant_col, date_col)
    if fallback_rule is None or has_rows(tagged):
        return tagged
    fallback = txns.filter(predicate(fallback_rule)).filter(institution_scope(institutions))
    if scope is not None:
        fallback = fallback.filter(scope)
    fallback = fallback.filter(envelope(good, bad).contains(date_col))
    if capture_target:
        return overwrite_table(fallback, capture_target)
    return fallback


def label_activity_rows(
    rows: DataFrame, good: Period, bad: Period, date_col: str = "txn_date"
) -> DataFrame:
    """Add ``period_type`` and the Monday ``week_start``; drop rows in neither period."""
    return (
        rows.withColumn("period_type", period_label(good, bad, date_col))
        .filter(F.col("period_type").isNotNull())
        .withColumn("week_start", week_start(date_col))
    )


def activity_from_labelled(
    labelled: DataFrame,
    group_keys: Sequence[str],
    amount_col: str = "amount",
) -> DataFrame:
    """Per-group activity from rows carrying ``period_type`` and ``week_start``.

    ``txns_*`` count rows, ``weeks_*`` count distinct weeks holding a row of
    the period (a week straddling the boundary counts in both), ``dpt_*`` are
    means of non-null amounts (null if none).  Groups come out only if they
    have a row in either period; missing counts are 0.
    """
    weekly = labelled.groupBy(*group_keys, "period_type", "week_start").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(amount_col).alias("_dollars"),
        F.count(amount_col).alias("_n_amount"),
    )
    good = F.col("period_type") == GOOD_PERIOD
    bad = F.col("period_type") == BAD_PERIOD

    def total(cond: Column, c: str) -> Column:
        return F.sum(F.when(cond, F.col(c)))

    return weekly.groupBy(*group_keys).agg(
        F.coalesce(total(good, "_n"), F.lit(0)).cast("bigint").alias("txns_good"),
        F.coalesce(total(bad, "_n"), F.lit(0)).cast("bigint").alias("txns_bad"),
        F.count(F.when(good, F.lit(1))).alias("weeks_good"),
        F.count(F.when(bad, F.lit(1))).alias("weeks_bad"),
        mean_of(total(good, "_dollars"), total(good, "_n_amount")).alias("dpt_good"),
        mean_of(total(bad, "_dollars"), total(bad, "_n_amount")).alias("dpt_bad"),
    )


def period_activity(
    txns: DataFrame,
    good: Period,
    bad: Period,
    user_col: str = "user_id",
    extra_keys: Sequence[str] = ("panel_id",),
    date_col: str = "txn_date",
    amount_col: str = "amount",
) -> DataFrame:
    """One row per user and extra keys with activity in either period; no threshold.

    A null key is its own group.  Repeated rows count each time.
    """
    labelled = label_activity_rows(txns, good, bad, date_col)
    return activity_from_labelled(labelled, [user_col, *extra_keys], amount_col)


def dropoff_users(activity: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Activity rows passing the power-user and drop-off thresholds."""
    return activity.filter(thresholds.condition())


def cohort_size(cohort: DataFrame) -> DataFrame:
    """One-row count of kept (user, panel) pairs: a user kept under two panels counts twice."""
    return cohort.agg(F.count(F.lit(1)).alias("users"))


def dropoff_by_group(activity: DataFrame, group_col: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Cohort size per group of an activity table; 0 for groups with no kept pair."""
    return activity.groupBy(group_col).agg(F.count_if(thresholds.condition()).alias("users"))


def merchant_activity_all(
    txns: DataFrame,
    good: Period,
    bad: Period,
    merchant_col: str = "primary_merchant",
    user_col: str = "user_id",
    extra_keys: Sequence[str] = ("panel_id",),
    date_col: str = "txn_date",
) -> DataFrame:
    """Period activity of every tagged merchant at once.

    ``merchant`` is the upper-cased tag, not trimmed; untagged rows are left
    out.  Restricted to one merchant, the rows equal ``period_activity``.
    """
    rows = (
        txns.filter(envelope(good, bad).contains(date_col))
        .filter(F.col(merchant_col).isNotNull())
        .withColumn("merchant", F.upper(F.col(merchant_col)))
    )
    labelled = label_activity_rows(rows, good, bad, date_col)
    return activity_from_labelled(labelled, ["merchant", user_col, *extra_keys])


def quarter_pairs(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of quarters ``first`` .. ``last`` (both quarter starts)."""
    out, q = [], dt.date(first.year, 3 * ((first.month - 1) // 3) + 1, 1)
    while q <= last:
        out.append(q)
        q = dt.date(q.year + (q.month + 2) // 12, (q.month + 2) % 12 + 1, 1)
    return out


def quarter_sweep(
    merchant_rows_df: DataFrame,
    first_quarter: dt.date,
    last_quarter: dt.date,
    thresholds: Thresholds = Thresholds(),
    user_col: str = "user_id",
    extra_keys: Sequence[str] = ("panel_id",),
    date_col: str = "txn_date",
) -> DataFrame:
    """Cohort size for every pair of consecutive quarters, in one pass.

    For the pair starting at quarter q, the good period is q and the bad
    period q+1.  Each row of quarter Q is therefore the good-period row of
    pair Q and the bad-period row of pair Q-1, so every row is emitted twice
    and one aggregation serves all pairs.  Pairs with no kept customer get 0.
    """
    starts = quarter_pairs(first_quarter, last_quarter)
    activity = quarter_activity(merchant_rows_df, starts, [user_col, *extra_keys], date_col)
    per_pair = dropoff_by_group(activity, "good_start", thresholds)
    all_pairs = merchant_rows_df.sparkSession.range(1).select(every_pair(starts))
    return all_pairs.join(per_pair, "good_start", "left").select(
        "good_start", F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users")
    )


def every_pair(starts: Sequence[dt.date]) -> Column:
    """One row per quarter pair, as ``good_start``."""
    return F.explode(F.sequence(F.lit(starts[0]), F.lit(starts[-1]), F.expr("INTERVAL 3 MONTHS"))).alias("good_start")


def quarter_activity(
    rows: DataFrame, starts: Sequence[dt.date], keys: Sequence[str], date_col: str = "txn_date"
) -> DataFrame:
    """Activity per quarter pair and ``keys``: each row counts for the pair it ends and the one it begins."""
    tagged = rows.filter(F.col(date_col).isNotNull()).withColumn("_q", quarter_start(date_col))
    pairs = F.array(
        F.struct(F.col("_q").alias("good_start"), F.lit(GOOD_PERIOD).alias("period_type")),
        F.struct(F.add_months(F.col("_q"), -3).alias("good_start"), F.lit(BAD_PERIOD).alias("period_type")),
    )
    labelled = (
        tagged.select("*", F.inline(pairs))
        .filter(F.col("good_start").between(F.lit(starts[0]), F.lit(starts[-1])))
        .withColumn("week_start", week_start(date_col))
    )
    return activity_from_labelled(labelled, ["good_start", *keys])


def quarter_sweep_by_merchant(
    txns: DataFrame,
    first_quarter: dt.date,
    last_quarter: dt.date,
    thresholds: Thresholds = Thresholds(),
    user_col: str = "user_id",
    extra_keys: Sequence[str] = ("panel_id",),
    date_col: str = "txn_date",
) -> DataFrame:
    """Cohort size of every tagged merchant for every pair of consecutive quarters.

    ``merchant`` is the upper-cased tag, not trimmed.  Merchants with a row between the
    first quarter and the one after the last get a row for every pair, 0 if nobody is kept.
    """
    starts = quarter_pairs(first_quarter, last_quarter)
    end = F.add_months(F.lit(last_quarter), 6)
    rows = txns.filter(
        F.col("primary_merchant").isNotNull() & (F.col(date_col) >= F.lit(first_quarter)) & (F.col(date_col) < end)
    ).select(F.upper("primary_merchant").alias("merchant"), user_col, *extra_keys, date_col, "amount")
    activity = quarter_activity(rows, starts, ["merchant", user_col, *extra_keys], date_col)
    sizes = activity.groupBy("merchant", "good_start").agg(F.count_if(thresholds.condition()).alias("users"))
    pairs = rows.select("merchant").distinct().select("merchant", every_pair(starts))
    return pairs.join(sizes, ["merchant", "good_start"], "left").select(
        "merchant", "good_start", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    )


def cohort_histories(
    txns: DataFrame,
    cohort_users: DataFrame,
    since: dt.date | str,
    user_col: str = "user_id",
    date_col: str = "txn_date",
    broadcast_limit: int = 200_000,
) -> DataFrame:
    """Every row of the cohort's members from ``since``, by member then newest first.

    ``cohort_users`` holds one column, ``user_col``.  It is broadcast only
    after a bounded count shows at most ``broadcast_limit`` members;
    otherwise the semi-join shuffles, and adaptive execution splits the
    partition of a member holding a large share of the rows.
    """
    members = cohort_users.select(user_col).distinct()
    if members.limit(broadcast_limit + 1).count() <= broadcast_limit:
        members = F.broadcast(members)
    rows = (
        filter_date_bounds(txns, since, None, date_col)
        .join(members, user_col, "left_semi")
        .select(*txns.columns)
    )
    return sort_by_date(rows, date_col, first=[user_col])


def merchant_spending(rows: DataFrame, good: Period, bad: Period) -> DataFrame:
    """Activity of every member, panel and merchant with the dollars of each period.

    ``rows`` have a ``merchant``.  One aggregation serves both questions asked of it:
    who left a merchant, and what a member spent anywhere.
    """
    labelled = label_activity_rows(rows, good, bad)
    keys = ["merchant", "user_id", "panel_id"]
    weekly = labelled.groupBy(*keys, "period_type", "week_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("dollars")
    )
    parts = (("good", F.col("period_type") == GOOD_PERIOD), ("bad", F.col("period_type") == BAD_PERIOD))
    return weekly.groupBy(*keys).agg(
        *[F.coalesce(F.sum(F.when(period, F.col("n"))), F.lit(0)).alias(f"txns_{p}") for p, period in parts],
        *[F.count_if(period).alias(f"weeks_{p}") for p, period in parts],
        *[F.sum(F.when(period, F.col("dollars"))).cast("decimal(28,2)").alias(f"dollars_{p}") for p, period in parts],
    )


def dropoff_destinations(spending: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """What the members who left each merchant spent at every other one, in both periods.

    ``spending`` is the output of ``merchant_spending``, best saved since it is read
    twice.  It is summed per member and merchant before the cohorts are joined to it,
    so a member with a large share of all rows brings one row per merchant.
    """
    sums = ["txns_good", "txns_bad", "dollars_good", "dollars_bad"]
    left = spending.where(thresholds.condition()).select("merchant", "user_id").distinct()
    spent = (
        spending.groupBy("user_id", F.col("merchant").alias("other_merchant"))
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    return (
        left.join(spent, "user_id")
        .where(F.col("merchant") != F.col("other_merchant"))
        .groupBy("merchant", "other_merchant")
        .agg(
            F.count(F.lit(1)).alias("members"),
            *[F.sum(c).cast("decimal(28,2)" if c.startswith("dollars") else "bigint").alias(c) for c in sums],
        )
    )


def _totals(rows: Column, prefix: str) -> list[Column]:
    """Transactions and active weeks of both periods from weekly counts ``rows``."""
    parts = (("good", F.col("period_type") == GOOD_PERIOD), ("bad", F.col("period_type") == BAD_PERIOD))
    return [
        *[F.coalesce(F.sum(F.when(period, rows)), F.lit(0)).alias(f"{prefix}txns_{p}") for p, period in parts],
        *[F.count_if(period & (rows > 0)).alias(f"{prefix}weeks_{p}") for p, period in parts],
    ]


def dropoff_causes(
    txns: DataFrame, wide_rules: dict[str, Sequence[Rule]], good: Period, bad: Period, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Every lost heavy customer of the merchants in ``wide_rules``, with the likely cause.

    The cohort is found per member and panel.  Then the same thresholds are applied to
    the member as a whole: with all panels together (cause ``panel`` if the drop is
    gone), and with untagged rows that a wide rule of the merchant matches (``tag``).
    Of the others, members without any row in the bad period are ``silent``, and the
    rest ``left``.  Keys of ``wide_rules`` are upper-cased, trimmed merchants.

    Rows are counted per member, panel and week first; all three views come from those
    counts, so the card table is read once for them and once for the silent members.
    """
    dated = txns.where(envelope(good, bad).contains("txn_date"))
    upper = {"description": F.upper("description")}
    matched = F.array_compact(
        F.array(*[
            F.when(reduce(or_, [F.coalesce(predicate(r), F.lit(False)) for r in rules], F.lit(False)), F.lit(merchant))
            for merchant, rules in sorted(wide_rules.items())
        ])
    ) if wide_rules else F.array().cast("array<string>")
    tag = merchant_key("primary_merchant")
    named = F.when(tag.isin(list(wide_rules)), F.array(tag)).when(tag.isNull(), matched)
    keys = ["merchant", "user_id", "panel_id"]
    weekly = (
        label_activity_rows(dated.withColumns(upper), good, bad)
        .withColumn("tagged", F.col("primary_merchant").isNotNull())
        .select(F.explode(named).alias("merchant"), "user_id", "panel_id", "period_type", "week_start", "tagged")
        .groupBy(*keys, "period_type", "week_start")
        .agg(F.count_if("tagged").alias("tagged"), F.count(F.lit(1)).alias("rows"))
    )
    cohort = weekly.groupBy(*keys).agg(*_totals(F.col("tagged"), "")).where(thresholds.condition())
    members = (
        weekly.groupBy("merchant", "user_id", "period_type", "week_start")
        .agg(F.sum("tagged").alias("tagged"), F.sum("rows").alias("rows"))
        .groupBy("merchant", "user_id")
        .agg(*_totals(F.col("tagged"), "tagged_"), *_totals(F.col("rows"), "all_"))
    )
    active = (
        dated.where(period_label(good, bad) == BAD_PERIOD).select("user_id").distinct().withColumn("active", F.lit(True))
    )
    gone = lambda prefix: F.coalesce(thresholds.condition(prefix), F.lit(False))
    cause = (
        F.when(~gone("tagged_"), "panel").when(~gone("all_"), "tag").when(F.col("active").isNull(), "silent").otherwise("left")
    )
    return (
        cohort.join(members, ["merchant", "user_id"])
        .join(active, "user_id", "left")
        .select(*keys, "txns_good", "txns_bad", cause.alias("cause"))
    )


def steepest_falls(
    daily: DataFrame, first: dt.date, last: dt.date, good_days: int = 165, bad_days: int = 108
) -> DataFrame:
    """The good and bad period around each merchant's steepest fall in transactions a day.

    ``daily`` has ``rows`` per ``merchant`` and ``txn_date``.  Every day from which both
    periods fit between ``first`` and ``last`` is tried; falls are compared as whole
    numbers, and the earliest of equal ones wins.  Merchants that never fall are left out.
    """
    calendar = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("txn_date")
    days = (
        daily.select("merchant").distinct().select("merchant", calendar, F.lit(0).alias("rows"))
        .unionByName(daily.select("merchant", "txn_date", "rows"))
        .groupBy("merchant", "txn_date")
        .agg(F.sum("rows").alias("rows"))
    )
    by_day = Window.partitionBy("merchant").orderBy(F.unix_date("txn_date"))
    before, after = (F.coalesce(F.sum("rows").over(by_day.rangeBetween(*r)), F.lit(0)) for r in ((-good_days, -1), (0, bad_days - 1)))
    fits = F.col("txn_date").between(
        F.lit(first + dt.timedelta(good_days)), F.lit(last - dt.timedelta(bad_days - 1))
    )
    fall = F.struct((before * bad_days - after * good_days).alias("fall"), (-F.unix_date("txn_date")).alias("day"))
    start = F.date_from_unix_date(-F.col("best.day"))
    return (
        days.select("merchant", "txn_date", fall.alias("best"))
        .where(fits)
        .groupBy("merchant")
        .agg(F.max("best").alias("best"))
        .where("best.fall > 0")
        .select(
            "merchant",
            F.date_sub(start, good_days).alias("good_start"),
            F.date_sub(start, 1).alias("good_end"),
            start.alias("bad_start"),
            F.date_add(start, bad_days - 1).alias("bad_end"),
        )
    )


def dropoff_periods(panel_days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The periods of ``steepest_falls`` with the transactions of each panel in them.

    ``panel_days`` has ``rows`` per ``merchant``, ``panel_id`` and ``txn_date``; it is read
    twice, so it is best saved.
    """
    falls = steepest_falls(panel_days, first, last)
    within = lambda p: F.col("txn_date").between(F.col(f"{p}_start"), F.col(f"{p}_end"))
    counts = [F.coalesce(F.sum(F.when(within(p), F.col("rows"))), F.lit(0)).alias(f"txns_{p}") for p in ("good", "bad")]
    bounds = ["good_start", "good_end", "bad_start", "bad_end"]
    return (
        panel_days.join(falls, "merchant")
        .where(within("good") | within("bad"))
        .groupBy("merchant", "panel_id", *bounds)
        .agg(*counts)
    )
