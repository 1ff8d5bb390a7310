"""Drill-downs into single customers and rankings of customers.

An analyst who has found a cohort looks at what individual customers bought:
every column of one customer's rows since a date, newest first, at any
merchant.  The same lookup serves the card feed (``user_id``) and the bank
ledger (``customer``).  The key equality and the date bound are plain
comparisons on bare columns, so Spark pushes them into the Parquet scan; the
sort is a range-partitioned sort, so even a customer holding a large share of
the table is sorted by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.filters import filter_key, include_exclude
from ledgerlens.operators.periods import Period, filter_date_bounds
from ledgerlens.operators.sorts import sort_by_date


def customer_history(
    txns: DataFrame,
    user_id: str,
    since: dt.date | str,
    until: dt.date | str | None = None,
    pattern: str | None = None,
    user_col: str = "user_id",
    date_col: str = "txn_date",
    text_col: str = "description",
) -> DataFrame:
    """One customer's rows with ``since <= date`` (and ``date < until``), newest first.

    ``pattern`` optionally keeps rows whose text matches a case-sensitive,
    unanchored regex.  Repeats and restatements are all kept.
    """
    rows = filter_date_bounds(filter_key(txns, user_col, user_id), since, until, date_col)
    if pattern:
        rows = rows.filter(F.col(text_col).rlike(pattern))
    return sort_by_date(rows, date_col)


def top_customers(
    txns: DataFrame,
    include: str,
    exclude: str | None,
    period: Period,
    keys: tuple[str, ...] = ("user_id", "institution_code"),
    text_col: str = "description",
    date_col: str = "txn_date",
    amount_col: str = "amount",
) -> DataFrame:
    """Spend per customer and institution on rows matching a merchant rule, largest first.

    A null key is its own group; the amount is the sum of non-null amounts.
    """
    rows = txns.filter(period.contains(date_col)).filter(include_exclude(include, exclude, text_col))
    return rows.groupBy(*keys).agg(F.sum(amount_col).alias("amount")).orderBy(F.desc_nulls_last("amount"))
