"""Drill-down jobs: one customer's recent rows, and top spenders on a merchant rule.

Default settings: card member ``9407199881004275113650882`` from 2024-10-01;
bank customer ``f3a90c1d5e7b42a8b6c0d91e2f4a7c35`` from 2023-11-01, or from
2021-01-01 to before 2024-01-01 for entries mentioning ``88``; top customers
of ``QUILLMARK|QUILL MARK`` (not ``QUILLMARKET|EL QUILL``) from 2023-01-01 to
2023-10-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.periods import Period
from ledgerlens.plans import history as plan
from ledgerlens.sources.tables import read_table

CARD_MEMBER = "9407199881004275113650882"
CARD_SINCE = dt.date(2024, 10, 1)
BANK_CUSTOMER = "f3a90c1d5e7b42a8b6c0d91e2f4a7c35"
BANK_SINCE = dt.date(2023, 11, 1)
PATTERN_SINCE = dt.date(2021, 1, 1)
PATTERN_UNTIL = dt.date(2024, 1, 1)
PATTERN = "88"
TOP_INCLUDE = "QUILLMARK|QUILL MARK"
TOP_EXCLUDE = "QUILLMARKET|EL QUILL"
TOP_PERIOD = Period(dt.date(2023, 1, 1), dt.date(2023, 10, 1))


def card_customer_history(
    spark: SparkSession, tables_dir: str, member: str = CARD_MEMBER, since: dt.date = CARD_SINCE
) -> DataFrame:
    """One member's card rows at any merchant since a date, newest first."""
    return plan.customer_history(read_table(spark, tables_dir, "card_txns"), member, since)


def bank_customer_history(
    spark: SparkSession, tables_dir: str, customer: str = BANK_CUSTOMER, since: dt.date = BANK_SINCE
) -> DataFrame:
    """One bank customer's ledger entries since a date, newest first (id compared exactly)."""
    return plan.customer_history(
        read_table(spark, tables_dir, "bank_txns"), customer, since, user_col="customer"
    )


def bank_pattern_history(
    spark: SparkSession,
    tables_dir: str,
    customer: str = BANK_CUSTOMER,
    since: dt.date = PATTERN_SINCE,
    until: dt.date = PATTERN_UNTIL,
    pattern: str = PATTERN,
) -> DataFrame:
    """One bank customer's entries in a date range whose description matches a regex."""
    return plan.customer_history(
        read_table(spark, tables_dir, "bank_txns"), customer, since, until, pattern, user_col="customer"
    )


def top_customers(
    spark: SparkSession,
    tables_dir: str,
    include: str = TOP_INCLUDE,
    exclude: str = TOP_EXCLUDE,
    period: Period = TOP_PERIOD,
) -> DataFrame:
    """Members ranked by spend on rows matching a merchant rule, largest first."""
    return plan.top_customers(read_table(spark, tables_dir, "card_txns"), include, exclude, period)


CARD_CUSTOMER_HISTORY_SQL = """
    SELECT * FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns)
    WHERE user_id = '9407199881004275113650882' AND txn_date >= DATE '2024-10-01'
"""

BANK_CUSTOMER_HISTORY_SQL = """
    SELECT * FROM bank_txns
    WHERE customer = 'f3a90c1d5e7b42a8b6c0d91e2f4a7c35' AND txn_date >= DATE '2023-11-01'
"""

BANK_PATTERN_HISTORY_SQL = """
    SELECT * FROM bank_txns
    WHERE customer = 'f3a90c1d5e7b42a8b6c0d91e2f4a7c35'
      AND txn_date >= DATE '2021-01-01' AND txn_date < DATE '2024-01-01'
      AND regexp_matches(description, '88')
"""

TOP_CUSTOMERS_SQL = """
    SELECT user_id, institution_code, sum(amount) AS amount
    FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns)
    WHERE regexp_matches(description, 'QUILLMARK|QUILL MARK')
      AND NOT regexp_matches(description, 'QUILLMARKET|EL QUILL')
      AND txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-10-01'
    GROUP BY user_id, institution_code
"""
