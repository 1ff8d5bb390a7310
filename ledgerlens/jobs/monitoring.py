"""Whole-table monitoring jobs over the card feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import monitoring as plan
from ledgerlens.sources.tables import read_table


def _card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_txns")


def merchant_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars and transactions per tagged merchant and day across the whole card table."""
    return plan.merchant_daily_totals(_card(spark, tables_dir))


def merchant_weekly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly dollars, transactions, users and true ratios per merchant and panel."""
    return plan.merchant_weekly_metrics(_card(spark, tables_dir))


def panel_weekly_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active members and transactions per panel and Monday week, with panel names."""
    return plan.panel_weekly_users(_card(spark, tables_dir), read_table(spark, tables_dir, "panels"))


def week_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both week labels of every transaction date in the card table."""
    return plan.week_labels(_card(spark, tables_dir))


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late, early and undated card rows per posting month."""
    return plan.late_row_audit(_card(spark, tables_dir))


def duplicate_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card transactions loaded more than once, with their versions."""
    return plan.duplicate_load_audit(_card(spark, tables_dir))


def approx_weekly_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct members per tagged merchant and week end."""
    return plan.approx_weekly_users(_card(spark, tables_dir))


def approx_top_descriptions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most frequent descriptions of every tagged merchant."""
    return plan.top_descriptions(_card(spark, tables_dir), k)


_TAGGED = """
    SELECT *, upper(trim(primary_merchant)) AS merchant FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns))
    WHERE primary_merchant IS NOT NULL AND txn_date IS NOT NULL
"""

MERCHANT_DAILY_TOTALS_SQL = f"""
    SELECT merchant, txn_date, sum(amount) AS dollars, count(*) AS transactions
    FROM ({_TAGGED}) t GROUP BY merchant, txn_date
"""

MERCHANT_WEEKLY_METRICS_SQL = f"""
    SELECT merchant, panel_id, week_end, dollars AS "Dollars", n AS "Transactions", u AS "Users",
           CAST(dollars AS DOUBLE) / nullif(n, 0) AS "DPT",
           CAST(dollars AS DOUBLE) / nullif(u, 0) AS "DPU",
           CASE WHEN dollars IS NOT NULL THEN CAST(n AS DOUBLE) / nullif(u, 0) END AS "TPU"
    FROM (
      SELECT merchant, panel_id, txn_date + CAST(7 - dayofweek(txn_date) AS INTEGER) AS week_end,
             sum(amount) AS dollars, count(*) AS n, count(DISTINCT user_id) AS u
      FROM ({_TAGGED}) t GROUP BY ALL) g
"""

PANEL_WEEKLY_USERS_SQL = """
    SELECT g.panel_id, p.panel_name, g.week_start, g.users, g.transactions
    FROM (
      SELECT panel_id, CAST(date_trunc('week', txn_date) AS DATE) AS week_start,
             count(DISTINCT user_id) AS users, count(*) AS transactions
      FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns)) WHERE txn_date IS NOT NULL GROUP BY ALL) g
    LEFT JOIN panels p ON g.panel_id = p.panel_id
"""

WEEK_LABELS_SQL = """
    SELECT txn_date, CAST(date_trunc('week', txn_date) AS DATE) AS week_start,
           txn_date + CAST(7 - dayofweek(txn_date) AS INTEGER) AS week_end
    FROM (SELECT DISTINCT txn_date FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns)) WHERE txn_date IS NOT NULL) d
"""

LATE_ROW_AUDIT_SQL = """
    SELECT CAST(date_trunc('month', posted_day) AS DATE) AS posted_month,
           count(*) AS rows,
           count(*) FILTER (WHERE posted_day - txn_date >= 30) AS late_rows,
           count(*) FILTER (WHERE posted_day - txn_date < 0) AS early_rows,
           count(*) FILTER (WHERE txn_date IS NULL) AS undated_rows
    FROM (SELECT *, CAST(posted_at AS DATE) AS posted_day FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns))) c
    GROUP BY 1
"""

DUPLICATE_LOAD_AUDIT_SQL = """
    SELECT txn_id, rows, versions, first_posted, last_posted, amounts FROM (
      SELECT txn_id, count(*) AS rows,
             count(DISTINCT (txn_id, user_id, panel_id, institution_code, txn_date, posted_at, amount,
                             txn_type, description, primary_merchant, filter_group)) AS versions,
             min(posted_at) AS first_posted, max(posted_at) AS last_posted,
             list_sort(list_distinct(list(amount))) AS amounts
      FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns)) GROUP BY txn_id) d
    WHERE rows > 1
"""

APPROX_TOP_DESCRIPTIONS_SQL = """
    SELECT merchant, text, count_approx FROM (
      SELECT merchant, text, count_approx,
             row_number() OVER (PARTITION BY merchant ORDER BY count_approx DESC, text ASC) AS rn
      FROM (SELECT upper(trim(primary_merchant)) AS merchant, upper(trim(description)) AS text,
                   count(*) AS count_approx
            FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns)) WHERE primary_merchant IS NOT NULL GROUP BY 1, 2) c) r
    WHERE rn <= 20
"""


def panel_span_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card rows per panel dated outside the panel's active span, and rows of unknown panels."""
    return plan.panel_span_audit(_card(spark, tables_dir), read_table(spark, tables_dir, "panels"))


def tag_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case and padding variants of every merchant tag."""
    return plan.tag_variant_audit(_card(spark, tables_dir))


def bank_repeat_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank ledger entries loaded more than once."""
    return plan.bank_repeat_loads(read_table(spark, tables_dir, "bank_txns"))


def bank_customer_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank customer ids spelled in more than one letter case."""
    return plan.bank_customer_spellings(read_table(spark, tables_dir, "bank_txns"))


BANK_REPEAT_LOADS_SQL = """
    SELECT entry_id, count(*) AS copies, min(customer) AS customer, min(txn_date) AS txn_date,
           min(amount) AS amount
    FROM bank_txns GROUP BY entry_id HAVING count(*) > 1
"""

BANK_CUSTOMER_SPELLINGS_SQL = """
    SELECT lower(customer) AS customer_key, count(DISTINCT customer) AS spellings, count(*) AS entries,
           list_sort(list_distinct(list(customer))) AS ids
    FROM bank_txns GROUP BY lower(customer) HAVING count(DISTINCT customer) > 1
"""

PANEL_SPAN_AUDIT_SQL = """
    SELECT c.panel_id, p.panel_name, count(*) AS rows,
           count(*) FILTER (WHERE c.txn_date < p.launched) AS before_launch,
           count(*) FILTER (WHERE p.retired IS NOT NULL AND c.txn_date > p.retired) AS after_retired,
           p.panel_id IS NOT NULL AS known
    FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns) c LEFT JOIN panels p ON c.panel_id = p.panel_id
    WHERE c.txn_date IS NOT NULL
    GROUP BY c.panel_id, p.panel_name, p.panel_id IS NOT NULL
"""

TAG_VARIANT_AUDIT_SQL = """
    SELECT upper(trim(primary_merchant)) AS merchant, count(DISTINCT primary_merchant) AS variants,
           count(*) AS rows,
           count(*) FILTER (WHERE primary_merchant != upper(trim(primary_merchant))) AS noncanonical_rows,
           list_sort(list_distinct(list(primary_merchant))) AS spellings
    FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns) WHERE primary_merchant IS NOT NULL GROUP BY 1
"""
