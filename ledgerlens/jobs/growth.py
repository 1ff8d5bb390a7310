"""Growth jobs: comparable dollars per merchant over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import growth as plan
from ledgerlens.plans.ingest import split_valid
from ledgerlens.sources.tables import read_table


def same_member_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year growth per merchant and quarter among members active in both quarters."""
    return plan.same_member_growth(read_table(spark, tables_dir, "card_txns"))


def merchant_month_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each merchant's monthly dollars changed as late and restated rows were posted."""
    return plan.month_revisions(split_valid(read_table(spark, tables_dir, "card_txns"))[0])


_TAG = r"upper(trim(primary_merchant, E' \t\n\x0b\f\r'))"

SAME_MEMBER_GROWTH_SQL = f"""
    WITH c AS (SELECT user_id, CAST(date_trunc('quarter', txn_date) AS DATE) AS quarter, {_TAG} AS merchant, amount
               FROM card_txns WHERE txn_date IS NOT NULL),
    a AS (SELECT DISTINCT user_id, quarter FROM c),
    m AS (SELECT n.user_id, n.quarter FROM a n JOIN a p
          ON n.user_id = p.user_id AND p.quarter = CAST(n.quarter - INTERVAL 1 YEAR AS DATE)),
    t AS (SELECT merchant, m.quarter, coalesce(sum(amount) FILTER (WHERE c.quarter = m.quarter), 0) AS dollars,
                 coalesce(sum(amount) FILTER (WHERE c.quarter < m.quarter), 0) AS prior_dollars
          FROM m JOIN c ON c.user_id = m.user_id AND c.quarter IN (m.quarter, CAST(m.quarter - INTERVAL 1 YEAR AS DATE))
          WHERE merchant IS NOT NULL GROUP BY ALL)
    SELECT merchant, quarter, members, dollars, prior_dollars,
           CAST(dollars AS DOUBLE) / nullif(CAST(prior_dollars AS DOUBLE), 0) - 1 AS growth
    FROM t JOIN (SELECT quarter, count(*) AS members FROM m GROUP BY quarter) USING (quarter)
"""

# The state at the end of every month, computed anew for each, then the months that differ.
MERCHANT_MONTH_REVISIONS_SQL = f"""
    WITH v AS (SELECT txn_id, timezone('UTC', posted_at) AS posted_at, amount, description, txn_date, {_TAG} AS merchant
               FROM card_txns
               WHERE txn_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL
                 AND lower(trim(txn_type, E' \\t\\n\\x0b\\f\\r')) IN ('debit', 'credit')),
    months AS (SELECT DISTINCT CAST(date_trunc('month', posted_at) AS DATE) AS known_month FROM v),
    latest AS (SELECT known_month, merchant, CAST(date_trunc('month', txn_date) AS DATE) AS txn_month, amount
               FROM v JOIN months ON posted_at < known_month + INTERVAL 1 MONTH
               QUALIFY row_number() OVER (PARTITION BY known_month, txn_id ORDER BY posted_at DESC, amount DESC,
                 encode(description) DESC, txn_date DESC, merchant DESC NULLS LAST) = 1),
    state AS (SELECT merchant, txn_month, known_month, sum(amount) AS dollars, count(*) AS transactions
              FROM latest WHERE merchant IS NOT NULL GROUP BY ALL),
    filled AS (SELECT k.merchant, k.txn_month, m.known_month, coalesce(dollars, 0) AS dollars,
                      coalesce(transactions, 0) AS transactions
               FROM (SELECT DISTINCT merchant, txn_month FROM state) k CROSS JOIN months m
               LEFT JOIN state s ON s.merchant = k.merchant AND s.txn_month = k.txn_month AND s.known_month = m.known_month)
    SELECT merchant, txn_month, known_month, dollars, transactions FROM filled
    WINDOW w AS (PARTITION BY merchant, txn_month ORDER BY known_month)
    QUALIFY dollars <> lag(dollars, 1, 0) OVER w OR transactions <> lag(transactions, 1, 0) OVER w
"""
