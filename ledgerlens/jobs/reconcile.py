"""Reconciliation jobs over the corporate and brand tagged tables.

Default settings: channel ``FIRST_PARTY_RESTAURANT_ONLINE`` on the corporate
side, first-party brand tags matching ``1st_party`` (lower-cased), and the
merchant ``quillmark`` (lower-cased regex) for channel and total checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import reconcile as plan
from ledgerlens.sources.storage import overwrite_table_schema, workspace
from ledgerlens.sources.tables import read_table

CHANNEL = "FIRST_PARTY_RESTAURANT_ONLINE"
BRAND_TAG = "1st_party"
MERCHANT = "quillmark"


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "corporate_tagged"), read_table(spark, tables_dir, "brand_tagged")


def corporate_daily(spark: SparkSession, tables_dir: str, channel: str = CHANNEL) -> DataFrame:
    """Corporate dollars and transactions per merchant and day for one channel."""
    return plan.corporate_daily(read_table(spark, tables_dir, "corporate_tagged"), channel)


def brand_daily(spark: SparkSession, tables_dir: str, tag: str = BRAND_TAG) -> DataFrame:
    """Brand dollars and transactions per first-party tag and day, labelled with the prefix."""
    return plan.brand_daily(read_table(spark, tables_dir, "brand_tagged"), tag)


def first_party_daily_reconciliation(
    spark: SparkSession, tables_dir: str, channel: str = CHANNEL, tag: str = BRAND_TAG
) -> DataFrame:
    """First-party dollars by merchant and day on both sides, saved and read back."""
    corp, brand = _sides(spark, tables_dir)
    joined = plan.reconcile_daily(plan.brand_daily(brand, tag), plan.corporate_daily(corp, channel))
    target = workspace(spark, tables_dir, "reconcile", "first_party_corp_to_brand")
    return overwrite_table_schema(joined, target)


def reconcile_daily_collapsed(
    spark: SparkSession, tables_dir: str, channel: str = CHANNEL, tag: str = BRAND_TAG
) -> DataFrame:
    """As the daily reconciliation, with brand tags merged per prefix before the join."""
    corp, brand = _sides(spark, tables_dir)
    return plan.reconcile_daily(
        plan.brand_daily(brand, tag, collapse=True), plan.corporate_daily(corp, channel)
    )


def tagged_txn_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that explain the gap between the tagged tables, with what differs."""
    return plan.tagged_txn_breaks(*_sides(spark, tables_dir))


def reconcile_daily_gap(
    spark: SparkSession, tables_dir: str, channel: str = CHANNEL, tag: str = BRAND_TAG
) -> DataFrame:
    """First-party dollar and transaction gaps per merchant and day, brand tags merged per prefix."""
    corp, brand = _sides(spark, tables_dir)
    return plan.reconcile_daily_gap(
        plan.brand_daily(brand, tag, collapse=True), plan.corporate_daily(corp, channel)
    )


def corporate_channel_totals(spark: SparkSession, tables_dir: str, merchant: str = MERCHANT) -> DataFrame:
    """Corporate dollars per channel for one merchant, null channel included."""
    return plan.channel_totals(read_table(spark, tables_dir, "corporate_tagged"), merchant)


def brand_channel_totals(spark: SparkSession, tables_dir: str, merchant: str = MERCHANT) -> DataFrame:
    """Brand dollars per channel for one merchant, null channel dropped."""
    return plan.channel_totals(read_table(spark, tables_dir, "brand_tagged"), merchant, drop_null_channel=True)


def channel_reconciliation(spark: SparkSession, tables_dir: str, merchant: str = MERCHANT) -> DataFrame:
    """One merchant's dollars per channel on both sides, side by side."""
    corp, brand = _sides(spark, tables_dir)
    return plan.reconcile_channels(
        plan.channel_totals(corp, merchant), plan.channel_totals(brand, merchant, drop_null_channel=True)
    )


def tagged_total_gap(spark: SparkSession, tables_dir: str, merchant: str = MERCHANT) -> DataFrame:
    """Corporate and brand grand totals of one merchant and the gap between them."""
    corp, brand = _sides(spark, tables_dir)
    return plan.reconcile_totals(corp, brand, merchant)


def brand_tag_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every brand tag with the prefix used to match it to corporate merchants."""
    return plan.brand_tag_prefixes(read_table(spark, tables_dir, "brand_tagged"))


_CORP_DAILY = """
    SELECT merchant, txn_date, sum(amount) AS corp_dollars, count(*) AS corp_transactions
    FROM corporate_tagged
    WHERE regexp_matches(secondary_merchant, 'FIRST_PARTY_RESTAURANT_ONLINE') AND merchant IS NOT NULL
    GROUP BY merchant, txn_date
"""

_BRAND_DAILY = """
    SELECT txn_date AS brand_date, sum(amount) AS brand_dollars, count(*) AS brand_transactions,
           split_part(merchant, '_', 1) AS brand_merchant
    FROM brand_tagged
    WHERE regexp_matches(lower(merchant), '1st_party')
    GROUP BY merchant, txn_date
"""

_BRAND_DAILY_COLLAPSED = """
    SELECT txn_date AS brand_date, sum(amount) AS brand_dollars, count(*) AS brand_transactions,
           split_part(merchant, '_', 1) AS brand_merchant
    FROM brand_tagged
    WHERE regexp_matches(lower(merchant), '1st_party')
    GROUP BY split_part(merchant, '_', 1), txn_date
"""

CORPORATE_DAILY_SQL = _CORP_DAILY

BRAND_DAILY_SQL = _BRAND_DAILY

FIRST_PARTY_DAILY_RECONCILIATION_SQL = f"""
    SELECT b.brand_date, b.brand_dollars, b.brand_transactions, b.brand_merchant,
           c.merchant, c.txn_date, c.corp_dollars, c.corp_transactions
    FROM ({_BRAND_DAILY}) b FULL OUTER JOIN ({_CORP_DAILY}) c
      ON b.brand_merchant = c.merchant AND b.brand_date = c.txn_date
"""

RECONCILE_DAILY_COLLAPSED_SQL = FIRST_PARTY_DAILY_RECONCILIATION_SQL.replace(_BRAND_DAILY, _BRAND_DAILY_COLLAPSED)

CORPORATE_CHANNEL_TOTALS_SQL = """
    SELECT secondary_merchant, sum(amount) AS dollars FROM corporate_tagged
    WHERE regexp_matches(lower(merchant), 'quillmark') GROUP BY secondary_merchant
"""

BRAND_CHANNEL_TOTALS_SQL = """
    SELECT secondary_merchant, sum(amount) AS dollars FROM brand_tagged
    WHERE regexp_matches(lower(merchant), 'quillmark') AND secondary_merchant IS NOT NULL
    GROUP BY secondary_merchant
"""

CHANNEL_RECONCILIATION_SQL = f"""
    SELECT c.secondary_merchant AS corp_channel, c.dollars AS corp_dollars,
           b.secondary_merchant AS brand_channel, b.dollars AS brand_dollars
    FROM ({CORPORATE_CHANNEL_TOTALS_SQL}) c FULL OUTER JOIN ({BRAND_CHANNEL_TOTALS_SQL}) b
      ON c.secondary_merchant = b.secondary_merchant
"""

TAGGED_TOTAL_GAP_SQL = """
    SELECT c.corp_dollars, b.brand_dollars, c.corp_dollars - b.brand_dollars AS gap
    FROM (SELECT sum(amount) AS corp_dollars FROM corporate_tagged
          WHERE regexp_matches(lower(merchant), 'quillmark')) c,
         (SELECT sum(amount) AS brand_dollars FROM brand_tagged
          WHERE regexp_matches(lower(merchant), 'quillmark') AND secondary_merchant IS NOT NULL) b
"""

BRAND_TAG_PREFIXES_SQL = """
    SELECT merchant, split_part(merchant, '_', 1) AS prefix, count(*) AS rows
    FROM brand_tagged WHERE merchant IS NOT NULL GROUP BY merchant
"""

RECONCILE_DAILY_GAP_SQL = f"""
    SELECT coalesce(merchant, brand_merchant) AS merchant, coalesce(txn_date, brand_date) AS txn_date,
           coalesce(corp_dollars, 0) AS corp_dollars, coalesce(brand_dollars, 0) AS brand_dollars,
           coalesce(corp_dollars, 0) - coalesce(brand_dollars, 0) AS dollar_gap,
           coalesce(corp_transactions, 0) - coalesce(brand_transactions, 0) AS transaction_gap,
           merchant IS NOT NULL AND brand_merchant IS NOT NULL AS matched
    FROM ({RECONCILE_DAILY_COLLAPSED_SQL}) r
"""

TAGGED_TXN_BREAKS_SQL = """
    SELECT txn_id,
           CASE WHEN b.id IS NULL THEN ['not_in_brand'] WHEN c.id IS NULL THEN ['not_in_corporate'] ELSE
             list_concat(CASE WHEN corp_amount IS DISTINCT FROM brand_amount THEN ['amount'] ELSE [] END,
                         CASE WHEN corp_channel IS DISTINCT FROM brand_channel THEN ['channel'] ELSE [] END,
                         CASE WHEN corp_merchant IS DISTINCT FROM brand_merchant THEN ['merchant'] ELSE [] END)
           END AS breaks,
           corp_merchant, brand_merchant, corp_channel, brand_channel, corp_amount, brand_amount
    FROM (SELECT DISTINCT txn_id, txn_id AS id, upper(merchant) AS corp_merchant,
                 secondary_merchant AS corp_channel, amount AS corp_amount FROM corporate_tagged) c
    FULL JOIN (SELECT DISTINCT txn_id, txn_id AS id, upper(split_part(merchant, '_', 1)) AS brand_merchant,
                      CASE secondary_merchant WHEN 'PICKUP' THEN 'IN_STORE' ELSE secondary_merchant END AS brand_channel,
                      amount AS brand_amount FROM brand_tagged) b USING (txn_id)
    WHERE len(breaks) > 0
"""
