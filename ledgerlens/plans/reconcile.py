"""Reconciliation of two separately tagged restaurant tables.

Two taggers label the same transactions: one at corporate level (merchant
codes such as ``QUILLMARK`` and channels such as
``FIRST_PARTY_RESTAURANT_ONLINE``) and one at brand level (tags such as
``QUILLMARK_1ST_PARTY_WEB``).  These functions compare them by merchant and
day, by channel and in total.

Every comparison of totals aggregates each side first and then joins the small
aggregated tables; only the list of differing transactions joins single rows.  Full outer joins use
plain equality: a null key never matches and appears once per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import merchant_prefix
from ledgerlens.operators.aggregates import group_sum, group_sum_count
from ledgerlens.operators.joins import outer_join_on, outer_join_using


def corporate_daily(corp: DataFrame, channel_pattern: str) -> DataFrame:
    """Dollars and transactions per non-null merchant and day for matching channels.

    The channel regex is case-sensitive and unanchored; a null channel never
    matches.
    """
    rows = corp.filter(F.col("secondary_merchant").rlike(channel_pattern)).filter(F.col("merchant").isNotNull())
    return group_sum_count(rows, ["merchant", "txn_date"], dollars="corp_dollars", count="corp_transactions")


def brand_daily(brand: DataFrame, tag_pattern: str, collapse: bool = False) -> DataFrame:
    """Dollars and transactions per brand tag and day where the lower-cased tag matches.

    The sums are taken per *full* tag and day and the tag is then replaced by
    its prefix (text before the first underscore, case kept), so two tags
    with one prefix give two rows for that prefix and day.  With
    ``collapse`` the tags are merged per prefix before aggregating, giving at
    most one row per prefix and day.
    """
    rows = brand.filter(F.lower(F.col("merchant")).rlike(tag_pattern))
    if collapse:
        rows = rows.withColumn("merchant", merchant_prefix("merchant"))
    daily = group_sum_count(rows, ["merchant", "txn_date"], dollars="brand_dollars", count="brand_transactions")
    return daily.select(
        F.col("txn_date").alias("brand_date"),
        "brand_dollars",
        "brand_transactions",
        merchant_prefix("merchant").alias("brand_merchant"),
    )


def reconcile_daily(brand_days: DataFrame, corp_days: DataFrame) -> DataFrame:
    """Both sides by merchant and day; unmatched rows keep nulls on the other side.

    Nothing is zero-filled and no difference column is added, so a reader
    sees exactly which side lacks a day.
    """
    joined = outer_join_on(
        brand_days, corp_days, [("brand_merchant", "merchant"), ("brand_date", "txn_date")]
    )
    return joined.select(
        "brand_date",
        "brand_dollars",
        "brand_transactions",
        "brand_merchant",
        "merchant",
        "txn_date",
        "corp_dollars",
        "corp_transactions",
    )


def channel_totals(tagged: DataFrame, merchant_pattern: str, drop_null_channel: bool = False) -> DataFrame:
    """Dollars per channel where the lower-cased merchant matches; null channel is its own group."""
    totals = group_sum(tagged.filter(F.lower(F.col("merchant")).rlike(merchant_pattern)), ["secondary_merchant"])
    if drop_null_channel:
        totals = totals.filter(F.col("secondary_merchant").isNotNull())
    return totals


def reconcile_channels(corp_totals: DataFrame, brand_totals: DataFrame) -> DataFrame:
    """The two channel breakdowns side by side, each side under its own names."""
    corp = corp_totals.select(
        F.col("secondary_merchant").alias("corp_channel"), F.col("dollars").alias("corp_dollars")
    )
    brand = brand_totals.select(
        F.col("secondary_merchant").alias("brand_channel"), F.col("dollars").alias("brand_dollars")
    )
    return outer_join_on(corp, brand, [("corp_channel", "brand_channel")])


def reconcile_totals(
    corp: DataFrame, brand: DataFrame, merchant_pattern: str, brand_drop_null_channel: bool = True
) -> DataFrame:
    """Both grand totals of a merchant and their gap (corporate minus brand), as one row.

    The brand side leaves out rows with a null channel by default, as its
    channel breakdown does, so the totals are not like for like.  Both sides
    are summed in one aggregation over their union; a side with no rows has
    a null total and a null gap.
    """
    def side(df: DataFrame, name: str, drop_null: bool) -> DataFrame:
        rows = df.filter(F.lower(F.col("merchant")).rlike(merchant_pattern))
        if drop_null:
            rows = rows.filter(F.col("secondary_merchant").isNotNull())
        return rows.select(F.lit(name).alias("side"), "amount")

    both = side(corp, "corp", False).unionByName(side(brand, "brand", brand_drop_null_channel))
    totals = both.agg(
        F.sum(F.when(F.col("side") == "corp", F.col("amount"))).alias("corp_dollars"),
        F.sum(F.when(F.col("side") == "brand", F.col("amount"))).alias("brand_dollars"),
    )
    return totals.withColumn("gap", F.col("corp_dollars") - F.col("brand_dollars"))


def brand_tag_prefixes(brand: DataFrame) -> DataFrame:
    """Each distinct non-null brand tag (exact, case kept) with its prefix and row count."""
    return (
        brand.filter(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("merchant", merchant_prefix("merchant").alias("prefix"), "rows")
    )


def reconcile_daily_gap(brand_days: DataFrame, corp_days: DataFrame) -> DataFrame:
    """Per merchant and day, corporate minus brand dollars and transactions.

    Takes brand days merged per prefix (``brand_daily(..., collapse=True)``)
    so each side has at most one row per merchant and day; a side without
    the day counts as 0, and ``matched`` tells whether both sides have it.
    """
    joined = reconcile_daily(brand_days, corp_days)
    zero_d = F.lit(0).cast("decimal(28,2)")
    corp_d = F.coalesce(F.col("corp_dollars"), zero_d)
    brand_d = F.coalesce(F.col("brand_dollars"), zero_d)
    corp_n = F.coalesce(F.col("corp_transactions"), F.lit(0))
    brand_n = F.coalesce(F.col("brand_transactions"), F.lit(0))
    return joined.select(
        F.coalesce(F.col("merchant"), F.col("brand_merchant")).alias("merchant"),
        F.coalesce(F.col("txn_date"), F.col("brand_date")).alias("txn_date"),
        corp_d.alias("corp_dollars"),
        brand_d.alias("brand_dollars"),
        (corp_d - brand_d).alias("dollar_gap"),
        (corp_n - brand_n).alias("transaction_gap"),
        (F.col("merchant").isNotNull() & F.col("brand_merchant").isNotNull()).alias("matched"),
    )


def tagged_txn_breaks(corp: DataFrame, brand: DataFrame) -> DataFrame:
    """Every transaction that one tagged table lacks or that the two tag differently.

    Copies of a transaction count once.  The tables are joined on the transaction id,
    the only key, which spreads evenly; both sides arrive sorted from removing their
    copies.  Merchants compare by the brand tag's prefix without regard to case, and
    the brand table's ``PICKUP`` is the corporate ``IN_STORE``.  A null differs from every
    value but not from a null.
    """
    channel = F.when(F.col("secondary_merchant") == "PICKUP", F.lit("IN_STORE")).otherwise(F.col("secondary_merchant"))
    sides = [
        rows.dropDuplicates(["txn_id"]).select(
            "txn_id",
            F.lit(True).alias(f"in_{side}"),
            F.upper(merchant).alias(f"{side}_merchant"),
            shown.alias(f"{side}_channel"),
            F.col("amount").alias(f"{side}_amount"),
        )
        for side, rows, merchant, shown in (
            ("corp", corp, F.col("merchant"), F.col("secondary_merchant")),
            ("brand", brand, merchant_prefix("merchant"), channel),
        )
    ]
    differ = [
        F.when(~F.col(f"corp_{what}").eqNullSafe(F.col(f"brand_{what}")), F.lit(what))
        for what in ("amount", "channel", "merchant")
    ]
    breaks = (
        F.when(F.col("in_brand").isNull(), F.array(F.lit("not_in_brand")))
        .when(F.col("in_corp").isNull(), F.array(F.lit("not_in_corporate")))
        .otherwise(F.array_compact(F.array(*differ)))
    )
    joined = outer_join_using(*sides, ["txn_id"]).withColumn("breaks", breaks)
    return joined.where(F.size("breaks") > 0).select(
        "txn_id",
        "breaks",
        *[f"{side}_{what}" for what in ("merchant", "channel", "amount") for side in ("corp", "brand")],
    )
