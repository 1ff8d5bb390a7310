"""Whole-table monitoring of the card feed: merchant totals, panel activity and load audits.

These run over the entire history every day, so each is a single scan
followed by one aggregation keyed on small, evenly spread keys (merchant and
day or week, panel and week, posting month).  Partial aggregation on the map
side means a heavy member or merchant costs no more shuffle than a light one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start, utc_date, week_end, week_start
from ledgerlens.functions.text import merchant_key
from ledgerlens.operators.aggregates import dtu_metrics
from ledgerlens.sources.tables import CARD_COLUMNS


def tagged_rows(card: DataFrame, merchant_col: str = "primary_merchant", date_col: str = "txn_date") -> DataFrame:
    """Dated rows with a tag; ``merchant`` is the tag trimmed and upper-cased."""
    return (
        card.filter(F.col(merchant_col).isNotNull())
        .filter(F.col(date_col).isNotNull())
        .withColumn("merchant", merchant_key(merchant_col))
    )


def merchant_daily_totals(card: DataFrame) -> DataFrame:
    """Dollars and transactions per tagged merchant and day, amounts summed as stored."""
    return tagged_rows(card).groupBy("merchant", "txn_date").agg(
        F.sum("amount").alias("dollars"), F.count(F.lit(1)).alias("transactions")
    )


def merchant_weekly_metrics(card: DataFrame) -> DataFrame:
    """Dollars, transactions, users and true ratios per merchant, panel and Sunday week end."""
    rows = tagged_rows(card).withColumn("week_end", week_end("txn_date"))
    return dtu_metrics(rows, ["merchant", "panel_id", "week_end"])


def panel_weekly_users(card: DataFrame, panels: DataFrame, max_panels: int = 100_000) -> DataFrame:
    """Active members and transactions per panel and Monday week, with the panel's name.

    The card rows are aggregated first; the panel names are then joined to
    the small aggregate.  The panel table is broadcast only after a bounded
    count shows at most ``max_panels`` rows.
    """
    weekly = (
        card.filter(F.col("txn_date").isNotNull())
        .groupBy("panel_id", week_start("txn_date").alias("week_start"))
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("transactions"))
    )
    names = panels.select("panel_id", "panel_name")
    if names.limit(max_panels + 1).count() <= max_panels:
        names = F.broadcast(names)
    return weekly.join(names, "panel_id", "left").select(
        "panel_id", "panel_name", "week_start", "users", "transactions"
    )


def week_labels(card: DataFrame) -> DataFrame:
    """Each distinct transaction date with its Monday week start and Sunday week end."""
    dates = card.select("txn_date").filter(F.col("txn_date").isNotNull()).distinct()
    return dates.select("txn_date", week_start("txn_date").alias("week_start"), week_end("txn_date").alias("week_end"))


def late_row_audit(card: DataFrame, late_days: int = 30) -> DataFrame:
    """Rows, late rows, early rows and undated rows per UTC posting month.

    The delay is the UTC posting date minus the transaction date: ``late``
    when at least ``late_days``, ``early`` when negative; undated rows are
    in neither.
    """
    posted = utc_date("posted_at")
    delay = F.datediff(posted, F.col("txn_date"))
    return card.groupBy(month_start(posted).alias("posted_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay >= late_days).alias("late_rows"),
        F.count_if(delay < 0).alias("early_rows"),
        F.count_if(F.col("txn_date").isNull()).alias("undated_rows"),
    )


def duplicate_load_audit(card: DataFrame, columns: list[str] = CARD_COLUMNS) -> DataFrame:
    """Transactions loaded more than once: rows, distinct versions, posting span, amounts.

    Repeated ids are found first by shuffling only ``txn_id`` (with
    map-side counting); only the rows of those ids, a small share of the
    feed, are then shuffled whole.  Their rows are collapsed to distinct
    versions with multiplicity (nulls compare equal) and grouped per id;
    each id holds only its few versions, so the amount array is small.
    """
    repeated = card.groupBy("txn_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("txn_id")
    rows = card.join(repeated, "txn_id", "left_semi")
    versions = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy("txn_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"),
        F.array_sort(F.collect_set("amount")).alias("amounts"),
    )


def approx_weekly_users(card: DataFrame, precision: int = 13) -> DataFrame:
    """Exact transactions and approximate distinct members per merchant and week end.

    One aggregation: a sketch per group, which counts small groups exactly and large
    ones with a standard error of about 1% (``precision`` is the base-2 logarithm of
    its registers).
    """
    return (
        tagged_rows(card)
        .groupBy("merchant", week_end("txn_date").alias("week_end"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(precision))).alias("users_approx"),
        )
    )


def top_descriptions(card: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent descriptions per tagged merchant, with their counts.

    Counts are exact, which meets any approximate-count tolerance.  The
    rank filter lets Spark keep only the top ``k`` per merchant in each
    partition before the final shuffle, so a merchant with very many
    distinct texts never lands whole in one task.
    """
    rows = card.filter(F.col("primary_merchant").isNotNull()).select(
        merchant_key("primary_merchant").alias("merchant"),
        merchant_key("description").alias("text"),
    )
    counts = rows.groupBy("merchant", "text").agg(F.count(F.lit(1)).alias("count_approx"))
    w = Window.partitionBy("merchant").orderBy(F.desc("count_approx"), F.asc("text"))
    return counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def panel_span_audit(card: DataFrame, panels: DataFrame, max_panels: int = 100_000) -> DataFrame:
    """Card rows per panel dated before the panel launched or after it retired.

    Rows are first reduced to counts per (panel, day), so the join with the
    panel table sees at most one row per panel and day; the panel table is
    broadcast only after a bounded count.  Panels missing from the panel
    table (and the null panel) are reported with ``known`` false.
    """
    daily = card.filter(F.col("txn_date").isNotNull()).groupBy("panel_id", "txn_date").agg(
        F.count(F.lit(1)).alias("_n")
    )
    spans = panels.select("panel_id", "panel_name", "launched", "retired", F.lit(True).alias("_known"))
    if spans.limit(max_panels + 1).count() <= max_panels:
        spans = F.broadcast(spans)
    joined = daily.join(spans, "panel_id", "left")
    early = F.col("txn_date") < F.col("launched")
    late = F.col("retired").isNotNull() & (F.col("txn_date") > F.col("retired"))
    return joined.groupBy("panel_id", "panel_name").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(early, F.col("_n"))), F.lit(0)).alias("before_launch"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).alias("after_retired"),
        F.coalesce(F.max("_known"), F.lit(False)).alias("known"),
    )


def tag_variant_audit(card: DataFrame) -> DataFrame:
    """Spellings of each merchant tag: case and padding variants of one trimmed, upper-cased key.

    ``variants`` counts distinct raw tags, ``noncanonical_rows`` the rows whose
    raw tag differs from the key, ``spellings`` lists the raw tags sorted.
    Raw tags are grouped first, so each merchant collects only its few
    spellings.
    """
    raw = card.filter(F.col("primary_merchant").isNotNull()).groupBy("primary_merchant").agg(
        F.count(F.lit(1)).alias("_n")
    )
    keyed = raw.withColumn("merchant", merchant_key("primary_merchant"))
    return keyed.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("primary_merchant") != F.col("merchant"), F.col("_n"))), F.lit(0)).alias(
            "noncanonical_rows"
        ),
        F.array_sort(F.collect_list("primary_merchant")).alias("spellings"),
    )


def bank_repeat_loads(bank: DataFrame) -> DataFrame:
    """Ledger entries loaded more than once, with their copy count.

    Entries sharing an id are copies, so the id alone is grouped (map-side
    counted); one row per repeated entry, its first copy's columns carried.
    """
    return (
        bank.groupBy("entry_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("customer").alias("customer"),
            F.min("txn_date").alias("txn_date"),
            F.min("amount").alias("amount"),
        )
        .filter(F.col("copies") > 1)
    )


def bank_customer_spellings(bank: DataFrame) -> DataFrame:
    """Customer ids that appear in more than one letter case, with each spelling's entry count.

    Spellings are counted first (one row per raw id), then grouped by the
    lower-cased id, so no customer's entries are gathered in one task.
    """
    raw = bank.groupBy("customer").agg(F.count(F.lit(1)).alias("entries"))
    keyed = raw.withColumn("customer_key", F.lower(F.col("customer")))
    spellings = keyed.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("entries").alias("entries"),
        F.array_sort(F.collect_list("customer")).alias("ids"),
    )
    return spellings.filter(F.col("spellings") > 1)
