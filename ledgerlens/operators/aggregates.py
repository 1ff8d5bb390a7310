"""Grouped measures: dollars, transactions, users and their ratios.

All aggregates are exact.  Sums of ``DECIMAL(18,2)`` amounts stay decimal
(``DECIMAL(28,2)``) and ratios are doubles computed from those exact sums,
so results do not depend on the order rows are added in.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import safe_ratio

# Metric names of the dollars-transactions-users table, in display order.
METRICS = ["Dollars", "Transactions", "Users", "DPT", "DPU", "TPU"]

Key = str | Column


def group_sum_count(
    df: DataFrame, keys: Sequence[Key], amount_col: str = "amount", dollars: str = "dollars", count: str = "transactions"
) -> DataFrame:
    """Dollars and row count per key; repeated rows count each time."""
    return df.groupBy(*keys).agg(F.sum(amount_col).alias(dollars), F.count(F.lit(1)).alias(count))


def group_sum(df: DataFrame, keys: Sequence[Key], amount_col: str = "amount", dollars: str = "dollars") -> DataFrame:
    """Dollars per key; a null key is its own group."""
    return df.groupBy(*keys).agg(F.sum(amount_col).alias(dollars))


def dtu_metrics(
    df: DataFrame,
    keys: Sequence[Key],
    ranked: bool = False,
    prefix: str | None = None,
    amount_col: str = "amount",
    user_col: str = "user_id",
    tpu_needs_dollars: bool = True,
) -> DataFrame:
    """Dollars, transactions, users and their three ratios per group.

    ``Dollars`` is the sum of non-null amounts (null if none), ``Transactions``
    the row count, ``Users`` the distinct user count; ``DPT``, ``DPU`` and
    ``TPU`` are doubles computed within the group and null on a zero divisor.
    ``DPT`` and ``DPU`` are null with null dollars, and so is ``TPU`` unless
    ``tpu_needs_dollars`` is off.  With ``ranked`` the rows are sorted by transactions,
    largest first, then by the keys.  With ``prefix`` every metric column is
    named ``<prefix>_<metric>``.

    The distinct user count is planned by Spark as a two-level aggregation
    keyed first by (keys, user), so a group holding a large share of the rows
    is still spread over many tasks.
    """
    grouped = df.groupBy(*keys).agg(
        F.sum(amount_col).alias("Dollars"),
        F.count(F.lit(1)).alias("Transactions"),
        F.count_distinct(F.col(user_col)).alias("Users"),
    )
    out = (
        grouped.withColumn("DPT", safe_ratio("Dollars", "Transactions"))
        .withColumn("DPU", safe_ratio("Dollars", "Users"))
        .withColumn("TPU", safe_ratio("Transactions", "Users"))
    )
    if tpu_needs_dollars:
        out = out.withColumn("TPU", F.when(F.col("Dollars").isNotNull(), F.col("TPU")))
    names = out.columns[: len(keys)]
    if ranked:
        out = out.orderBy(F.desc("Transactions"), *[F.asc_nulls_first(n) for n in names])
    if prefix:
        for m in METRICS:
            out = out.withColumnRenamed(m, f"{prefix}_{m}")
    return out


def stack_metrics(wide: DataFrame, keys: Sequence[str], prefix: str, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Wide metric table to long: six rows per group.

    ``Metric_Name`` carries the bare metric name (so both sides of a
    comparison join on it) and ``<prefix>_Metric`` its value as a double;
    null values are kept.  Metric columns may be bare or already prefixed.
    """
    def source(m: str) -> str:
        return f"{prefix}_{m}" if f"{prefix}_{m}" in wide.columns else m

    cast = wide.select(*keys, *[F.col(source(m)).cast("double").alias(m) for m in metrics])
    return cast.unpivot(list(keys), list(metrics), "Metric_Name", f"{prefix}_Metric")


def pivot_metrics(
    long: DataFrame, keys: Sequence[str], value: str, metrics: Sequence[str] = METRICS, prefix: str | None = None
) -> DataFrame:
    """Long metric table to wide, summing each metric per group.

    The metric names are passed explicitly, so Spark does not run a job to
    discover them and an empty input still has every metric column.
    """
    wide = long.groupBy(*keys).pivot("Metric_Name", list(metrics)).agg(F.sum(value))
    if prefix:
        for m in metrics:
            wide = wide.withColumnRenamed(m, f"{prefix}_{m}")
    return wide


def description_pivot(
    df: DataFrame,
    panels: Iterable,
    text_col: str = "description",
    panel_col: str = "panel_id",
) -> DataFrame:
    """Description by panel cross-table of transaction counts.

    One row per distinct text; one zero-filled count column per panel id
    (named by the id) and ``total``, which also counts rows whose panel is
    null or not listed.
    """
    p = F.col(panel_col)
    counts = [F.count_if(p == F.lit(v)).alias(str(v)) for v in panels]
    return df.groupBy(text_col).agg(*counts, F.count(F.lit(1)).alias("total"))


def period_series(
    df: DataFrame,
    period: str = "week",
    debits_only: bool = False,
    credits_only: bool = False,
    date_col: str = "txn_date",
    type_col: str = "txn_type",
) -> DataFrame:
    """Transactions per calendar bucket (``week`` starts on Monday).

    The result has a column named after the period and ``transactions``;
    buckets without rows are absent.
    """
    if debits_only and credits_only:
        raise ValueError("choose debits only or credits only, not both")
    if debits_only:
        df = df.filter(F.col(type_col) == "debit")
    if credits_only:
        df = df.filter(F.col(type_col) == "credit")
    bucket = F.date_trunc(period, F.col(date_col)).cast("date").alias(period)
    return df.groupBy(bucket).agg(F.count(F.lit(1)).alias("transactions"))
