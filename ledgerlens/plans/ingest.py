"""Cleaning the raw card feed into one row per transaction.

The feed is append-only: a transaction can be loaded twice (an exact repeat)
or restated later with a later ``posted_at`` and a changed amount.  Cleaning

1. validates each row (``txn_id``, ``txn_date`` and ``amount`` present, type
   ``debit`` or ``credit`` after trimming and lower-casing) and sends bad rows
   unchanged, with a reason, to a quarantine;
2. keeps, per ``txn_id``, the latest good version: greatest ``posted_at``,
   then greatest ``amount``, then greatest ``description`` in binary order.

The choice of version is a maximum over an ordering, so it is associative
and commutative: merging batches in any grouping, or the whole feed at once,
gives the same table.  Batch merging relies on that to make reruns and
restarts safe.

Plan shape.  The version choice is one aggregation keyed by ``txn_id``
taking the maximum of a struct ordered (posted_at, amount, description,
rest).  Spark runs it as a sort-based aggregation (struct buffers cannot be
hash-aggregated); few ids repeat, so the rows are dealt by id first and sorted
once, not before and after the exchange.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date
from ledgerlens.functions.text import trimmed
from ledgerlens.sources.tables import CARD_COLUMNS, CARD_TXNS_DDL

VALID_TYPES = ["debit", "credit"]
ORDER_COLUMNS = ["posted_at", "amount", "description"]


def clean_type(col: str = "txn_type") -> Column:
    return F.lower(trimmed(col))


def rejection_reason(type_col: str = "txn_type") -> Column:
    """Comma-separated reasons a card row is invalid; empty string when valid."""
    checks = [
        (F.col("txn_id").isNull(), "missing txn_id"),
        (F.col("txn_date").isNull(), "missing txn_date"),
        (F.col("amount").isNull(), "missing amount"),
        (~F.coalesce(clean_type(type_col).isin(VALID_TYPES), F.lit(False)), "invalid txn_type"),
    ]
    return F.concat_ws(", ", *[F.when(cond, F.lit(msg)) for cond, msg in checks])


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with the type normalised, bad rows unchanged with a ``reason``)."""
    marked = rows.withColumn("_reason", rejection_reason())
    good = marked.filter(F.col("_reason") == "").drop("_reason").withColumn("txn_type", clean_type())
    bad = marked.filter(F.col("_reason") != "").withColumnRenamed("_reason", "reason")
    return good, bad


def latest_versions(good: DataFrame, columns: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """One row per ``txn_id``: the maximum by (posted_at, amount, description).

    Remaining columns break any further tie, so the choice is deterministic.
    """
    rest = [c for c in columns if c not in ("txn_id", *ORDER_COLUMNS)]
    order = [*ORDER_COLUMNS, *rest]
    best = good.repartition("txn_id").groupBy("txn_id").agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_v"))
    return best.select("txn_id", *[F.col(f"_v.{c}").alias(c) for c in order]).select(*columns)


def clean_card_txns(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean table with one row per transaction, quarantine)."""
    good, bad = split_valid(raw)
    return latest_versions(good), bad


# Batches of a growing feed ------------------------------------------------


def posting_day(col: str = "posted_at") -> Column:
    """UTC day a row was posted; rows without a time share the first day of 1970."""
    return F.coalesce(utc_date(col), F.lit(dt.date(1970, 1, 1)))


def write_batches(rows: DataFrame, path: str, key: str) -> None:
    """Save ``rows`` with a folder per batch, replacing only the batches among them.

    Writing a batch again, after a stop or because it has grown, so never repeats a
    row.  Large batches are written by several tasks.
    """
    (
        rows.hint("rebalance", F.col(key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows saved by ``write_batches``; none if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def split_batches(rows: DataFrame, folder: str, key: str) -> None:
    """Validate batches: good rows go to ``<folder>/good``, bad ones with a reason to ``<folder>/quarantine``."""
    good, bad = split_valid(rows)
    write_batches(good, f"{folder}/good", key)
    write_batches(bad, f"{folder}/quarantine", key)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table of all batches: one row per ``txn_id``, its latest version.

    The version is chosen on reading, by one aggregation, so a batch costs no more
    than writing its own rows.
    """
    return latest_versions(read_batches(spark, f"{folder}/good", CARD_TXNS_DDL))


def merge_card_batches(raw: DataFrame, folder: str, max_days: int | None = None) -> DataFrame:
    """Bring every posting day of the card feed that is new or has grown into the clean table.

    Each UTC day of ``posted_at`` is a batch, and ``<folder>/merged`` records its row
    count once its rows are saved.  A rerun takes the days without such a record, which
    are those that are new, were interrupted or have grown.  The latest version wins on
    reading, so the order of the days does not matter and good rows saved again change
    nothing; bad rows replace those of their day.  ``max_days`` stops early (a planned
    stop).

    The list of days is small and the only data brought to the driver.
    """
    spark = raw.sparkSession
    staged = raw.withColumn("_day", posting_day())
    merged = read_batches(spark, f"{folder}/merged", "_day DATE, rows BIGINT")
    sizes = staged.groupBy("_day").agg(F.count(F.lit(1)).alias("rows"))
    pending = sizes.join(merged, ["_day", "rows"], "left_anti").orderBy("_day").collect()[:max_days]
    if pending:
        days = spark.createDataFrame(pending, "_day DATE, rows BIGINT").coalesce(1)
        # A plain range lets the scan skip other days; a day's margin covers every time zone.
        first, last = pending[0]["_day"] - dt.timedelta(1), pending[-1]["_day"] + dt.timedelta(2)
        near = F.col("posted_at").between(F.lit(first), F.lit(last)) | F.col("posted_at").isNull()
        good, bad = split_valid(staged.where(near).join(F.broadcast(days.drop("rows")), "_day", "left_semi"))
        good.drop("_day").write.mode("append").parquet(f"{folder}/good")
        write_batches(bad, f"{folder}/quarantine", "_day")
        days.write.mode("append").parquet(f"{folder}/merged")
    return clean_table(spark, folder)
