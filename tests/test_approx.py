"""Approximate distinct members stay within their stated error of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.jobs import monitoring
from ledgerlens.plans.monitoring import tagged_rows
from ledgerlens.functions.dates import week_end
from ledgerlens.sources.tables import read_table


def test_weekly_users_within_error(spark, sf001):
    approx = monitoring.approx_weekly_users(spark, sf001)
    exact = (
        tagged_rows(read_table(spark, sf001, "card_txns"))
        .groupBy("merchant", week_end("txn_date").alias("week_end"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"))
    )
    both = approx.join(exact, ["merchant", "week_end"], "full").collect()
    assert all(r.transactions == r.n for r in both)
    errors = [abs(r.users_approx - r.users) / r.users for r in both]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_large_groups_use_the_sketch_within_error(spark):
    from ledgerlens.plans.monitoring import approx_weekly_users

    # Made-up card rows: one merchant-week with 20,000 members and one with 7.
    big = spark.range(20_000).select(
        F.lit("ACME").alias("primary_merchant"),
        F.lit("2024-03-06").cast("date").alias("txn_date"),
        F.concat(F.lit("m"), F.col("id").cast("string")).alias("user_id"),
    )
    small = spark.range(7).select(
        F.lit("TINY").alias("primary_merchant"),
        F.lit("2024-03-06").cast("date").alias("txn_date"),
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("user_id"),
    )
    got = {r.merchant: r.users_approx for r in approx_weekly_users(big.unionByName(small)).collect()}
    assert got["TINY"] == 7
    assert abs(got["ACME"] - 20_000) <= 0.05 * 20_000
