"""Tagging jobs that learn from tagged transactions: suggestions for single rows, and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import rule_learning
from ledgerlens.plans import tagging as plan
from ledgerlens.sources.tables import read_table


def suggest_merchant_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested merchant per untagged card row, learned from the tagged rows' descriptions."""
    return plan.suggest_merchant_tags(read_table(spark, tables_dir, "card_txns"))


def suggestion_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and coverage of the suggestions on held-out tagged rows."""
    return plan.suggestion_quality(plan.holdout_suggestions(read_table(spark, tables_dir, "card_txns")))


def learn_tag_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable rule for every tagged merchant, with its hits on held-out rows."""
    return rule_learning.learn_tag_rules(read_table(spark, tables_dir, "card_txns"))
