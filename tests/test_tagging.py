"""Tag suggestions: held-out accuracy, one row per untagged row, only known labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.text import merchant_key
from ledgerlens.jobs import tagging
from ledgerlens.plans.tagging import apply_model, description_words, fit
from ledgerlens.sources.tables import read_table


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_held_out_accuracy_and_coverage(spark, data_dir, size):
    quality = tagging.suggestion_quality(spark, f"{data_dir}/{size}").collect()[0]
    assert quality.rows > 0
    assert quality.accuracy >= 0.90
    assert quality.coverage >= 0.95


def test_one_suggestion_per_untagged_row(spark, sf001):
    card = read_table(spark, sf001, "card_txns")
    untagged = card.filter(F.col("primary_merchant").isNull())
    out = tagging.suggest_merchant_tags(spark, sf001)
    assert out.columns == ["txn_id", "description", "suggested_merchant"]
    assert out.count() == untagged.count()
    got = sorted((r.txn_id, r.description) for r in out.select("txn_id", "description").collect())
    assert got == sorted((r.txn_id, r.description) for r in untagged.select("txn_id", "description").collect())
    labels = {r.m for r in card.filter(F.col("primary_merchant").isNotNull()).select(merchant_key("primary_merchant").alias("m")).distinct().collect()}
    suggested = {r.suggested_merchant for r in out.select("suggested_merchant").distinct().collect()} - {None}
    assert suggested <= labels


def test_words_and_unknown_texts(spark, sf001):
    # Made-up descriptors.
    df = spark.createDataFrame([("GRUBRIDE*Quillmark 12 x",), (None,)], "description string")
    got = [sorted(r.t) for r in df.select(description_words().alias("t")).collect()]
    assert got == [sorted(["GRUBRIDE", "QUILLMARK", "12", "X", "GRUBR~", "QUILL~", "GRUBRIDE~", "QUILLMAR~"]), []]
    unknown = spark.createDataFrame([("ŻŻŻ",), (None,), ("",)], "description string")
    model = fit(read_table(spark, sf001, "card_txns"))
    assert apply_model(unknown, model).where("suggested_merchant IS NOT NULL").count() == 0
    assert apply_model(unknown, fit(read_table(spark, sf001, "card_txns").limit(0))).count() == 3


def test_too_many_words_are_an_error_rather_than_left_out(spark, sf0001):
    with pytest.raises(ValueError, match="most_words"):
        fit(read_table(spark, sf0001, "card_txns"), most_words=20)
