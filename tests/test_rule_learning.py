"""Learned rules: their quality on held-out rows, and that the stated counts are those of the text."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.functions.text import merchant_key
from ledgerlens.jobs import tagging
from ledgerlens.plans.rule_learning import learn_tag_rules
from ledgerlens.plans.tagging import held_out
from ledgerlens.sources.tables import read_table


def test_learned_rules_find_their_merchants(spark, sf001):
    learned = tagging.learn_tag_rules(spark, sf001).collect()
    tagged, matched, correct = (sum(r[c] for r in learned) for c in ("tagged", "matched", "correct"))
    assert correct >= 0.95 * matched and correct >= 0.95 * tagged > 0
    for r in learned:
        assert r.tagged < 100 or min(r.correct / r.matched, r.correct / r.tagged) >= 0.9

    held = read_table(spark, sf001, "card_txns").where(F.col("primary_merchant").isNotNull() & held_out())
    held = held.withColumns({"description": F.upper("description"), "tag": merchant_key("primary_merchant")}).cache()
    with_rule = [r for r in learned if r.predicate]
    hits = [F.count_if(F.expr(r.predicate)) for r in with_rule]
    own = [F.count_if(F.expr(r.predicate) & (F.col("tag") == r.merchant)) for r in with_rule]
    found = held.agg(*[c.alias(str(i)) for i, c in enumerate([*hits, *own])]).first()
    assert list(found) == [r.matched for r in with_rule] + [r.correct for r in with_rule]


def test_held_out_rows_do_not_shape_the_rules(spark, sf0001):
    card = read_table(spark, sf0001, "card_txns")
    changed = card.withColumn("description", F.when(held_out(), F.lit("other words")).otherwise(F.col("description")))
    texts = lambda rows: {r.merchant: r.predicate for r in learn_tag_rules(rows).collect()}
    assert texts(card) == texts(changed)


def test_merchants_without_a_word_of_their_own(spark):
    # Made-up descriptors: two merchants share their only word, one row has none.
    rows = [(i, "SHOP 12", m) for i, m in enumerate(["A", "B"] * 20)] + [(99, "", "C"), (100, "X", None)]
    card = spark.createDataFrame(rows, "txn_id long, description string, primary_merchant string")
    learned = learn_tag_rules(card).collect()
    assert sorted(r.merchant for r in learned) == ["A", "B", "C"]
    assert all(r.predicate is None and r.matched == r.correct == 0 for r in learned)
    assert learn_tag_rules(card.limit(0)).count() == 0
