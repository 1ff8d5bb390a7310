"""Reviews of every stored rule at once, checked against one rule at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.rules import predicate
from ledgerlens.jobs import rules as jobs


def test_rows_are_counted_before_they_are_spread_by_rule(spark, sf0001, capsys):
    jobs.rule_match_counts(spark, sf0001).explain()
    below = capsys.readouterr().out.split("Generate ", 1)[1]
    assert "HashAggregate" in below


def test_all_merchant_comparison_contains_single_comparison(spark, sf0001):
    every = jobs.compare_metrics_all_merchants(spark, sf0001).filter(F.col("merchant") == "QUILLMARK BURRITO")
    single = jobs.compare_metrics(spark, sf0001)
    cols = single.columns
    a = sorted(tuple(r) for r in every.select(*cols).collect())
    b = sorted(tuple(r) for r in single.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4]
        assert x[4:] == pytest.approx(y[4:])
