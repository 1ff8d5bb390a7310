"""The written rule-review report equals the individual review jobs."""

from __future__ import annotations

import pytest

from ledgerlens.jobs import rules
from ledgerlens.operators.partitioning import spread
from ledgerlens.sources.storage import read_saved

SHEETS = {
    "compare_metrics": rules.compare_metrics,
    "suggested_description_pivot": rules.suggested_description_pivot,
    "possible_description_pivot": rules.possible_description_pivot,
    "suggested_description_metrics": rules.suggested_description_metrics,
    "possible_description_metrics": rules.possible_description_metrics,
    "addition_description_metrics": rules.addition_description_metrics,
    "removal_description_metrics": rules.removal_description_metrics,
}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_report_tables_equal_the_jobs(spark, sf0001):
    summary = {r.table: r for r in rules.rule_review_report(spark, sf0001, refresh=True).collect()}
    assert sorted(summary) == sorted(SHEETS)
    for name, job in SHEETS.items():
        written = read_saved(spark, summary[name].path)
        expected = job(spark, sf0001)
        assert written.columns == expected.columns, name
        a, b = _rows(written), _rows(expected)
        assert summary[name].rows == len(a) == len(b), name
        for x, y in zip(a, b):
            assert [v for v in x if not isinstance(v, float)] == [v for v in y if not isinstance(v, float)], name
            assert [v for v in x if isinstance(v, float)] == pytest.approx([v for v in y if isinstance(v, float)])


def test_spread_leaves_split_inputs_alone(spark):
    many = spark.range(100).repartition(16)
    assert spread(many, 8) is many
    few = spark.range(100).coalesce(1)
    assert spread(few, 8).rdd.getNumPartitions() == 8
