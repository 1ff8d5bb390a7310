"""Rows that are rare but must not crash an operation or be lost: made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, neighbours, passages, pii, repeats


def test_very_long_numbers_are_judged_like_short_ones():
    long = "0" * 5000 + ".1.1.1"
    assert pii.pattern_spans(long) == [(1, 0, len(long))]
    assert pii.pattern_spans("9" * 5000 + ".1.1.1") == []


@pytest.mark.parametrize("repeats", [5, 9, 300])
def test_a_label_reaches_every_repeat_of_an_item(repeats):
    text = "+1 (212) 555-0199" + " again 555-0199" * repeats
    graph = pii.build_graph([text], [pii.pattern_spans(text)])
    ties = 4 * np.eye(pii.LABELS)
    field = pii.RandomField(np.zeros((pii.FEATURES, pii.LABELS)), 0 * ties, ties)
    phone = pii.KINDS.index("phone") + 1
    beliefs = field.beliefs(graph)[:, phone]
    assert len(beliefs) == 3 + repeats and beliefs.min() > 0.9


def test_messages_settle_in_loops():
    text = " ".join(f"{i % 3}a {i % 5}b" for i in range(200))
    graph = pii.build_graph([text], [[]])
    ties = -6 * np.eye(pii.LABELS)
    rng = np.random.default_rng(1)
    beliefs = pii.RandomField(rng.normal(size=(pii.FEATURES, pii.LABELS)), ties, ties).beliefs(graph)
    assert np.allclose(beliefs.sum(1), 1)


def test_vectors_of_every_length_find_their_own(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    rows += [(i, rng.normal(size=2).tolist()) for i in range(60, 72)] + [(99, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table, slice_rows=40).collect()
    length = {i: len(v) for i, v in rows}
    assert all(length[r.query_id] == length[r.vec_id] for r in found)
    assert {r.query_id for r in found} == set(range(72))
    assert len(found) == 72 * 10
    with pytest.raises(ValueError, match="most_lengths"):
        neighbours.nearest_neighbours(table, table, most_lengths=2)


@pytest.mark.parametrize(
    ("cut", "kept"), [(passages.cut_repeated_passages, "n_words")]
)
def test_large_and_missing_ids_are_kept_as_they_are(spark, cut, kept):
    large = (1 << 53) + 1
    passage = " ".join(f"word{i}" for i in range(60))
    keys = [None, None, large, large + 1, large + 2, 7]
    docs = spark.createDataFrame([(k, passage) for k in keys] + [(None, None)], "doc_id long, text string")
    got = cut(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(map(str, [*keys, None]))
    assert all((r.n_removed > 0) == (r.doc_id != 7) for r in got if r[kept])


def test_small_sources_come_near_their_target_too(spark, sf001):
    taken = F.sum("taken") / F.first("target")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source")
    mixed = mixing.mixed_documents(spark, sf001).join(docs, "doc_id").groupBy("source").agg(taken.alias("share")).collect()
    assert len(mixed) > 10 and all(abs(r.share - 1) < 0.02 for r in mixed)
