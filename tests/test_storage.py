"""Saved tables: reuse, refresh, schema replacement, report writing."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlens.sources import storage


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_reuse_unless_refreshed(spark):
    target = os.path.join(_scratch(), "capture")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(9,)], "x int")
    assert sorted(r.x for r in storage.materialize_or_reuse(first, target).collect()) == [1, 2]
    assert sorted(r.x for r in storage.materialize_or_reuse(second, target).collect()) == [1, 2]
    assert [r.x for r in storage.materialize_or_reuse(second, target, refresh=True).collect()] == [9]


def test_half_written_folder_is_not_reused(spark):
    target = os.path.join(_scratch(), "capture")
    os.makedirs(target)
    # Files of a write that stopped before it finished: no success marker.
    pq.write_table(pa.table({"x": [7]}), os.path.join(target, "part-0.parquet"))
    assert not storage.table_exists(spark, target)
    fresh = spark.createDataFrame([(1,)], "x int")
    assert [r.x for r in storage.materialize_or_reuse(fresh, target).collect()] == [1]


def test_overwrite_replaces_rows_and_schema(spark):
    target = os.path.join(_scratch(), "joined")
    storage.overwrite_table(spark.createDataFrame([(1,)], "a int"), target)
    back = storage.overwrite_table_schema(spark.createDataFrame([("x", 2)], "b string, c int"), target)
    assert back.columns == ["b", "c"] and [tuple(r) for r in back.collect()] == [("x", 2)]


def test_report_writes_one_table_per_name(spark):
    folder = _scratch()
    paths = storage.write_report(
        {"first": spark.createDataFrame([(1,)], "a int"), "second": spark.createDataFrame([("z",)], "b string")},
        folder,
    )
    assert sorted(paths) == ["first", "second"]
    assert storage.read_saved(spark, paths["second"]).collect()[0].b == "z"


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(10).filter("id >= 6")
    assert sorted(r.id for r in storage.cut_lineage(df).collect()) == [6, 7, 8, 9]
