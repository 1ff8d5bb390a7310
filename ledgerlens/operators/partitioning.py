"""Partitioning helpers for CPU-heavy row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when it has fewer.

    Rule evaluation runs many regexes per row, so an input read as a few
    large splits would leave most cores idle.  Inputs that already have
    enough partitions (any large table) are returned unchanged, so no
    shuffle is added at scale.  Call it on the narrow projection the rules
    need, after the cheap filters.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
