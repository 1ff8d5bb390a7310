"""Saved intermediates of the corpus operations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerlens.sources.storage import shared_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share and continue from the files.

    Lost executors then re-read files instead of repeating the plan, and Spark
    knows the table's true size, so it broadcasts the table in a later join
    only when it is small enough.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
