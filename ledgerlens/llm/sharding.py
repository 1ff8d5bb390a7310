"""Reproducible shuffling of a corpus into equal shards.

Every document gets a global row number, and a Feistel network permutes the
numbers.  The network works on the smallest even number of bits that holds all
rows; a number that lands outside the table walks on through the network until
it lands inside, which keeps the map one to one.  Shard and slot follow from the
permuted number alone, so any row's place can be computed without a shuffle file.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources import read_table

ROUNDS = 6


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    x = (values + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """Place of each row number in a permutation of ``range(total)``."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)
    placed = numbers.astype(np.uint64)
    outside = np.ones(len(placed), bool)
    while outside.any():
        left, right = placed[outside] >> shift, placed[outside] & mask
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & mask)
        placed[outside] = (left << shift) | right
        outside = placed >= np.uint64(total)
    return placed.astype(np.int64)


def number_rows(docs: DataFrame, key: str, text: str, to: str, buckets: int) -> DataFrame:
    """Add gapless row numbers from 0, and the row count as ``<to>_total``.

    Rows are dealt into ``buckets`` by a hash of their content and numbered
    inside each bucket; the running total of the bucket sizes, a table of at
    most ``buckets`` rows, gives where each bucket starts.  The number depends
    on the rows alone, not on files or partitions.  Equal rows get neighbouring
    numbers in any order.
    """
    content = [F.xxhash64(F.lit(i), F.col(key), F.col(text)) for i in (0, 1)]
    dealt = docs.withColumns({f"{to}_a": content[0], f"{to}_b": content[1]}).withColumn(
        f"{to}_bucket", F.pmod(f"{to}_a", F.lit(buckets)).cast("int")
    )
    before = Window.orderBy(f"{to}_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.groupBy(F.pmod(content[0], F.lit(buckets)).cast("int").alias(f"{to}_bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )
    starts = sizes.select(
        f"{to}_bucket",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{to}_start"),
        F.sum("n").over(Window.partitionBy()).alias(f"{to}_total"),
    )
    within = Window.partitionBy(f"{to}_bucket").orderBy(f"{to}_a", f"{to}_b")
    return (
        dealt.withColumn(to, F.row_number().over(within) - 1)
        .join(F.broadcast(starts), f"{to}_bucket")
        .withColumn(to, F.col(to) + F.col(f"{to}_start"))
        .drop(f"{to}_bucket", f"{to}_a", f"{to}_b", f"{to}_start")
    )


def _place(seed: int) -> Column:
    @F.pandas_udf("long")
    def place(number: pd.Series, total: pd.Series) -> pd.Series:
        if number.empty:
            return number
        return pd.Series(permute(number.to_numpy(), int(total.iloc[0]), seed))

    return place


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    buckets: int = 1024,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most.  Every row is placed: null or empty
    texts, null or repeated keys and repeated rows count like any other row.  An
    empty table gives an empty result.  Existing columns named ``shard`` or
    ``slot`` are replaced.
    """
    kept = docs.drop("shard", "slot")
    numbered = number_rows(kept, key, text, "_row", buckets)
    return (
        numbered.withColumn("_row", _place(seed)("_row", "_row_total"))
        .withColumn("shard", F.pmod("_row", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_row") / shards).cast("long"))
        .drop("_row", "_row_total")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with its size in bytes (plus one) and checksum.

    A null text counts as empty.  ``law`` says what the shards keep equal: rows.
    ``grown_shard`` is null, because adding a shard deals all rows anew.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, shards, text="text_crc32").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
