"""Mixing the sources of a corpus to target weights.

Each source has a weight, and the mix a length in words.  A source's share of the
mix is in proportion to its weight, but it may repeat its own words only so often;
what a full source cannot take goes to the others by weight.  The share divided by
the source's words is its repetition rate: every document is taken floor(rate)
times, and once more with the probability of the fraction, drawn from a hash.
Several draws are tried for each source, and the one that comes nearest to its share is
used, since in a small source a single long document can tip the balance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import settle
from ledgerlens.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    docs: DataFrame, source: str, size: str, weights: Sequence[int], share: float, most: float
) -> DataFrame:
    """One row per source: ``source_size``, ``target`` and repetition ``rate``.

    Sources get ``weights`` in turn, in the order of their names with null last.
    The targets sum to ``share`` times all sizes and none exceeds ``most`` times
    its source's size.  With the sources ordered by the level at which each is
    full, level k is what the mix allows per unit of weight if the sources before
    k are full; the highest of these is the level of all that are not.
    """
    sums = docs.groupBy(F.col(source)).agg(F.sum(size).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    every = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col(source)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full, used = (F.coalesce(F.sum(c).over(filling), F.lit(0)) for c in ("limit", "weight"))
    level = (F.sum("source_size").over(every) * share - full) / (F.sum("weight").over(every) - used)
    return (
        sums.withColumns({"weight": weight, "limit": limit})
        .withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(every) * F.col("weight")))
        .select(
            source,
            "source_size",
            "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
            .otherwise(1.0)
            .alias("rate"),
        )
    )


def _drawn(document: Column, draw: Column) -> Column:
    """A number from 0 to 1 for a document's hash in a given draw."""
    return F.shiftrightunsigned(F.xxhash64(document, draw.cast("int")), 11) / F.lit(2.0**53)


def nearest_draws(sized: DataFrame, targets: DataFrame, draws: int) -> DataFrame:
    """``targets`` with ``draw``, the one of so many draws that brings a source nearest to its target."""
    fraction = F.col("rate") - F.floor("rate")
    extra = [F.sum(F.when(_drawn(F.col("hash"), F.lit(i)) < fraction, F.col("size")).otherwise(0)) for i in range(draws)]
    taken = (
        sized.withColumnRenamed("_source", "_of")
        .join(targets, F.col("_of").eqNullSafe(F.col("_source")))
        .groupBy("_source", "source_size", "target", "rate")
        .agg(F.array(*extra).alias("extra"))
    )
    wanted = F.col("source_size") * fraction
    nearest = F.array_min(F.transform("extra", lambda x, i: F.struct(F.abs(x - wanted), i.alias("draw"))))
    return taken.withColumn("draw", nearest["draw"]).drop("extra")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 0,
    draws: int = 32,
) -> DataFrame:
    """Add ``copies``, how often the mix takes each document, and what it rests on.

    Also added: ``size`` (words), ``source_size`` and ``target`` of the source.
    Null and empty texts have no words; a source without any words is taken once
    as it is.  A null source is a source.  Repeated rows share one decision.
    Existing columns with these names are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    document = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    sized = settle(
        docs.select(F.col(source).alias("_source"), word_count(text).alias("size"), document.alias("hash")), "sizes"
    )
    targets = settle(source_targets(sized, "_source", "size", weights, share, most), "source-targets")
    chosen = settle(nearest_draws(sized, targets, draws), "source-draws")
    again = _drawn(document, F.col("draw")) < F.col("rate") - F.floor("rate")
    return (
        docs.drop(*added)
        .withColumn("size", word_count(text))
        .join(chosen, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("copies", (F.floor("rate") + again.cast("int")).cast("int"))
        .drop("_source", "rate", "draw")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("_copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document brings to a mix half as long again as the corpus."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
