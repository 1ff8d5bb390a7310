"""Turning raw documents into shards ready for training.

``STAGES`` names the steps in order.  Each is a function of ``(spark, docs,
tables_dir)`` that returns the documents it keeps; ``run`` applies them to the
``documents`` table and writes each step's result, so a later step that loses an
executor reads files instead of repeating the steps before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontaminate, mixing, quality, sharding, simhash
from ledgerlens.llm.storage import settle
from ledgerlens.sources import read_table

SHARDS = 8


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the ``labels`` table."""
    model = quality.train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).where("predicted = 1").select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.keep_first_copies(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return decontaminate.remove_benchmark_documents(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of the mix."""
    return mixing.repeat_documents(mixing.mix_sources(docs)).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle the documents into equal shards, adding ``shard`` and ``slot``."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near copies", keep_one_near_copy),
    ("benchmark decontamination", remove_benchmark_texts),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the sharded documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
