"""Streaming ingestion and streaming aggregates of the card feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.rules import predicate
from ledgerlens.operators.filters import filter_txn_types, prepare_transactions
from ledgerlens.plans.ingest import clean_table, read_batches, split_batches, write_batches
from ledgerlens.plans.monitoring import merchant_daily_totals
from ledgerlens.plans.rules import rule_trend
from ledgerlens.sources.storage import overwrite_table
from ledgerlens.sources.tables import CARD_TXNS_DDL


def feed_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as an exact glob."""
    files = spark.read.schema(CARD_TXNS_DDL).parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rsplit("/", 1)[-1] == name:
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_card_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Card rows as a stream from a folder of Parquet files, with the declared schema."""
    reader = spark.readStream.schema(CARD_TXNS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_path(spark, source))


def _run(stream_writer, checkpoint: str, available_now: bool) -> None:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def save_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Validate a micro-batch and save it under its id; a batch that is sent again replaces itself."""
    split_batches(batch.withColumn("_batch", F.lit(batch_id)), folder, "_batch")


def ingest_card_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Stream the card feed into the clean one-row-per-transaction table.

    Late rows count however late they arrive: the version choice (latest
    ``posted_at``, then amount, then description) does not depend on arrival
    order.  Returns the table once the available input is done.
    """
    stream = read_card_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: save_batch(df, bid, folder))
    _run(writer, f"{folder}/_checkpoint", available_now)
    return clean_table(spark, folder)


def merchant_daily_totals_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Maintain dollars and transactions per tagged merchant and day from the card stream.

    Each transaction counts once, in the version the clean table keeps, so the totals
    are an aggregation over that table; they are saved when the available input is done.
    """
    clean = ingest_card_stream(spark, source, folder, max_files_per_trigger, available_now)
    totals = merchant_daily_totals(clean).withColumn("dollars", F.col("dollars").cast("decimal(28,2)"))
    return overwrite_table(totals, f"{folder}/totals")


def rule_trend_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    wide_rule: str,
    old_rule: str,
    new_rule: str,
    start,
    since,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Weekly transaction counts under the current and suggested rule, kept up to date.

    A streaming aggregation keyed by (week, rule) holds the counts in the
    state store; its size is bounded by the calendar, not by the data, so no
    watermark is needed and late rows count whenever they arrive.  Each
    trigger replaces the result table with the complete counts.
    """
    stream = read_card_stream(spark, source, max_files_per_trigger)
    captured = filter_txn_types(prepare_transactions(stream, start).filter(predicate(wide_rule)))
    counts = rule_trend(captured, old_rule, new_rule, since)
    results = f"{folder}/results"

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batches(batch.withColumn("_batch", F.lit(batch_id)), results, "_batch")

    _run(counts.writeStream.outputMode("complete").foreachBatch(save), f"{folder}/_checkpoint", available_now)
    saved = read_batches(spark, results, "week DATE, rule STRING, transactions BIGINT, _batch INT")
    latest = saved.agg(F.max("_batch")).first()[0]
    return saved.where(F.col("_batch") == F.lit(latest)).drop("_batch")
