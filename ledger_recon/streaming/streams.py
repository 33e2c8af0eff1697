"""Structured Streaming versions of the gateway and ledger reports.

Sources are file streams of Parquet (new files are new rows). Progress lives
in a checkpoint folder, so a stopped query resumes where it left off.

* Flags (late arrivals, status mismatches) are stream-static joins written to
  a Parquet file sink, whose commit log makes each output row appear once even
  when a batch is replayed after a failure.
* Aggregates (repeated reports, ledger totals, hourly volume) run without a
  watermark, because a late report must still count however late it is; the
  state keeps one row per key. Each batch appends its updated rows, tagged
  with the batch id, and ``latest_rows`` reads the newest row per key, so a
  replayed batch only rewrites identical rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_recon import schemas
from ledger_recon.functions.columns import money, money_sum, seconds_between
from ledger_recon.session import use_utc

EPOCH = "__batch_id"


def table_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``folder`` (a path or pattern), with the declared schema."""
    use_utc(spark)
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def duplicate_events_updates(logs: DataFrame) -> DataFrame:
    """Running counts, arrival range and id range per reported transfer id; emitted once seen twice."""
    return (
        logs.where(F.col("gtw_txn_id").isNotNull())
        .groupBy("gtw_txn_id")
        .agg(
            F.count(F.lit(1)).alias("n_logs"),
            F.min("log_timestamp").alias("first_arrival"),
            F.max("log_timestamp").alias("last_arrival"),
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
        )
        .where(F.col("n_logs") >= 2)
    )


def ledger_totals_updates(ledger: DataFrame) -> DataFrame:
    """Running debit and credit totals and entry count per transfer."""
    amount = F.col("amount")
    return ledger.groupBy("gtw_txn_id").agg(
        money(F.sum(F.when(F.col("entry_type") == "DEBIT", amount).otherwise(F.lit(0)))).alias("debit"),
        money(F.sum(F.when(F.col("entry_type") == "CREDIT", amount).otherwise(F.lit(0)))).alias("credit"),
        F.count(F.lit(1)).alias("n_entries"),
    )


def gateway_volume_updates(logs: DataFrame, width: str = "1 hour") -> DataFrame:
    """Running report count and amount per gateway and hour of arrival; no window closes early."""
    return (
        logs.where(F.col("log_timestamp").isNotNull())
        .groupBy("gateway_id", F.window("log_timestamp", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_logs"), money_sum("amount").alias("amount_sum"))
        .select(
            "gateway_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_logs",
            "amount_sum",
        )
    )


def late_arrival_flags(logs: DataFrame, txns: DataFrame, tolerance_s: int = 300) -> DataFrame:
    """Logs arriving more than ``tolerance_s`` after their transfer's creation (stream-static join)."""
    t = txns.select("gtw_txn_id", "created_at").where(F.col("created_at").isNotNull())
    return (
        logs.where(F.col("log_timestamp").isNotNull())
        .select("log_id", "gtw_txn_id", "log_timestamp")
        .join(t, "gtw_txn_id", "inner")
        .withColumn("delay_s", seconds_between("created_at", "log_timestamp"))
        .where(F.col("delay_s") > tolerance_s)
        .select("log_id", "gtw_txn_id", "created_at", "log_timestamp", "delay_s")
    )


def status_mismatch_flags(logs: DataFrame, txns: DataFrame) -> DataFrame:
    """Logs whose status contradicts their transfer's, rolled-back transfers excepted (stream-static join)."""
    t = txns.select("gtw_txn_id", F.col("status").alias("transfer_status"))
    return (
        logs.select("log_id", "gtw_txn_id", F.col("status").alias("log_status"))
        .join(t, "gtw_txn_id", "inner")
        .where((F.col("log_status") != F.col("transfer_status")) & (F.col("transfer_status") != "ROLLEDBACK"))
        .select("log_id", "gtw_txn_id", "log_status", "transfer_status")
    )


def start_appends(flags: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each flagged row once to a Parquet folder (file sink, exactly once)."""
    writer = flags.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out)


def start_upserts(updates: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each batch's updated aggregate rows, tagged with the batch id, to a Parquet folder."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(EPOCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_rows(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """The current aggregate: per key, the row of the newest batch that updated it."""
    df = spark.read.parquet(out)
    values = [c for c in df.columns if c not in keys and c != EPOCH]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("__v"))
        .select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process every row present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
