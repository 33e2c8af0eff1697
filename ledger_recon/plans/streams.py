"""Streaming jobs over a folder of tables: each table file is streamed as arriving rows.

Each job starts its query with an available-now trigger, waits until every row
present has been processed, and returns the final result read from the sink.
Progress is kept in a checkpoint folder, so calling the same job again with
the same folders resumes instead of starting over.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ledger_recon.session import DEFAULT_AS_OF, run_dir
from ledger_recon.sources.tables import Tables
from ledger_recon.streaming import reconcile_stream as rs
from ledger_recon.streaming import streams as st
from ledger_recon.streaming.missing_reports import missing_report_updates, open_alerts

LATE_TOLERANCE_S = 300


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = run_dir(spark, f"streams/{name}")
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """The rows of a table as a stream, whether it is one file or a folder of part files."""
    return st.table_stream(spark, f"{data_dir.rstrip('/')}/{table}.parquet*", table, max_files)


def _logs(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return _stream(spark, data_dir, "gateway_logs", max_files)


def _aggregate(spark, updates: DataFrame, keys, out: str, checkpoint: str) -> DataFrame:
    st.run_until_caught_up(st.start_upserts(updates, out, checkpoint))
    try:
        return st.latest_rows(spark, out, keys)
    except AnalysisException:
        return spark.createDataFrame([], updates.schema)


def _appended(spark, flags: DataFrame, out: str, checkpoint: str) -> DataFrame:
    st.run_until_caught_up(st.start_appends(flags, out, checkpoint))
    return spark.read.schema(flags.schema).parquet(out)


def stream_duplicate_events(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None):
    """Repeated gateway reports, maintained as logs stream in."""
    out, checkpoint = _folders(spark, "duplicate_events", out, checkpoint)
    return _aggregate(spark, st.duplicate_events_updates(_logs(spark, data_dir)), ["gtw_txn_id"], out, checkpoint)


def stream_ledger_totals(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None):
    """Debit and credit totals per transfer, maintained as ledger rows stream in."""
    out, checkpoint = _folders(spark, "ledger_totals", out, checkpoint)
    ledger = _stream(spark, data_dir, "transaction_log")
    return _aggregate(spark, st.ledger_totals_updates(ledger), ["gtw_txn_id"], out, checkpoint)


def stream_gateway_volume(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None):
    """Hourly report volume and amount per gateway, late reports included."""
    out, checkpoint = _folders(spark, "gateway_volume", out, checkpoint)
    updates = st.gateway_volume_updates(_logs(spark, data_dir))
    return _aggregate(spark, updates, ["gateway_id", "window_start"], out, checkpoint)


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    tolerance_s: int = LATE_TOLERANCE_S,
    out: str | None = None,
    checkpoint: str | None = None,
):
    """Late gateway logs, flagged once each as they stream in."""
    out, checkpoint = _folders(spark, "late_arrivals", out, checkpoint)
    flags = st.late_arrival_flags(_logs(spark, data_dir), Tables(spark, data_dir).gateway_txn, tolerance_s)
    return _appended(spark, flags, out, checkpoint)


def stream_status_mismatches(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None):
    """Gateway reports contradicting their transfer's status, flagged once each as they stream in."""
    out, checkpoint = _folders(spark, "status_mismatches", out, checkpoint)
    flags = st.status_mismatch_flags(_logs(spark, data_dir), Tables(spark, data_dir).gateway_txn)
    return _appended(spark, flags, out, checkpoint)


def stream_missing_reports(
    spark: SparkSession, data_dir: str, tolerance_s: int = LATE_TOLERANCE_S, out: str | None = None, checkpoint: str | None = None
):
    """Transfers whose gateway report failed to arrive in time, and when it came if it did."""
    out, checkpoint = _folders(spark, "missing_reports", out, checkpoint)
    updates = missing_report_updates(_stream(spark, data_dir, "gateway_txn"), _logs(spark, data_dir), tolerance_s)
    return open_alerts(_aggregate(spark, updates, ["gtw_txn_id"], out, checkpoint))


def reconcile_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    out: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
):
    """Verdicts of a continuous reconciliation over the streamed gateway logs."""
    out, checkpoint = _folders(spark, "reconcile", out, checkpoint)
    t = Tables(spark, data_dir)
    query = rs.start_reconcile_stream(
        _logs(spark, data_dir, max_files), t.gateway_txn, t.accounts, t.transaction_log, t.reconciliation,
        out, checkpoint, as_of,
    )
    st.run_until_caught_up(query)
    return rs.stream_verdicts(spark, out)


MISSING_REPORTS_SQL = """
WITH reports AS (
  SELECT gtw_txn_id, min(log_timestamp) AS first_report FROM gateway_logs WHERE gtw_txn_id IS NOT NULL GROUP BY 1)
SELECT t.gtw_txn_id, t.gateway_id, t.amount, t.created_at, t.created_at + INTERVAL 300 SECOND AS due_at,
       r.gtw_txn_id IS NOT NULL AS is_reported, r.first_report AS cleared_at
FROM gateway_txn t LEFT JOIN reports r ON r.gtw_txn_id = t.gtw_txn_id
WHERE t.status <> 'INITIATED' AND t.created_at IS NOT NULL
  AND (r.first_report IS NULL OR r.first_report > t.created_at + INTERVAL 300 SECOND)
"""

GATEWAY_VOLUME_SQL = """
SELECT gateway_id, time_bucket(INTERVAL 1 HOUR, log_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, log_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_logs, CAST(sum(amount) AS DECIMAL(25,2)) AS amount_sum
FROM gateway_logs WHERE log_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""
