"""File jobs: display-header exports, table dumps and reconciliation of uploaded files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon import schemas
from ledger_recon.operators import reconcile as rc
from ledger_recon.operators.sequence import with_rank
from ledger_recon.session import DEFAULT_AS_OF, run_dir
from ledger_recon.sources import csv, jdbc
from ledger_recon.sources.tables import Tables

# The window the export jobs use when none is given: the first week of April.
EXPORT_START = "2026-04-01T00:00"
EXPORT_END = "2026-04-07T22:30"

FILE_VERDICT_COLUMNS = [
    "gtw_txn_id", "log_id", "gateway_status", "internal_status", "gateway_amount", "internal_amount", "debit",
    "credit", "result", "action_taken", "created_at",
]


def export_gateway_csv(
    spark: SparkSession, data_dir: str, start: str = EXPORT_START, end: str = EXPORT_END, out: str | None = None
) -> DataFrame:
    """Write the gateway logs that arrived in the window as one display-header CSV file."""
    path = out or run_dir(spark, "exports/gateway_logs")
    return csv.export_gateway_csv(Tables(spark, data_dir).gateway_logs, start, end, path)


def export_ledger_csv(
    spark: SparkSession, data_dir: str, start: str = EXPORT_START, end: str = EXPORT_END, out: str | None = None
) -> DataFrame:
    """Write the ledger rows created in the window as one display-header CSV file."""
    path = out or run_dir(spark, "exports/transaction_logs")
    return csv.export_ledger_csv(Tables(spark, data_dir).transaction_log, start, end, path)


def export_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Dump the ten reconciliation tables to CSV folders and count what each dump holds."""
    t = Tables(spark, data_dir)
    path = out or run_dir(spark, "exports/tables")
    return csv.export_tables(spark, {name: t[name] for name in schemas.CORE_TABLES}, path)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def load_inputs(
    spark: SparkSession,
    mode: str,
    gateway_path: str | None = None,
    ledger_path: str | None = None,
    url: str | None = None,
    properties: dict | None = None,
    num_partitions: int = 8,
):
    """Gateway logs and ledger rows from uploaded files (``csv``) or the operational database (``db``).

    An unknown mode, a missing file path or a missing database URL is rejected
    before any work. In ``db`` mode the logs are the pending ones, already
    joined to their transfer and sender inside the database.
    """
    if mode == "csv":
        return load_file_inputs(spark, mode, gateway_path, ledger_path)
    if mode == "db":
        if not url:
            raise ValueError("the database URL is missing")
        logs = jdbc.read_pending_logs(spark, url, num_partitions, properties)
        ledger = jdbc.read_jdbc(spark, url, "transaction_log", "txn_id", num_partitions, properties)
        return logs, ledger
    raise ValueError(f"unknown input mode {mode!r}; use 'csv' or 'db'")


def load_file_inputs(spark: SparkSession, mode: str, gateway_path: str | None, ledger_path: str | None):
    """Read the two uploaded files; an unknown mode or a missing path is rejected before any work."""
    if mode != "csv":
        raise ValueError(f"unknown input mode {mode!r}; file reconciliation reads mode 'csv'")
    for label, path in (("gateway", gateway_path), ("ledger", ledger_path)):
        if not path:
            raise ValueError(f"the {label} file path is missing")
        if not _path_exists(spark, path):
            raise FileNotFoundError(f"the {label} file {path} does not exist")
    return csv.read_gateway_csv(spark, gateway_path), csv.read_ledger_csv(spark, ledger_path)


def with_file_log_ids(logs: DataFrame) -> DataFrame:
    """Give file rows an id: their 1-based rank by every column, nulls first."""
    return with_rank(logs, ["gtw_txn_id", "gateway_id", "amount", "status", "log_timestamp"], "log_id")


def reconcile_files(
    spark: SparkSession,
    gateway_path: str,
    ledger_path: str,
    txns: DataFrame | None = None,
    accounts: DataFrame | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    mode: str = "csv",
) -> DataFrame:
    """Verdicts for an uploaded gateway file against an uploaded ledger file.

    Without transfer and account tables the transfer time is the file time and
    the sender balance is unknown, so nothing is out of order or large and no
    ranking is needed. With them, file rows are enriched and ranked like
    stored pending logs. Every file row is pending; there are no prior verdicts.
    """
    logs, ledger = load_file_inputs(spark, mode, gateway_path, ledger_path)
    logs = with_file_log_ids(logs)
    if txns is None or accounts is None:
        batch = logs.withColumns(
            {"is_out_of_order": F.lit(False), "is_large": F.lit(False)}
        )
        verdicts = rc.judge(rc.first_per_transaction(batch), ledger, as_of)
        return verdicts.select(*FILE_VERDICT_COLUMNS)
    batch = rc.enrich(logs, txns, accounts)
    return rc.verdict_rows(None, None, None, ledger, None, as_of, batch=batch).select(*rc.VERDICT_COLUMNS)


EXPORT_GATEWAY_CSV_SQL = """
SELECT gtw_txn_id AS transaction_id, CAST(gateway_id AS VARCHAR) AS gateway_id, CAST(amount AS VARCHAR) AS amount,
       status, strftime(log_timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp
FROM gateway_logs
WHERE log_timestamp BETWEEN TIMESTAMPTZ '2026-04-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-07 22:30:00+00'
"""

EXPORT_LEDGER_CSV_SQL = """
SELECT gtw_txn_id AS transaction_id, CAST(account_id AS VARCHAR) AS account_id, entry_type AS type,
       CAST(amount AS VARCHAR) AS amount, status, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS timestamp
FROM transaction_log
WHERE created_at BETWEEN TIMESTAMPTZ '2026-04-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-07 22:30:00+00'
"""

EXPORT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in schemas.CORE_TABLES
)
