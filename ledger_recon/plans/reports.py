"""Data checks, gateway reports, result views and dashboards over a folder of tables.

Each job takes a session and the folder holding the tables as Parquet. Reference
SQL for DuckDB sits beside the jobs whose result plain SQL states exactly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledger_recon import schemas
from ledger_recon.operators import quality, reports, sketches
from ledger_recon.session import DEFAULT_AS_OF
from ledger_recon.sources.tables import Tables

LATE_TOLERANCE_S = 300
# The run looked up by the status jobs: a failed run with a multi-line message.
STATUS_JOB_ID = 13
SEARCH_TEXT = "12"


def _core(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {name: t[name] for name in schemas.CORE_TABLES}


def missing_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger transfers no gateway ever reported."""
    t = Tables(spark, data_dir)
    return reports.missing_gateway(t.transaction_log, t.gateway_logs, t.gateway_txn)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers reported more than once."""
    return reports.duplicate_events(Tables(spark, data_dir).gateway_logs)


def status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs whose status contradicts their transfer's."""
    t = Tables(spark, data_dir)
    return reports.status_mismatches(t.gateway_logs, t.gateway_txn)


def late_arrivals(spark: SparkSession, data_dir: str, tolerance_s: int = LATE_TOLERANCE_S) -> DataFrame:
    """Logs that arrived more than the tolerance after their transfer was created."""
    t = Tables(spark, data_dir)
    return reports.late_arrivals(t.gateway_logs, t.gateway_txn, tolerance_s)


def orphan_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs naming a transfer that does not exist."""
    t = Tables(spark, data_dir)
    return reports.orphan_logs(t.gateway_logs, t.gateway_txn)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of primary and unique keys."""
    return quality.key_violations(_core(spark, data_dir))


def reference_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling foreign keys."""
    return quality.reference_violations(_core(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative balances and non-positive amounts."""
    return quality.range_violations(_core(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required values, unknown enumeration values and over-long text."""
    return quality.domain_violations(_core(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per table and constraint kind."""
    return quality.constraint_report(_core(spark, data_dir))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run history with durations and failure headlines."""
    return reports.run_history(Tables(spark, data_dir).reconciliation_jobs)


def job_status(spark: SparkSession, data_dir: str, job_id: int = STATUS_JOB_ID) -> DataFrame:
    """One run record by id."""
    return reports.job_status(Tables(spark, data_dir).reconciliation_jobs, job_id)


def job_status_json(spark: SparkSession, data_dir: str, job_id: int = STATUS_JOB_ID) -> DataFrame:
    """One run record as a JSON object that keeps null fields."""
    return reports.job_status_json(Tables(spark, data_dir).reconciliation_jobs, job_id)


def results_page(
    spark: SparkSession,
    data_dir: str,
    view: str = "all",
    page: int = 1,
    per_page: int = 10,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """One page of stored verdicts as the results view shows it."""
    return reports.results_page(Tables(spark, data_dir).reconciliation, view, page, as_of, per_page)


def results_recent(spark: SparkSession, data_dir: str, page: int = 1, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest verdicts first (by creation time, then id), as the results view's 'recent' tab shows them."""
    return reports.results_page(Tables(spark, data_dir).reconciliation, "recent", page, as_of)


def result_summary(spark: SparkSession, data_dir: str, view: str = "all", page: int = 1, per_page: int = 10) -> DataFrame:
    """Counts behind the results view."""
    return reports.result_summary(Tables(spark, data_dir).reconciliation, view, page, per_page)


def search_accounts(spark: SparkSession, data_dir: str, q: str = SEARCH_TEXT) -> DataFrame:
    """Type-ahead search on account numbers."""
    return reports.search_accounts(Tables(spark, data_dir).accounts, q)


def daily_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts per day and result."""
    return reports.daily_result_counts(Tables(spark, data_dir).reconciliation)


def gateway_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality per gateway."""
    t = Tables(spark, data_dir)
    return reports.gateway_health(t.gateway_logs, t.gateway_txn)


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unconsumed logs per gateway and arrival day."""
    t = Tables(spark, data_dir)
    return reports.pending_backlog(t.gateway_logs, t.gateway_txn)


def repeated_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers with more than one stored verdict."""
    return reports.repeated_verdicts(Tables(spark, data_dir).reconciliation)


def ledger_net_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful credits minus debits per account."""
    return reports.ledger_net_by_account(Tables(spark, data_dir).transaction_log)


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate report-delay quantiles per gateway."""
    t = Tables(spark, data_dir)
    return sketches.arrival_delay_quantiles(t.gateway_logs, t.gateway_txn)


def distinct_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying accounts per gateway and day."""
    return sketches.distinct_senders_approx(Tables(spark, data_dir).gateway_txn)


def top_receivers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts receiving at least 1% of all ledger credits."""
    return sketches.top_receivers(Tables(spark, data_dir).transaction_log)


MISSING_GATEWAY_SQL = """
SELECT l.gtw_txn_id,
       CAST(sum(CASE WHEN entry_type = 'DEBIT' THEN l.amount ELSE 0 END) AS DECIMAL(15,2)) AS debit,
       CAST(sum(CASE WHEN entry_type = 'CREDIT' THEN l.amount ELSE 0 END) AS DECIMAL(15,2)) AS credit,
       any_value(t.status) AS transfer_status, 'MISSING_GATEWAY' AS result
FROM transaction_log l LEFT JOIN gateway_txn t ON l.gtw_txn_id = t.gtw_txn_id
WHERE l.gtw_txn_id NOT IN (SELECT gtw_txn_id FROM gateway_logs WHERE gtw_txn_id IS NOT NULL)
GROUP BY l.gtw_txn_id
"""

DUPLICATE_EVENTS_SQL = """
SELECT gtw_txn_id, count(*) AS n_logs, min(log_timestamp) AS first_arrival, max(log_timestamp) AS last_arrival,
       min(log_id) AS first_log_id, max(log_id) AS last_log_id
FROM gateway_logs WHERE gtw_txn_id IS NOT NULL GROUP BY gtw_txn_id HAVING count(*) >= 2
"""

STATUS_MISMATCHES_SQL = """
SELECT l.log_id, l.gtw_txn_id, l.status AS log_status, t.status AS transfer_status
FROM gateway_logs l JOIN gateway_txn t ON l.gtw_txn_id = t.gtw_txn_id
WHERE l.status <> t.status AND t.status <> 'ROLLEDBACK'
"""

LATE_ARRIVALS_SQL = """
SELECT * FROM (
  SELECT l.log_id, l.gtw_txn_id, t.created_at, l.log_timestamp,
         CAST(epoch(l.log_timestamp) - epoch(t.created_at) AS BIGINT) AS delay_s
  FROM gateway_logs l JOIN gateway_txn t ON l.gtw_txn_id = t.gtw_txn_id
  WHERE l.log_timestamp IS NOT NULL AND t.created_at IS NOT NULL)
WHERE delay_s > 300
"""

ORPHAN_LOGS_SQL = """
WITH folded AS (
  SELECT lower(trim(gtw_txn_id, E' \\t\\n\\r')) AS f, min(gtw_txn_id) AS near_id FROM gateway_txn
  GROUP BY 1 HAVING count(*) = 1)
SELECT l.log_id, l.gtw_txn_id, l.gateway_id, l.amount, l.status, l.log_timestamp, l.processed_flag, f.near_id
FROM gateway_logs l LEFT JOIN folded f ON lower(trim(l.gtw_txn_id, E' \\t\\n\\r')) = f.f
WHERE l.gtw_txn_id IS NOT NULL AND l.gtw_txn_id NOT IN (SELECT gtw_txn_id FROM gateway_txn)
"""

RANGE_VIOLATIONS_SQL = """
SELECT 'accounts' AS table_name, 'balance' AS column_name, CAST(account_id AS VARCHAR) AS row_key,
       balance AS value FROM accounts WHERE balance < 0
UNION ALL
SELECT 'gateway_txn', 'amount', gtw_txn_id, amount FROM gateway_txn WHERE amount <= 0
UNION ALL
SELECT 'transaction_log', 'amount', CAST(txn_id AS VARCHAR), amount FROM transaction_log WHERE amount <= 0
"""

REFERENCE_VIOLATIONS_SQL = """
SELECT 'branch' AS table_name, 'bank_id' AS column_name, CAST(branch_id AS VARCHAR) AS row_key,
       CAST(bank_id AS VARCHAR) AS value
FROM branch WHERE bank_id IS NOT NULL AND bank_id NOT IN (SELECT bank_id FROM bank)
UNION ALL
SELECT 'accounts', 'bank_id', CAST(account_id AS VARCHAR), CAST(bank_id AS VARCHAR)
FROM accounts WHERE bank_id IS NOT NULL AND bank_id NOT IN (SELECT bank_id FROM bank)
UNION ALL
SELECT 'accounts', 'branch_id', CAST(account_id AS VARCHAR), CAST(branch_id AS VARCHAR)
FROM accounts WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch)
UNION ALL
SELECT 'gateway_txn', 'gateway_id', gtw_txn_id, CAST(gateway_id AS VARCHAR)
FROM gateway_txn WHERE gateway_id IS NOT NULL AND gateway_id NOT IN (SELECT gateway_id FROM gateway)
UNION ALL
SELECT 'gateway_txn', 'sender_account_id', gtw_txn_id, CAST(sender_account_id AS VARCHAR)
FROM gateway_txn WHERE sender_account_id IS NOT NULL AND sender_account_id NOT IN (SELECT account_id FROM accounts)
UNION ALL
SELECT 'gateway_txn', 'receiver_account_id', gtw_txn_id, CAST(receiver_account_id AS VARCHAR)
FROM gateway_txn
WHERE receiver_account_id IS NOT NULL AND receiver_account_id NOT IN (SELECT account_id FROM accounts)
UNION ALL
SELECT 'transaction_log', 'account_id', CAST(txn_id AS VARCHAR), CAST(account_id AS VARCHAR)
FROM transaction_log WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
UNION ALL
SELECT 'transaction_log', 'gtw_txn_id', CAST(txn_id AS VARCHAR), gtw_txn_id
FROM transaction_log WHERE gtw_txn_id IS NOT NULL AND gtw_txn_id NOT IN (SELECT gtw_txn_id FROM gateway_txn)
"""


def _key_sql(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
        f"count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
    )


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_key_sql(t, c) for t, c in schemas.KEYS)


def _cell_sql(table: str) -> list[str]:
    key = f"CAST({schemas.first_column(table)} AS VARCHAR)"
    out = []
    for c in schemas.NOT_NULL.get(table, []):
        out.append(
            f"SELECT '{table}' AS table_name, {key} AS row_key, '{c}' AS column_name, 'NOT_NULL' AS rule, "
            f"CAST(NULL AS VARCHAR) AS value FROM {table} WHERE {c} IS NULL"
        )
    for (t, c), allowed in schemas.DOMAINS.items():
        if t == table:
            values = ", ".join(f"'{v}'" for v in allowed)
            out.append(
                f"SELECT '{table}', {key}, '{c}', 'DOMAIN', CAST({c} AS VARCHAR) FROM {table} "
                f"WHERE {c} IS NOT NULL AND {c} NOT IN ({values})"
            )
    for (t, c), limit in schemas.LENGTHS.items():
        if t == table:
            out.append(
                f"SELECT '{table}', {key}, '{c}', 'LENGTH', CAST({c} AS VARCHAR) FROM {table} "
                f"WHERE length({c}) > {limit}"
            )
    return out


DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(q for t in schemas.CORE_TABLES for q in _cell_sql(t))

CONSTRAINT_REPORT_SQL = f"""
SELECT table_name, kind, n_violations FROM (
  SELECT table_name, 'KEY' AS kind, CAST(sum(n - 1) AS BIGINT) AS n_violations
  FROM ({KEY_VIOLATIONS_SQL}) GROUP BY table_name
  UNION ALL
  SELECT table_name, 'REFERENCE', count(*) FROM ({REFERENCE_VIOLATIONS_SQL}) GROUP BY table_name
  UNION ALL
  SELECT table_name, 'RANGE', count(*) FROM ({RANGE_VIOLATIONS_SQL}) GROUP BY table_name
  UNION ALL
  SELECT table_name, rule, count(*) FROM ({DOMAIN_VIOLATIONS_SQL}) GROUP BY table_name, rule)
WHERE n_violations > 0
"""

RUN_HISTORY_SQL = """
SELECT job_id, status, created_at, completed_at,
       CAST(epoch(completed_at) - epoch(created_at) AS BIGINT) AS duration_s,
       split_part(message, chr(10), 1) AS headline, status = 'RUNNING' AS is_open
FROM reconciliation_jobs
"""

JOB_STATUS_SQL = f"""
SELECT job_id, status, message, created_at, completed_at FROM reconciliation_jobs WHERE job_id = {STATUS_JOB_ID}
"""

RESULTS_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY recon_id DESC) AS position, recon_id, gtw_txn_id, gateway_status,
         internal_status, gateway_amount, internal_amount, result, action_taken, created_at,
         CASE WHEN s < 60 THEN CAST(s AS VARCHAR) || 's ago'
              WHEN s < 3600 THEN CAST(trunc(s / 60) AS BIGINT) || 'm ago'
              WHEN s < 86400 THEN CAST(trunc(s / 3600) AS BIGINT) || 'h ago'
              ELSE CAST(trunc(s / 86400) AS BIGINT) || 'd ago' END AS time_ago,
         CASE WHEN result = 'MATCH' THEN 'match' WHEN result IN ('MISMATCH', 'AMOUNT_MISMATCH') THEN 'mismatch'
              WHEN result = 'OUT_OF_ORDER' THEN 'outoforder' WHEN result = 'LARGE_TRANSACTION' THEN 'large'
              ELSE 'missing' END AS result_group
  FROM (SELECT *, CAST(epoch(TIMESTAMPTZ '2026-05-08 00:00:00+00') - epoch(created_at) AS BIGINT) AS s
        FROM reconciliation))
WHERE position BETWEEN 1 AND 10
"""

RESULTS_RECENT_SQL = RESULTS_PAGE_SQL.replace(
    "row_number() OVER (ORDER BY recon_id DESC)", "row_number() OVER (ORDER BY created_at DESC NULLS LAST, recon_id DESC)"
)

RESULT_SUMMARY_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE result = 'MATCH') AS n_match,
       count(*) FILTER (WHERE result = 'MISMATCH') AS n_mismatch,
       count(*) FILTER (WHERE result = 'MISSING_INTERNAL') AS n_missing,
       false AS has_previous, 10 < count(*) AS has_next
FROM reconciliation
"""

SEARCH_ACCOUNTS_SQL = f"""
SELECT account_id, acc_no, acc_no AS name FROM accounts WHERE acc_no ILIKE '%{SEARCH_TEXT}%'
ORDER BY account_id LIMIT 5
"""

DAILY_RESULT_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS day, result, count(*) AS n_rows, count(DISTINCT gtw_txn_id) AS n_transfers,
       count(*) FILTER (WHERE action_taken = 'ROLLBACK') AS n_rollback,
       CAST(sum(gateway_amount) AS DECIMAL(25,2)) AS gateway_amount_sum,
       CAST(sum(internal_amount) AS DECIMAL(25,2)) AS internal_amount_sum
FROM reconciliation GROUP BY 1, 2
"""

GATEWAY_HEALTH_SQL = """
SELECT gateway_id, count(*) AS n_logs,
       count(*) FILTER (WHERE processed_flag = false) AS n_unprocessed,
       count(*) FILTER (WHERE processed_flag IS NULL) AS n_flag_null,
       count(*) FILTER (WHERE gtw_txn_id IS NULL) AS n_no_id,
       count(*) FILTER (WHERE gtw_txn_id IS NOT NULL AND gtw_txn_id NOT IN (SELECT gtw_txn_id FROM gateway_txn))
         AS n_orphan,
       count(DISTINCT gtw_txn_id) AS n_ids,
       count(gtw_txn_id) - count(DISTINCT gtw_txn_id) AS n_repeat,
       CAST(sum(amount) AS DECIMAL(25,2)) AS amount_sum
FROM gateway_logs GROUP BY gateway_id
"""

PENDING_BACKLOG_SQL = """
SELECT gateway_id, CAST(log_timestamp AS DATE) AS day,
       count(*) FILTER (WHERE processed_flag = false) AS n_pending,
       count(*) FILTER (WHERE processed_flag IS NULL) AS n_stuck,
       count(*) FILTER (WHERE processed_flag = false AND (gtw_txn_id IS NULL OR
                        gtw_txn_id NOT IN (SELECT gtw_txn_id FROM gateway_txn))) AS n_unmatched,
       min(log_timestamp) AS oldest,
       CAST(sum(amount) FILTER (WHERE processed_flag = false) AS DECIMAL(25,2)) AS amount_sum
FROM gateway_logs WHERE processed_flag IS NULL OR processed_flag = false GROUP BY 1, 2
"""

REPEATED_VERDICTS_SQL = """
SELECT gtw_txn_id, count(*) AS n_verdicts, min(recon_id) AS first_recon_id, max(recon_id) AS last_recon_id,
       count(DISTINCT result) AS n_results, min(created_at) AS first_at, max(created_at) AS last_at
FROM reconciliation WHERE gtw_txn_id IS NOT NULL GROUP BY gtw_txn_id HAVING count(*) >= 2
"""

LEDGER_NET_BY_ACCOUNT_SQL = """
SELECT account_id,
       CAST(sum(CASE WHEN entry_type = 'CREDIT' THEN amount ELSE 0 END) AS DECIMAL(25,2)) AS credits,
       CAST(sum(CASE WHEN entry_type = 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(25,2)) AS debits,
       CAST(sum(CASE WHEN entry_type = 'CREDIT' THEN amount ELSE -amount END) AS DECIMAL(25,2)) AS net,
       count(*) AS n_entries
FROM transaction_log WHERE status = 'SUCCESS' GROUP BY account_id
"""
