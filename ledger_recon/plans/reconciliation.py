"""Reconciliation jobs over a folder of tables: the verdicts and the effects they call for.

Each job takes a session and the folder holding the tables as Parquet, and
returns a lazy DataFrame. Reference SQL for DuckDB sits beside the jobs whose
result plain SQL can state; the tests compare the two.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledger_recon.operators import reconcile as rc
from ledger_recon.operators import remediate as rm
from ledger_recon.session import DEFAULT_AS_OF, stored
from ledger_recon.sources.tables import Tables


def _verdicts(t: Tables, as_of: datetime) -> DataFrame:
    return rc.verdict_rows(t.gateway_logs, t.gateway_txn, t.accounts, t.transaction_log, t.reconciliation, as_of)


def enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending logs with transfer time, sender and sender balance: the input of every run."""
    t = Tables(spark, data_dir)
    return rc.enrich_logs(t.gateway_logs, t.gateway_txn, t.accounts)


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit and credit totals and entry count per transfer over the whole ledger."""
    return rc.ledger_totals(Tables(spark, data_dir).transaction_log)


def log_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of each pending log by creation and by arrival over the whole batch."""
    t = Tables(spark, data_dir)
    batch = rc.enrich_logs(t.gateway_logs, t.gateway_txn, t.accounts)
    return rc.with_sequences(batch).select("log_id", "gtw_txn_id", "expected_seq", "actual_seq", "is_out_of_order")


def large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending logs large in absolute terms and relative to the sender's balance."""
    t = Tables(spark, data_dir)
    batch = rc.enrich_logs(t.gateway_logs, t.gateway_txn, t.accounts)
    return batch.where(rc.large_flag()).select("log_id", "gtw_txn_id", "amount", "sender_account_id", "sender_balance")


def reconcile_verdicts(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One verdict per pending gateway-reported transfer that has none yet."""
    return _verdicts(Tables(spark, data_dir), as_of).select(*rc.VERDICT_COLUMNS)


def dedupe_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gateway log per exact transfer id, the earliest arrival, with the group size."""
    return rc.first_per_transaction(Tables(spark, data_dir).gateway_logs, count_as="n_logs")


def rollback_entries(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ledger rows of the transfers whose new verdict calls for a rollback."""
    t = Tables(spark, data_dir)
    return rm.rollback_entries(t.transaction_log, _verdicts(t, as_of))


def reversal_deltas(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Net balance change per account that the rollbacks require."""
    t = Tables(spark, data_dir)
    return rm.reversal_deltas(rm.rollback_entries(t.transaction_log, _verdicts(t, as_of)))


def rollback_balances(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, on_overdraft: str = "report"
) -> DataFrame:
    """Every account's balance after the rollbacks, overdrafts flagged; written as a new snapshot."""
    t = Tables(spark, data_dir)
    deltas = rm.reversal_deltas(rm.rollback_entries(t.transaction_log, _verdicts(t, as_of)))
    return stored(rm.apply_deltas(t.accounts, deltas, on_overdraft), "snapshots/balances")


def overdraft_report(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accounts the rollbacks would overdraw, with the shortfall."""
    return rm.overdraft_report(rollback_balances(spark, data_dir, as_of, "report"))


def rollback_status(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Transfers with the newly rolled-back ones set to ROLLEDBACK; written as a new snapshot."""
    t = Tables(spark, data_dir)
    return stored(rm.mark_rolled_back(t.gateway_txn, _verdicts(t, as_of), as_of), "snapshots/gateway_txn")


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway logs with every log of the batch marked processed; written as a new snapshot."""
    t = Tables(spark, data_dir)
    batch = rc.enrich_logs(t.gateway_logs, t.gateway_txn, t.accounts)
    return stored(rm.mark_processed(t.gateway_logs, batch), "snapshots/gateway_logs").select(
        "log_id", "gtw_txn_id", "processed_flag"
    )


def large_audit(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Audit rows for the new LARGE_TRANSACTION verdicts, written for the audit table."""
    t = Tables(spark, data_dir)
    return stored(rm.large_audit(_verdicts(t, as_of), as_of), "appends/large_transaction_audit")


def append_verdicts(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The stored verdict table with the new verdicts, which are written with fresh ids."""
    t = Tables(spark, data_dir)
    prior = t.reconciliation
    new = stored(rm.append_verdicts(prior, _verdicts(t, as_of)).select(*rm.STORED_VERDICT_COLUMNS), "appends/reconciliation")
    return prior.select(*rm.STORED_VERDICT_COLUMNS).unionByName(new)


AS_OF_SQL = "TIMESTAMPTZ '2026-05-08 00:00:00+00'"

ENRICH_LOGS_SQL = """
SELECT l.log_id, l.gtw_txn_id, l.gateway_id, l.amount, l.status, l.log_timestamp,
       t.created_at, t.sender_account_id, a.balance AS sender_balance
FROM gateway_logs l
JOIN gateway_txn t ON l.gtw_txn_id = t.gtw_txn_id
JOIN accounts a ON a.account_id = t.sender_account_id
WHERE l.processed_flag = false
"""

LEDGER_TOTALS_SQL = """
SELECT gtw_txn_id,
       CAST(sum(CASE WHEN entry_type = 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(15,2)) AS debit,
       CAST(sum(CASE WHEN entry_type = 'CREDIT' THEN amount ELSE 0 END) AS DECIMAL(15,2)) AS credit,
       count(*) AS n_entries
FROM transaction_log GROUP BY gtw_txn_id
"""

LOG_SEQUENCE_SQL = f"""
WITH batch AS ({ENRICH_LOGS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY created_at NULLS FIRST, log_id) AS expected_seq,
            row_number() OVER (ORDER BY log_timestamp NULLS FIRST, log_id) AS actual_seq
  FROM batch)
SELECT log_id, gtw_txn_id, expected_seq, actual_seq, expected_seq <> actual_seq AS is_out_of_order FROM ranked
"""

LARGE_TRANSACTIONS_SQL = f"""
SELECT log_id, gtw_txn_id, amount, sender_account_id, sender_balance
FROM ({ENRICH_LOGS_SQL}) b
WHERE amount >= 20000.00 AND amount >= 0.8 * sender_balance
"""

VERDICT_ROWS_SQL = f"""
WITH batch AS ({ENRICH_LOGS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY created_at NULLS FIRST, log_id) AS expected_seq,
            row_number() OVER (ORDER BY log_timestamp NULLS FIRST, log_id) AS actual_seq
  FROM batch),
flagged AS (
  SELECT *, expected_seq <> actual_seq AS is_out_of_order,
         coalesce(amount >= 20000.00 AND amount >= 0.8 * sender_balance, false) AS is_large
  FROM ranked
  WHERE gtw_txn_id NOT IN (SELECT gtw_txn_id FROM reconciliation WHERE gtw_txn_id IS NOT NULL)),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gtw_txn_id ORDER BY log_timestamp NULLS FIRST, log_id) AS rn
    FROM flagged) WHERE rn = 1),
totals AS ({LEDGER_TOTALS_SQL}),
judged AS (
  SELECT f.*, t.debit, t.credit,
    CASE WHEN is_out_of_order THEN 'OUT_OF_ORDER' WHEN is_large THEN 'LARGE_TRANSACTION'
         WHEN t.debit IS NULL THEN 'MISSING_INTERNAL'
         WHEN t.debit = f.amount AND t.credit = f.amount THEN 'MATCH'
         WHEN t.debit <> t.credit THEN 'MISMATCH' ELSE 'AMOUNT_MISMATCH' END AS result
  FROM firsts f LEFT JOIN totals t USING (gtw_txn_id))
SELECT gtw_txn_id, log_id, status AS gateway_status,
  CASE WHEN debit IS NULL THEN 'MISSING' WHEN debit = credit THEN 'SUCCESS' ELSE 'FAILED' END AS internal_status,
  amount AS gateway_amount, CAST(coalesce(credit, 0) AS DECIMAL(15,2)) AS internal_amount, debit, credit,
  is_out_of_order, is_large, result,
  CASE WHEN result IN ('MISMATCH', 'AMOUNT_MISMATCH', 'MISSING_INTERNAL') THEN 'ROLLBACK' ELSE 'NONE' END
    AS action_taken,
  {AS_OF_SQL} AS created_at, log_timestamp
FROM judged
"""

RECONCILE_VERDICTS_SQL = f"""
SELECT gtw_txn_id, log_id, gateway_status, internal_status, gateway_amount, internal_amount, debit, credit,
       is_out_of_order, is_large, result, action_taken, created_at
FROM ({VERDICT_ROWS_SQL}) v
"""

DEDUPE_LOGS_SQL = """
SELECT log_id, gtw_txn_id, gateway_id, amount, status, log_timestamp, processed_flag, n_logs FROM (
  SELECT *, row_number() OVER (PARTITION BY gtw_txn_id ORDER BY log_timestamp NULLS FIRST, log_id) AS rn,
         count(*) OVER (PARTITION BY gtw_txn_id) AS n_logs
  FROM gateway_logs WHERE gtw_txn_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT log_id, gtw_txn_id, gateway_id, amount, status, log_timestamp, processed_flag, 1 AS n_logs
FROM gateway_logs WHERE gtw_txn_id IS NULL
"""

ROLLBACK_ENTRIES_SQL = f"""
SELECT * FROM transaction_log
WHERE gtw_txn_id IN (SELECT gtw_txn_id FROM ({VERDICT_ROWS_SQL}) v WHERE action_taken = 'ROLLBACK')
"""

REVERSAL_DELTAS_SQL = f"""
SELECT account_id,
       CAST(sum(CASE WHEN entry_type = 'DEBIT' THEN amount ELSE -amount END) AS DECIMAL(15,2)) AS delta,
       count(*) AS n_entries
FROM ({ROLLBACK_ENTRIES_SQL}) e GROUP BY account_id
"""

ROLLBACK_BALANCES_SQL = f"""
SELECT a.account_id, a.balance AS old_balance, CAST(coalesce(d.delta, 0) AS DECIMAL(15,2)) AS delta,
       CAST(a.balance + coalesce(d.delta, 0) AS DECIMAL(15,2)) AS balance,
       a.balance + coalesce(d.delta, 0) < 0 AS is_overdrawn
FROM accounts a LEFT JOIN ({REVERSAL_DELTAS_SQL}) d USING (account_id)
"""

OVERDRAFT_REPORT_SQL = f"""
SELECT account_id, old_balance, delta, balance, CAST(-balance AS DECIMAL(15,2)) AS shortfall
FROM ({ROLLBACK_BALANCES_SQL}) b WHERE is_overdrawn
"""

ROLLBACK_STATUS_SQL = f"""
WITH r AS (SELECT DISTINCT gtw_txn_id FROM ({VERDICT_ROWS_SQL}) v WHERE action_taken = 'ROLLBACK')
SELECT t.gtw_txn_id, t.idempotency_key, t.gateway_id, t.sender_account_id, t.receiver_account_id, t.amount,
       CASE WHEN r.gtw_txn_id IS NOT NULL THEN 'ROLLEDBACK' ELSE t.status END AS status,
       t.created_at,
       CASE WHEN r.gtw_txn_id IS NOT NULL THEN {AS_OF_SQL} ELSE t.updated_at END AS updated_at
FROM gateway_txn t LEFT JOIN r ON t.gtw_txn_id = r.gtw_txn_id
"""

MARK_PROCESSED_SQL = f"""
SELECT l.log_id, l.gtw_txn_id,
       CASE WHEN b.log_id IS NOT NULL THEN true ELSE l.processed_flag END AS processed_flag
FROM gateway_logs l LEFT JOIN ({ENRICH_LOGS_SQL}) b ON l.log_id = b.log_id
"""

LARGE_AUDIT_SQL = f"""
SELECT row_number() OVER (ORDER BY log_id) AS audit_id, gtw_txn_id, gateway_amount AS amount,
       CAST(25000.00 AS DECIMAL(15,2)) AS threshold_limit, 'High value transaction flagged' AS remark,
       {AS_OF_SQL} AS created_at
FROM ({VERDICT_ROWS_SQL}) v WHERE result = 'LARGE_TRANSACTION'
"""

APPEND_VERDICTS_SQL = f"""
SELECT recon_id, gtw_txn_id, gateway_status, internal_status, gateway_amount, internal_amount, result,
       action_taken, created_at FROM reconciliation
UNION ALL
SELECT (SELECT coalesce(max(recon_id), 0) FROM reconciliation)
         + row_number() OVER (ORDER BY log_timestamp NULLS FIRST, log_id) AS recon_id,
       gtw_txn_id, gateway_status, internal_status, gateway_amount, internal_amount, result, action_taken,
       created_at
FROM ({VERDICT_ROWS_SQL}) v
"""
