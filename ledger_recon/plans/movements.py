"""Reports on how money moved, over a folder of tables, each with reference SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_recon.operators import movements
from ledger_recon.session import stored
from ledger_recon.sources.tables import Tables


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's postings and reversals in time order, ending at its current balance."""
    t = Tables(spark, data_dir)
    return movements.account_statements(t.transaction_log, t.gateway_txn, t.accounts)


def interbank_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What pairs of banks owe each other at the end of each day."""
    t = Tables(spark, data_dir)
    return movements.interbank_settlement(t.gateway_txn, t.accounts)


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that stay below the large limit one by one but not together."""
    t = Tables(spark, data_dir)
    return movements.split_payments(t.gateway_txn, t.accounts)


def circular_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money that returns to its sender within a week, straight back or by way of a third account."""
    return movements.circular_payments(Tables(spark, data_dir).gateway_txn)


def match_unidentified_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer behind each gateway log whose id is missing or unknown."""
    t = Tables(spark, data_dir)
    return movements.match_unidentified_logs(t.gateway_logs, t.gateway_txn)


def recheck_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored verdicts that the ledger contradicts today."""
    t = Tables(spark, data_dir)
    return movements.recheck_verdicts(t.reconciliation, t.transaction_log)


def payment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transfer for dashboards, written where they can read it."""
    t = Tables(spark, data_dir)
    facts = movements.payment_facts(t.gateway_txn, t.accounts, t.gateway, t.gateway_logs, t.transaction_log, t.reconciliation)
    return stored(facts, "payment_facts")


def ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entries that the ledger lacks, or has too many of."""
    t = Tables(spark, data_dir)
    return movements.ledger_corrections(t.transaction_log, t.gateway_txn)


PAYMENT_FACTS_SQL = """
WITH banks AS (SELECT account_id, min(bank_id) AS bank_id FROM accounts GROUP BY 1),
types AS (SELECT gateway_id, min(type) AS gateway_type FROM gateway GROUP BY 1),
reports AS (SELECT gtw_txn_id, count(*) AS n_logs, min(log_timestamp) AS first_log_at FROM gateway_logs GROUP BY 1),
booked AS (
  SELECT gtw_txn_id, CAST(sum(CASE WHEN entry_type = 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(15,2)) AS debit,
         CAST(sum(CASE WHEN entry_type = 'CREDIT' THEN amount ELSE 0 END) AS DECIMAL(15,2)) AS credit
  FROM transaction_log GROUP BY 1),
verdicts AS (
  SELECT *, count(*) OVER (PARTITION BY gtw_txn_id) AS n_verdicts FROM reconciliation
  QUALIFY row_number() OVER (PARTITION BY gtw_txn_id ORDER BY recon_id DESC) = 1)
SELECT t.gtw_txn_id, t.created_at, t.status, t.amount, gateway_type, s.bank_id AS sender_bank_id, r.bank_id AS receiver_bank_id,
       coalesce(n_logs, 0) AS n_logs, first_log_at, date_diff('second', t.created_at, first_log_at) AS delay_s, debit, credit,
       coalesce(n_verdicts, 0) AS n_verdicts, result, action_taken
FROM gateway_txn t
LEFT JOIN types y ON y.gateway_id = t.gateway_id
LEFT JOIN banks s ON s.account_id = t.sender_account_id
LEFT JOIN banks r ON r.account_id = t.receiver_account_id
LEFT JOIN reports l ON l.gtw_txn_id = t.gtw_txn_id
LEFT JOIN booked b ON b.gtw_txn_id = t.gtw_txn_id
LEFT JOIN verdicts v ON v.gtw_txn_id = t.gtw_txn_id
"""

LEDGER_CORRECTIONS_SQL = """
WITH sides AS (
  SELECT gtw_txn_id, account_id, 0 AS expected, CASE entry_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount ELSE 0 END AS booked
  FROM transaction_log
  UNION ALL SELECT gtw_txn_id, sender_account_id, -amount, 0 FROM gateway_txn WHERE status = 'SUCCESS'
  UNION ALL SELECT gtw_txn_id, receiver_account_id, amount, 0 FROM gateway_txn WHERE status = 'SUCCESS'),
sums AS (
  SELECT gtw_txn_id, account_id, CAST(sum(expected) AS DECIMAL(15,2)) AS expected, CAST(sum(booked) AS DECIMAL(15,2)) AS booked
  FROM sides GROUP BY 1, 2)
SELECT gtw_txn_id, account_id, (SELECT max(status) FROM gateway_txn t WHERE t.gtw_txn_id = s.gtw_txn_id) AS transfer_status,
       expected, booked, CASE WHEN expected > booked THEN 'CREDIT' ELSE 'DEBIT' END AS entry_type,
       CAST(abs(expected - booked) AS DECIMAL(15,2)) AS amount
FROM sums s WHERE expected <> booked
"""

ACCOUNT_STATEMENTS_SQL = """
WITH posted AS (
  SELECT account_id, txn_id, gtw_txn_id, created_at AS moved_at,
         CASE entry_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount ELSE 0 END AS change
  FROM transaction_log WHERE account_id IN (SELECT account_id FROM accounts)),
undone AS (SELECT gtw_txn_id, max(updated_at) AS undone_at FROM gateway_txn WHERE status = 'ROLLEDBACK' GROUP BY 1),
moves AS (
  SELECT *, 'POSTING' AS kind FROM posted
  UNION ALL
  SELECT account_id, txn_id, gtw_txn_id, undone_at, -change, 'REVERSAL' FROM posted JOIN undone USING (gtw_txn_id)),
placed AS (
  SELECT *, row_number() OVER w AS position, sum(change) OVER w AS moved, sum(change) OVER (PARTITION BY account_id) AS moved_all
  FROM moves
  WINDOW w AS (PARTITION BY account_id ORDER BY moved_at NULLS FIRST, kind, txn_id NULLS FIRST, gtw_txn_id NULLS FIRST,
               change NULLS FIRST ROWS UNBOUNDED PRECEDING))
SELECT account_id, position, txn_id, kind, gtw_txn_id, moved_at, change, balance - moved_all + moved AS balance_after
FROM placed JOIN accounts USING (account_id)
"""

INTERBANK_SETTLEMENT_SQL = """
WITH t AS (
  SELECT CAST(x.created_at AT TIME ZONE 'UTC' AS DATE) AS day, s.bank_id AS s, r.bank_id AS r, x.amount
  FROM gateway_txn x JOIN accounts s ON s.account_id = sender_account_id JOIN accounts r ON r.account_id = receiver_account_id
  WHERE x.status = 'SUCCESS' AND s.bank_id <> r.bank_id),
p AS (
  SELECT day, least(s, r) AS bank_a, greatest(s, r) AS bank_b, coalesce(sum(amount) FILTER (s < r), 0) AS a_to_b,
         coalesce(sum(amount) FILTER (s > r), 0) AS b_to_a, count(*) AS n_transfers
  FROM t GROUP BY 1, 2, 3)
SELECT *, CASE WHEN a_to_b > b_to_a THEN bank_a WHEN a_to_b < b_to_a THEN bank_b END AS payer, abs(a_to_b - b_to_a) AS net_amount
FROM p
"""

SPLIT_PAYMENTS_SQL = """
WITH p AS (
  SELECT gtw_txn_id, sender_account_id, t.created_at, amount, balance AS sender_balance
  FROM gateway_txn t JOIN accounts a ON a.account_id = sender_account_id
  WHERE t.status = 'SUCCESS' AND amount < 20000 AND t.created_at IS NOT NULL),
w AS (
  SELECT *, count(*) OVER r AS n_payments, sum(amount) OVER r AS total_amount FROM p
  WINDOW r AS (PARTITION BY sender_account_id ORDER BY created_at
               RANGE BETWEEN INTERVAL '86399.999999 seconds' PRECEDING AND CURRENT ROW))
SELECT gtw_txn_id, sender_account_id, created_at, amount, n_payments, total_amount, sender_balance
FROM w WHERE total_amount >= 20000 AND total_amount >= 0.8 * sender_balance
"""

CIRCULAR_PAYMENTS_SQL = """
WITH p AS (
  SELECT gtw_txn_id AS id, sender_account_id AS s, receiver_account_id AS r, created_at AS at, amount FROM gateway_txn
  WHERE status = 'SUCCESS' AND created_at IS NOT NULL AND sender_account_id <> receiver_account_id)
SELECT x.id AS first_id, y.id AS second_id, NULL AS third_id, x.s AS account_id, x.at AS started_at, y.at AS returned_at,
       least(x.amount, y.amount) AS ring_amount
FROM p x JOIN p y ON y.s = x.r AND y.r = x.s AND y.at > x.at AND y.at <= x.at + INTERVAL 168 HOUR
UNION ALL
SELECT x.id, y.id, z.id, x.s, x.at, z.at, least(x.amount, y.amount, z.amount)
FROM p x JOIN p y ON y.s = x.r AND y.at > x.at AND y.at <= x.at + INTERVAL 168 HOUR
JOIN p z ON z.s = y.r AND z.r = x.s AND z.at > y.at AND z.at <= x.at + INTERVAL 168 HOUR
"""

MATCH_UNIDENTIFIED_LOGS_SQL = """
WITH l AS (SELECT * FROM gateway_logs g WHERE NOT EXISTS (SELECT 1 FROM gateway_txn t WHERE t.gtw_txn_id = g.gtw_txn_id)),
t AS (SELECT * FROM gateway_txn x WHERE NOT EXISTS (SELECT 1 FROM gateway_logs g WHERE g.gtw_txn_id = x.gtw_txn_id)),
c AS (
  SELECT l.log_id, t.gtw_txn_id, count(*) OVER (PARTITION BY l.log_id) AS n, count(*) OVER (PARTITION BY t.gtw_txn_id) AS m
  FROM l JOIN t ON l.gateway_id = t.gateway_id AND l.amount = t.amount
       AND l.log_timestamp BETWEEN t.created_at AND t.created_at + INTERVAL 1 HOUR)
SELECT log_id, l.gtw_txn_id AS reported_id, gateway_id, amount, log_timestamp,
       (SELECT count(*) FROM c WHERE c.log_id = l.log_id) AS n_candidates,
       (SELECT max(gtw_txn_id) FROM c WHERE c.log_id = l.log_id AND n = 1 AND m = 1) AS matched_id
FROM l
"""

RECHECK_VERDICTS_SQL = """
WITH s AS (
  SELECT gtw_txn_id, coalesce(sum(amount) FILTER (entry_type = 'DEBIT'), 0) AS debit,
         coalesce(sum(amount) FILTER (entry_type = 'CREDIT'), 0) AS credit
  FROM transaction_log GROUP BY 1),
j AS (
  SELECT r.*, debit, credit,
         CASE WHEN debit IS NULL THEN 'MISSING_INTERNAL' WHEN debit = gateway_amount AND credit = gateway_amount THEN 'MATCH'
              WHEN debit <> credit THEN 'MISMATCH' ELSE 'AMOUNT_MISMATCH' END AS ledger_result
  FROM reconciliation r LEFT JOIN s ON s.gtw_txn_id = r.gtw_txn_id)
SELECT recon_id, gtw_txn_id, result, ledger_result, action_taken, gateway_amount, debit, credit
FROM j
WHERE result IS DISTINCT FROM 'MISSING_GATEWAY'
  AND CASE WHEN result IN ('OUT_OF_ORDER', 'LARGE_TRANSACTION') THEN ledger_result <> 'MATCH'
           ELSE result IS DISTINCT FROM ledger_result END
"""
