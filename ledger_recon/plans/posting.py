"""Posting jobs over a folder of tables: turn raw transfer requests into transfers.

``post_requests`` posts to a store, whose later runs and postings build on it. The other jobs each
return one part of a posting of all of ``transfer_requests`` against the base tables.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon.functions.columns import final_status, transaction_id
from ledger_recon.operators import posting as po
from ledger_recon.plans.store import Store
from ledger_recon.session import DEFAULT_AS_OF, run_dir, stored
from ledger_recon.sources.tables import Tables


# What a posting commits.
POSTED = ["gateway_txn", "transaction_log", "gateway_logs", "balance_changes", "settled_requests"]


def _posting(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> po.Posting:
    t = Tables(spark, data_dir)
    return po.post_transfers(t.transfer_requests, t.accounts, t.gateway, t.gateway_txn, t.transaction_log, t.gateway_logs, as_of)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account ids and amounts of every transfer request."""
    return po.parse_requests(Tables(spark, data_dir).transfer_requests)


def route_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gateway chosen for each transfer type."""
    return po.route_gateway(Tables(spark, data_dir).gateway)


def validate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's first failed rule, and its gateway."""
    t = Tables(spark, data_dir)
    v = po.validate_transfers(po.parse_requests(t.transfer_requests), t.accounts, t.gateway)
    return v.select("request_id", "reject_reason", "gateway_id")


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per idempotency key not used by a stored transfer."""
    t = Tables(spark, data_dir)
    return po.dedupe_requests(t.transfer_requests, t.gateway_txn)


def admit_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance admission of the candidate requests, per sender in time order."""
    return po.admit_transfers(_posting(spark, data_dir).candidates, Tables(spark, data_dir).accounts)


def transfer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable transfer ids derived from idempotency keys."""
    return po.transfer_ids(Tables(spark, data_dir).transfer_requests)


def post_requests(store: Store, requests: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Post the ``requests`` that the store has not settled yet, and return the new transfers.

    Transfers, ledger pairs, gateway logs, balance changes and rejects are committed together, with a note on
    each request. So a repeat posts nothing, also after a stop midway, and a rejected request stays rejected.
    ``as_of`` is the arrival time of the gateway logs, by default the current time.
    """
    as_of = as_of or datetime.now(timezone.utc)
    spark = store.spark
    for attempt in store.attempts():
        with attempt:
            name = uuid.uuid4().hex[:12]
            out = f"{store.root}/postings/{name}"
            fresh = requests.join(store.facts("settled_requests").select("request_id"), "request_id", "left_anti")
            posting = po.post_transfers(
                fresh, store.table("accounts"), store.table("gateway"), store.table("gateway_txn"),
                store.last_id("transaction_log"), store.last_id("gateway_logs"), as_of,
            )
            posting.transfers.select(*po.TRANSFER_COLUMNS).write.parquet(f"{out}/gateway_txn")
            # Every other output follows from the written transfers.
            posting.transfers = spark.read.parquet(f"{out}/gateway_txn")
            posting.ledger.write.parquet(f"{out}/transaction_log")
            posting.logs.write.parquet(f"{out}/gateway_logs")
            posting.balances.write.parquet(f"{out}/balances")
            spark.read.parquet(f"{out}/balances").where("delta != 0").select("account_id", "delta").write.parquet(f"{out}/balance_changes")
            admitted = posting.candidates.join(posting.admission.where("admitted"), "request_id", "left_semi").select(
                "request_id", transaction_id("idempotency_key").alias("gtw_txn_id"), final_status("outcome").alias("status")
            )
            days = fresh.groupBy("request_id").agg(F.min(F.to_date("ts")).alias("day"))
            admitted.unionByName(posting.rejects, allowMissingColumns=True).join(days, "request_id").write.parquet(f"{out}/settled_requests")
            store.commit_folder(f"posting-{name}", out, POSTED)
    store.merge_commits()
    return spark.read.parquet(f"{out}/gateway_txn")


def post_transfers(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Post all stored requests to the tables kept under ``root`` (by default new ones), and return the new transfers."""
    store = Store(spark, data_dir, root or run_dir(spark, "store"))
    return post_requests(store, store.table("transfer_requests"), as_of)


def post_ledger(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ledger pairs a posting of all requests appends."""
    return _posting(spark, data_dir, as_of).ledger


def post_logs(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The gateway logs a posting of all requests appends."""
    return _posting(spark, data_dir, as_of).logs


def post_balances(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every account's balance after a posting of all requests; written as a new snapshot."""
    return stored(_posting(spark, data_dir, as_of).balances, "snapshots/balances")


ROUTE_GATEWAY_SQL = "SELECT type, min(gateway_id) AS gateway_id FROM gateway GROUP BY type"

PARSE_REQUESTS_SQL = r"""
WITH s AS (
  SELECT request_id, idempotency_key, ts, txn_type, outcome,
         regexp_replace(sender, '^\s+|\s+$', '', 'g') AS s_txt,
         regexp_replace(receiver, '^\s+|\s+$', '', 'g') AS r_txt,
         regexp_replace(amount, '^\s+|\s+$', '', 'g') AS a_txt
  FROM transfer_requests),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_txt, '[+-]?[0-9]+') THEN TRY_CAST(s_txt AS BIGINT) END AS sender_id,
    CASE WHEN regexp_full_match(r_txt, '[+-]?[0-9]+') THEN TRY_CAST(r_txt AS BIGINT) END AS receiver_id,
    CASE WHEN regexp_full_match(a_txt, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
         THEN round(TRY_CAST(a_txt AS DECIMAL(38,24)), 2) END AS amount_wide
  FROM s)
SELECT request_id, idempotency_key, ts, sender_id, receiver_id,
       CASE WHEN abs(amount_wide) < 10000000000000 THEN CAST(amount_wide AS DECIMAL(15,2)) END AS amount,
       txn_type, outcome,
       sender_id IS NOT NULL AND receiver_id IS NOT NULL
         AND abs(amount_wide) < 10000000000000 IS TRUE AS parse_ok
FROM p
"""

VALIDATE_TRANSFERS_SQL = f"""
WITH p AS ({PARSE_REQUESTS_SQL}),
r AS ({ROUTE_GATEWAY_SQL})
SELECT p.request_id,
  CASE WHEN NOT p.parse_ok THEN 'UNPARSEABLE'
       WHEN s.account_id IS NULL THEN 'NO_SENDER'
       WHEN rc.account_id IS NULL THEN 'NO_RECEIVER'
       WHEN p.sender_id = p.receiver_id THEN 'SAME_ACCOUNT'
       WHEN s.balance < p.amount THEN 'INSUFFICIENT_BALANCE'
       WHEN r.gateway_id IS NULL THEN 'INVALID_TYPE'
       WHEN p.amount <= 0 THEN 'NON_POSITIVE_AMOUNT' END AS reject_reason,
  r.gateway_id
FROM p
LEFT JOIN accounts s ON s.account_id = p.sender_id
LEFT JOIN accounts rc ON rc.account_id = p.receiver_id
LEFT JOIN r ON r.type = upper(rtrim(p.txn_type))
"""

DEDUPE_REQUESTS_SQL = """
SELECT request_id, idempotency_key, n_submissions FROM (
  SELECT request_id, idempotency_key, count(*) OVER (PARTITION BY idempotency_key) AS n_submissions,
         row_number() OVER (PARTITION BY idempotency_key ORDER BY ts, request_id) AS rn
  FROM transfer_requests)
WHERE rn = 1 AND idempotency_key NOT IN (SELECT idempotency_key FROM gateway_txn)
"""

TRANSFER_IDS_SQL = """
SELECT request_id, 'TXN_' || substr(sha256(idempotency_key), 1, 32) AS gtw_txn_id FROM transfer_requests
"""
