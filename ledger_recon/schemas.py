"""Declared schemas, enumerations and column limits of the reconciliation tables.

Money is ``decimal(15,2)`` everywhere; sums widen to ``decimal(25,2)``. Every
timestamp is an instant, rendered in UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
MONEY_SUM = T.DecimalType(25, 2)


def _schema(fields: list[tuple[str, T.DataType, bool]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


L, S, TS, D, B = T.LongType(), T.StringType(), T.TimestampType(), T.DateType(), T.BooleanType()

BANK = _schema([("bank_id", L, False), ("bank_code", S, False), ("bank_name", S, False)])
BRANCH = _schema([("branch_id", L, False), ("bank_id", L, False), ("ifsc", S, False), ("address", S, True)])
ACCOUNTS = _schema([
    ("account_id", L, False), ("cust_id", L, False), ("bank_id", L, False), ("branch_id", L, False),
    ("acc_no", S, False), ("balance", MONEY, False), ("account_type", S, False), ("dob", D, True),
    ("created_at", TS, True),
])
GATEWAY = _schema([("gateway_id", L, False), ("name", S, False), ("type", S, False)])
GATEWAY_TXN = _schema([
    ("gtw_txn_id", S, False), ("idempotency_key", S, False), ("gateway_id", L, False),
    ("sender_account_id", L, False), ("receiver_account_id", L, False), ("amount", MONEY, False),
    ("status", S, False), ("created_at", TS, True), ("updated_at", TS, True),
])
TRANSACTION_LOG = _schema([
    ("txn_id", L, False), ("gtw_txn_id", S, False), ("account_id", L, False), ("entry_type", S, False),
    ("amount", MONEY, False), ("status", S, False), ("created_at", TS, True),
])
GATEWAY_LOGS = _schema([
    ("log_id", L, False), ("gtw_txn_id", S, True), ("gateway_id", L, True), ("amount", MONEY, True),
    ("status", S, False), ("log_timestamp", TS, True), ("processed_flag", B, True),
])
RECONCILIATION = _schema([
    ("recon_id", L, False), ("gtw_txn_id", S, True), ("gateway_status", S, True),
    ("internal_status", S, True), ("gateway_amount", MONEY, True), ("internal_amount", MONEY, True),
    ("result", S, True), ("action_taken", S, True), ("created_at", TS, True),
])
RECONCILIATION_JOBS = _schema([
    ("job_id", L, False), ("status", S, False), ("message", S, True), ("created_at", TS, True),
    ("completed_at", TS, True),
])
LARGE_TRANSACTION_AUDIT = _schema([
    ("audit_id", L, False), ("gtw_txn_id", S, True), ("amount", MONEY, True),
    ("threshold_limit", MONEY, True), ("remark", S, True), ("created_at", TS, True),
])
TRANSFER_REQUESTS = _schema([
    ("request_id", L, False), ("idempotency_key", S, False), ("ts", TS, False), ("sender", S, True),
    ("receiver", S, True), ("amount", S, True), ("txn_type", S, True), ("outcome", S, True),
])

TABLES: dict[str, T.StructType] = {
    "bank": BANK,
    "branch": BRANCH,
    "accounts": ACCOUNTS,
    "gateway": GATEWAY,
    "gateway_txn": GATEWAY_TXN,
    "transaction_log": TRANSACTION_LOG,
    "gateway_logs": GATEWAY_LOGS,
    "reconciliation": RECONCILIATION,
    "reconciliation_jobs": RECONCILIATION_JOBS,
    "transfer_requests": TRANSFER_REQUESTS,
}

# The ten tables that backups and data checks cover, in dependency order.
CORE_TABLES = list(TABLES)

# Allowed values of the enumerated columns.
ACCOUNT_TYPES = ["SAVINGS", "CURRENT"]
GATEWAY_TYPES = ["UPI", "NET_BANKING", "BANK_TRANSFER"]
TRANSFER_STATUSES = ["INITIATED", "PENDING", "SUCCESS", "FAILED", "ROLLEDBACK"]
ENTRY_TYPES = ["DEBIT", "CREDIT"]
ENTRY_STATUSES = ["SUCCESS", "FAILED", "PENDING"]
RESULTS = [
    "MATCH", "MISMATCH", "MISSING_INTERNAL", "MISSING_GATEWAY", "AMOUNT_MISMATCH", "OUT_OF_ORDER",
    "LARGE_TRANSACTION",
]
JOB_STATUSES = ["RUNNING", "SUCCESS", "FAILED"]

# (table, column) -> allowed values.
DOMAINS: dict[tuple[str, str], list[str]] = {
    ("accounts", "account_type"): ACCOUNT_TYPES,
    ("gateway", "type"): GATEWAY_TYPES,
    ("gateway_txn", "status"): TRANSFER_STATUSES,
    ("transaction_log", "entry_type"): ENTRY_TYPES,
    ("transaction_log", "status"): ENTRY_STATUSES,
    ("gateway_logs", "status"): ENTRY_STATUSES,
    ("reconciliation", "result"): RESULTS,
    ("reconciliation_jobs", "status"): JOB_STATUSES,
}

# (table, column) -> maximum length in characters.
LENGTHS: dict[tuple[str, str], int] = {
    ("bank", "bank_code"): 20,
    ("bank", "bank_name"): 100,
    ("branch", "ifsc"): 20,
    ("branch", "address"): 255,
    ("accounts", "acc_no"): 30,
    ("gateway", "name"): 100,
    ("gateway_txn", "gtw_txn_id"): 50,
    ("gateway_txn", "idempotency_key"): 100,
    ("transaction_log", "gtw_txn_id"): 50,
    ("gateway_logs", "gtw_txn_id"): 50,
    ("reconciliation", "gtw_txn_id"): 50,
    ("reconciliation", "gateway_status"): 100,
    ("reconciliation", "internal_status"): 100,
    ("reconciliation", "action_taken"): 100,
    ("large_transaction_audit", "gtw_txn_id"): 50,
}

# Columns that must not be null, per table.
NOT_NULL: dict[str, list[str]] = {
    "bank": ["bank_id", "bank_code", "bank_name"],
    "branch": ["branch_id", "bank_id", "ifsc"],
    "accounts": ["account_id", "cust_id", "bank_id", "branch_id", "acc_no", "balance", "account_type"],
    "gateway": ["gateway_id", "name", "type"],
    "gateway_txn": [
        "gtw_txn_id", "idempotency_key", "gateway_id", "sender_account_id", "receiver_account_id",
        "amount", "status",
    ],
    "transaction_log": ["txn_id", "gtw_txn_id", "account_id", "entry_type", "amount", "status"],
    "gateway_logs": ["log_id", "status"],
    "reconciliation": ["recon_id"],
    "reconciliation_jobs": ["job_id", "status"],
    "transfer_requests": ["request_id", "idempotency_key", "ts"],
}

# Primary and unique keys.
KEYS: list[tuple[str, str]] = [
    ("bank", "bank_id"), ("bank", "bank_code"), ("branch", "branch_id"), ("branch", "ifsc"),
    ("accounts", "account_id"), ("accounts", "acc_no"), ("gateway", "gateway_id"),
    ("gateway_txn", "gtw_txn_id"), ("gateway_txn", "idempotency_key"), ("transaction_log", "txn_id"),
    ("gateway_logs", "log_id"), ("reconciliation", "recon_id"), ("reconciliation_jobs", "job_id"),
    ("transfer_requests", "request_id"),
]

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("branch", "bank_id", "bank", "bank_id"),
    ("accounts", "bank_id", "bank", "bank_id"),
    ("accounts", "branch_id", "branch", "branch_id"),
    ("gateway_txn", "gateway_id", "gateway", "gateway_id"),
    ("gateway_txn", "sender_account_id", "accounts", "account_id"),
    ("gateway_txn", "receiver_account_id", "accounts", "account_id"),
    ("transaction_log", "account_id", "accounts", "account_id"),
    ("transaction_log", "gtw_txn_id", "gateway_txn", "gtw_txn_id"),
]

# Range checks: (table, column, predicate as SQL that a valid value satisfies).
RANGES: list[tuple[str, str, str]] = [
    ("accounts", "balance", "balance >= 0"),
    ("gateway_txn", "amount", "amount > 0"),
    ("transaction_log", "amount", "amount > 0"),
]


def first_column(table: str) -> str:
    return TABLES[table].fieldNames()[0]
