"""Verdicts: compare what the gateway reported with what the ledger holds.

The run reads the pending gateway logs, ranks them over the whole batch by
creation time and by arrival time, flags out-of-order and large payments,
totals the ledger per transfer and gives each new transfer one verdict.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.columns import (
    action_taken,
    internal_amount,
    internal_status,
    money,
    ts_literal,
)
from ledger_recon.operators.sequence import with_rank

# A payment is large when it is at least 20000.00 and at least 80% of the sender's balance.
LARGE_THRESHOLD = Decimal("20000.00")
LARGE_RATIO = Decimal("0.8")

LOG_COLUMNS = ["log_id", "gtw_txn_id", "gateway_id", "amount", "status", "log_timestamp"]
ENRICHED_COLUMNS = LOG_COLUMNS + ["created_at", "sender_account_id", "sender_balance"]
VERDICT_COLUMNS = [
    "gtw_txn_id", "log_id", "gateway_status", "internal_status", "gateway_amount", "internal_amount",
    "debit", "credit", "is_out_of_order", "is_large", "result", "action_taken", "created_at",
]


def unprocessed(logs: DataFrame) -> DataFrame:
    """Logs no run has used: flag false. A null flag is not selected."""
    return logs.where(F.col("processed_flag") == F.lit(False))


def enrich_logs(logs: DataFrame, txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pending logs with their transfer's creation time and sender, and the sender's balance.

    Inner joins: a log whose id names no transfer (exact text), or whose
    sender is no account, is not part of the batch and stays pending.
    """
    return enrich(unprocessed(logs), txns, accounts)


def enrich(logs: DataFrame, txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Logs joined to their transfer (exact id) and to the sender's account, whatever their flag."""
    pending = logs.select(*LOG_COLUMNS)
    transfers = txns.select("gtw_txn_id", "created_at", "sender_account_id")
    senders = accounts.select(
        F.col("account_id").alias("sender_account_id"), F.col("balance").alias("sender_balance")
    )
    return (
        pending.join(transfers, "gtw_txn_id", "inner")
        .join(senders, "sender_account_id", "inner")
        .select(*ENRICHED_COLUMNS)
    )


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Debit and credit totals and entry count per transfer; an absent side is 0.

    Rows of every status count. The aggregate is partial on the map side, so
    a transfer or account holding many rows does not load one task.
    """
    amount = F.col("amount")
    return ledger.groupBy("gtw_txn_id").agg(
        money(F.sum(F.when(F.col("entry_type") == "DEBIT", amount).otherwise(F.lit(0)))).alias("debit"),
        money(F.sum(F.when(F.col("entry_type") == "CREDIT", amount).otherwise(F.lit(0)))).alias("credit"),
        F.count(F.lit(1)).alias("n_entries"),
    )


def with_sequences(batch: DataFrame) -> DataFrame:
    """Add ``expected_seq`` (by transfer creation), ``actual_seq`` (by arrival) and the flag.

    Both ranks run over the whole batch, nulls first, ties broken by log id.
    A log is out of order when its two positions differ, so one late log also
    flags every log that overtook it.
    """
    ranked = with_rank(batch, ["created_at", "log_id"], "expected_seq")
    ranked = with_rank(ranked, ["log_timestamp", "log_id"], "actual_seq")
    return ranked.withColumn("is_out_of_order", F.col("expected_seq") != F.col("actual_seq"))


def large_flag(
    amount: str | Column = "amount",
    balance: str | Column = "sender_balance",
    threshold: Decimal = LARGE_THRESHOLD,
    ratio: Decimal = LARGE_RATIO,
) -> Column:
    """Amount at least ``threshold`` and at least ``ratio`` of the balance, in exact decimal.

    Both bounds are inclusive; a null amount or balance is never large.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    b = F.col(balance) if isinstance(balance, str) else balance
    return F.coalesce((a >= F.lit(threshold)) & (a >= F.lit(ratio) * b), F.lit(False))


def flag_large(df: DataFrame, threshold: Decimal = LARGE_THRESHOLD, ratio: Decimal = LARGE_RATIO) -> DataFrame:
    return df.withColumn("is_large", large_flag("amount", "sender_balance", threshold, ratio))


def exclude_reconciled(df: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Drop transfers that already have a stored verdict (anti join on the id).

    The stored verdicts are first cut down to the batch's transfer ids with a
    semi join, which adaptive execution broadcasts when the batch is small, so
    a run over a small batch does not shuffle the whole verdict history.
    """
    if prior is None:
        return df
    batch_ids = df.select("gtw_txn_id").where(F.col("gtw_txn_id").isNotNull()).distinct()
    seen = prior.select("gtw_txn_id").where(F.col("gtw_txn_id").isNotNull()).join(batch_ids, "gtw_txn_id", "left_semi")
    return df.join(seen, "gtw_txn_id", "left_anti")


def first_per_transaction(
    df: DataFrame, order: tuple[str, ...] = ("log_timestamp", "log_id"), count_as: str | None = None
) -> DataFrame:
    """Keep each transfer's first row by ``order`` (nulls first); rows without an id each stay.

    Written as an aggregate (``min_by`` over a struct) rather than a window, so
    a transfer reported very many times is reduced on the map side.
    ``count_as`` adds the number of rows of the group (1 for a row without id).
    """
    cols = df.columns
    key = F.struct(*[F.col(c) for c in order])
    per_row = F.when(F.col("gtw_txn_id").isNull(), F.col("log_id"))
    aggs = [F.min_by(F.struct(*[F.col(c).alias(c) for c in cols]), key).alias("__first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.withColumn("__solo", per_row).groupBy("gtw_txn_id", "__solo").agg(*aggs)
    return out.select("__first.*", *([count_as] if count_as else []))


def ledger_result(amount: Column) -> Column:
    """What the ledger's ``debit`` and ``credit`` say of a reported amount: no rows, a match, an unbalanced
    ledger, else a balanced ledger with a different or missing amount."""
    debit, credit = F.col("debit"), F.col("credit")
    return (
        F.when(debit.isNull(), "MISSING_INTERNAL")
        .when((debit == amount) & (credit == amount), "MATCH")
        .when(debit != credit, "MISMATCH")
        .otherwise("AMOUNT_MISMATCH")
    )


def classify(df: DataFrame) -> DataFrame:
    """The verdict, first true rule wins: out of order, large, else what the ledger says."""
    result = (
        F.when(F.col("is_out_of_order"), "OUT_OF_ORDER")
        .when(F.col("is_large"), "LARGE_TRANSACTION")
        .otherwise(ledger_result(F.col("amount")))
    )
    return df.withColumn("result", result)


def verdict_rows(
    logs: DataFrame,
    txns: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    prior: DataFrame | None = None,
    as_of: datetime | str | Column | None = None,
    threshold: Decimal = LARGE_THRESHOLD,
    ratio: Decimal = LARGE_RATIO,
    batch: DataFrame | None = None,
) -> DataFrame:
    """New verdicts with the verdict columns plus ``log_timestamp`` and ``actual_seq`` (arrival rank).

    ``batch`` replaces the enriched pending logs when the caller already has
    them (file reconciliation). Ranks are taken over the whole batch *before*
    already-verdicted transfers and repeated logs are removed.
    """
    if batch is None:
        batch = enrich_logs(logs, txns, accounts)
    ranked = flag_large(with_sequences(batch), threshold, ratio)
    fresh = first_per_transaction(exclude_reconciled(ranked, prior))
    return judge(fresh, ledger, as_of)


def judge(fresh: DataFrame, ledger: DataFrame, as_of: datetime | str | Column | None) -> DataFrame:
    """Match one log per transfer against the ledger totals and derive the verdict columns."""
    ids = fresh.select("gtw_txn_id").where(F.col("gtw_txn_id").isNotNull())
    # Only the ledger rows of this batch's transfers are totalled.
    totals = ledger_totals(ledger.join(ids, "gtw_txn_id", "left_semi")).drop("n_entries")
    joined = classify(fresh.join(totals, "gtw_txn_id", "left"))
    stamp = F.current_timestamp() if as_of is None else ts_literal(as_of)
    return joined.select(
        "gtw_txn_id",
        "log_id",
        F.col("status").alias("gateway_status"),
        internal_status().alias("internal_status"),
        F.col("amount").alias("gateway_amount"),
        internal_amount().alias("internal_amount"),
        "debit",
        "credit",
        "is_out_of_order",
        "is_large",
        "result",
        action_taken().alias("action_taken"),
        stamp.alias("created_at"),
        "log_timestamp",
        *([F.col("actual_seq")] if "actual_seq" in joined.columns else []),
    )


def reconcile(
    logs: DataFrame,
    txns: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    prior: DataFrame | None = None,
    as_of: datetime | str | Column | None = None,
    threshold: Decimal = LARGE_THRESHOLD,
    ratio: Decimal = LARGE_RATIO,
) -> DataFrame:
    """One verdict per pending gateway-reported transfer without a stored verdict."""
    return verdict_rows(logs, txns, accounts, ledger, prior, as_of, threshold, ratio).select(*VERDICT_COLUMNS)
