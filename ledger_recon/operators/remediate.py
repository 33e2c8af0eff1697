"""Effects of a run's verdicts: reversals, balance and status snapshots, audit rows.

Parquet files are not updated in place, so every change returns new rows or a
new snapshot; the run writes them and commits them together.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.columns import money, ts_literal
from ledger_recon.operators.sequence import assign_ids_after

# The limit recorded on each large-payment audit row, and the row's fixed remark.
AUDIT_LIMIT = Decimal("25000.00")
AUDIT_REMARK = "High value transaction flagged"


def rollback_ids(verdicts: DataFrame) -> DataFrame:
    """Transfer ids whose verdict calls for a rollback."""
    return verdicts.where(F.col("action_taken") == "ROLLBACK").select("gtw_txn_id").distinct()


def rollback_entries(ledger: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Ledger rows, of any status, of the transfers being rolled back (semi join)."""
    return ledger.join(rollback_ids(verdicts), "gtw_txn_id", "left_semi").select(*ledger.columns)


def reversal_deltas(entries: DataFrame) -> DataFrame:
    """Net change per account that reversing ``entries`` needs: DEBITs go back, CREDITs come back.

    Map-side partial sums keep an account with very many entries from
    loading one task.
    """
    signed = F.when(F.col("entry_type") == "DEBIT", F.col("amount")).otherwise(-F.col("amount"))
    return entries.groupBy("account_id").agg(
        money(F.sum(signed)).alias("delta"), F.count(F.lit(1)).alias("n_entries")
    )


def posting_deltas(transfers: DataFrame) -> DataFrame:
    """Net change per account that successful transfers make: receivers gain, senders pay."""
    ok = transfers.where(F.col("status") == "SUCCESS")
    moves = ok.select(
        F.inline(
            F.array(
                F.struct(F.col("sender_account_id").alias("account_id"), (-F.col("amount")).alias("amount")),
                F.struct(F.col("receiver_account_id").alias("account_id"), F.col("amount").alias("amount")),
            )
        )
    )
    return moves.groupBy("account_id").agg(money(F.sum("amount")).alias("delta"))


def apply_deltas(accounts: DataFrame, deltas: DataFrame, on_overdraft: str = "error") -> DataFrame:
    """New balance per account: ``old_balance + delta`` (0 when absent), exactly.

    The net change is judged, not the order of the entries behind it. With
    ``on_overdraft="error"`` evaluating a snapshot with a negative balance
    fails; with ``"report"`` the rows carry ``is_overdrawn``.
    """
    if on_overdraft not in ("error", "report"):
        raise ValueError(f"on_overdraft must be 'error' or 'report', not {on_overdraft!r}")
    snap = (
        accounts.select("account_id", F.col("balance").alias("old_balance"))
        .join(deltas.select("account_id", "delta"), "account_id", "left")
        .withColumn("delta", F.coalesce(F.col("delta"), F.lit(0)).cast("decimal(15,2)"))
        .withColumn("balance", money(F.col("old_balance") + F.col("delta")))
        .withColumn("is_overdrawn", F.col("balance") < 0)
    )
    if on_overdraft == "error":
        guard = F.when(
            F.col("is_overdrawn"),
            F.raise_error(F.concat(F.lit("reversal overdraws account "), F.col("account_id").cast("string"))),
        ).otherwise(F.lit(True))
        snap = snap.where(guard)
    return snap


def overdraft_report(snapshot: DataFrame) -> DataFrame:
    """Accounts a reversal would overdraw, with the positive shortfall."""
    return snapshot.where(F.col("is_overdrawn")).select(
        "account_id", "old_balance", "delta", "balance", money(-F.col("balance")).alias("shortfall")
    )


def new_accounts(accounts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``accounts`` with balances replaced by those of a snapshot."""
    return accounts.drop("balance").join(snapshot.select("account_id", "balance"), "account_id", "left").select(
        *accounts.columns
    )


def with_balance_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """``accounts`` with all recorded ``changes`` (account_id, delta) added to the balances."""
    moved = changes.groupBy("account_id").agg(money(F.sum("delta")).alias("__delta"))
    balance = money(F.col("balance") + F.coalesce(F.col("__delta"), F.lit(0)))
    # Both sides have up to one row per account: the changes are shuffled, not gathered for a broadcast.
    return accounts.join(moved.hint("merge"), "account_id", "left").withColumn("balance", balance).select(*accounts.columns)


def mark_rolled_back(txns: DataFrame, verdicts: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """Transfers with the rolled-back ones set to ROLLEDBACK at ``as_of``; others unchanged."""
    hit = rollback_ids(verdicts).withColumn("__rolled", F.lit(True))
    joined = txns.join(hit, "gtw_txn_id", "left")
    rolled = F.col("__rolled").isNotNull()
    return joined.select(
        *[
            F.when(rolled, F.lit("ROLLEDBACK")).otherwise(F.col("status")).alias("status")
            if c == "status"
            else F.when(rolled, ts_literal(as_of)).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in txns.columns
        ]
    )


def with_repaired_ids(logs: DataFrame, repairs: DataFrame) -> DataFrame:
    """Logs with each repaired one (by ``log_id``) pending under its ``repaired_id``; the rest stay as they are."""
    fixed = repairs.groupBy("log_id").agg(F.max("repaired_id").alias("__id"))
    pending = F.when(F.col("__id").isNotNull(), F.lit(False)).otherwise(F.col("processed_flag"))
    return (
        logs.join(fixed, "log_id", "left")
        .withColumns({"gtw_txn_id": F.coalesce("__id", "gtw_txn_id"), "processed_flag": pending})
        .select(*logs.columns)
    )


def mark_processed(logs: DataFrame, consumed: DataFrame) -> DataFrame:
    """Logs with every consumed log (by ``log_id``) marked processed; the rest keep their flag."""
    hit = consumed.select("log_id").distinct().withColumn("__used", F.lit(True))
    joined = logs.join(hit, "log_id", "left")
    return joined.select(
        *[
            F.when(F.col("__used").isNotNull(), F.lit(True)).otherwise(F.col("processed_flag")).alias(c)
            if c == "processed_flag"
            else F.col(c)
            for c in logs.columns
        ]
    )


def large_audit(
    verdicts: DataFrame,
    as_of: datetime | str | Column,
    audit_limit: Decimal = AUDIT_LIMIT,
    existing: DataFrame | None = None,
    id_column: str = "recon_id",
) -> DataFrame:
    """One audit row per LARGE_TRANSACTION verdict; out-of-order large logs get none.

    ``audit_id`` is the verdict's ``recon_id`` when it has one, else a fresh id
    above those of ``existing`` audit rows.
    """
    large = verdicts.where(F.col("result") == "LARGE_TRANSACTION")
    if id_column in large.columns:
        large = large.withColumn("audit_id", F.col(id_column))
    else:
        base = existing if existing is not None else large.sparkSession.createDataFrame([], "audit_id bigint")
        large = assign_ids_after(large, ["log_id"], "audit_id", base, "audit_id")
    return large.select(
        F.col("audit_id").cast("long").alias("audit_id"),
        "gtw_txn_id",
        F.col("gateway_amount").alias("amount"),
        F.lit(audit_limit).cast("decimal(15,2)").alias("threshold_limit"),
        F.lit(AUDIT_REMARK).alias("remark"),
        ts_literal(as_of).alias("created_at"),
    )


def ids_from_arrival_rank(prior: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``recon_id`` = largest stored id + the verdict's arrival rank in its batch.

    Unique and above every stored id, increasing in arrival order, without a
    further ranking pass; the ids may leave gaps (logs that got no verdict).
    """
    top = prior.agg(F.coalesce(F.max("recon_id"), F.lit(0)).cast("long")).scalar()
    return verdicts.withColumn("recon_id", (top + F.col("actual_seq")).cast("long"))


def append_verdicts(prior: DataFrame, verdicts: DataFrame) -> DataFrame:
    """New verdict rows with ``recon_id`` above every stored one, in (arrival, log id) order.

    ``verdicts`` must carry ``log_timestamp``.
    """
    return assign_ids_after(verdicts, ["log_timestamp", "log_id"], "recon_id", prior, "recon_id")


STORED_VERDICT_COLUMNS = [
    "recon_id", "gtw_txn_id", "gateway_status", "internal_status", "gateway_amount", "internal_amount",
    "result", "action_taken", "created_at",
]

EFFECTS = ["balance_changes", "overdrafts", "reconciliation", "large_transaction_audit", "rollbacks"]


def write_effects(verdicts: DataFrame, accounts: DataFrame, ledger: DataFrame, as_of: datetime, out: str) -> None:
    """Write all that new verdicts call for, one folder under ``out`` for each of ``EFFECTS``.

    ``verdicts`` should be read from a written table, since every effect reads them again.
    """
    reversal_deltas(rollback_entries(ledger, verdicts)).write.parquet(f"{out}/balance_changes")
    deltas = verdicts.sparkSession.read.parquet(f"{out}/balance_changes")
    touched = accounts.join(deltas.select("account_id"), "account_id", "left_semi")
    overdraft_report(apply_deltas(touched, deltas, "report")).write.parquet(f"{out}/overdrafts")
    verdicts.select(*STORED_VERDICT_COLUMNS).write.parquet(f"{out}/reconciliation")
    large_audit(verdicts, as_of).write.parquet(f"{out}/large_transaction_audit")
    rollback_ids(verdicts).select("gtw_txn_id", ts_literal(as_of).alias("rolled_back_at")).write.parquet(f"{out}/rollbacks")
