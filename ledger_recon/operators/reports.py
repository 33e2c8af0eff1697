"""Reports over the gateway log, the ledger, the verdicts and the run history.

The gateway-side reports name what a log-driven run cannot see: transfers no
gateway reported, repeated reports, contradicting statuses, late and orphan
logs. The others feed the results view and the dashboards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.functions.columns import (
    money_sum,
    result_group,
    seconds_between,
    strip_space,
    time_ago,
)
from ledger_recon.operators.reconcile import ledger_totals

LOG_COLUMNS = ["log_id", "gtw_txn_id", "gateway_id", "amount", "status", "log_timestamp", "processed_flag"]


def missing_gateway(ledger: DataFrame, logs: DataFrame, txns: DataFrame) -> DataFrame:
    """Ledger transfers that no gateway log names, processed or not (exact ids)."""
    reported = logs.select("gtw_txn_id").where(F.col("gtw_txn_id").isNotNull()).distinct()
    totals = ledger_totals(ledger.join(reported, "gtw_txn_id", "left_anti"))
    status = txns.select("gtw_txn_id", F.col("status").alias("transfer_status"))
    return totals.join(status, "gtw_txn_id", "left").select(
        "gtw_txn_id", "debit", "credit", "transfer_status", F.lit("MISSING_GATEWAY").alias("result")
    )


def duplicate_events(logs: DataFrame) -> DataFrame:
    """Transfer ids reported two or more times, with counts, arrival range and id range."""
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


def status_mismatches(logs: DataFrame, txns: DataFrame) -> DataFrame:
    """Logs whose status differs from their transfer's, rolled-back transfers excepted."""
    t = txns.select("gtw_txn_id", F.col("status").alias("transfer_status"))
    return (
        logs.select("log_id", "gtw_txn_id", F.col("status").alias("log_status"))
        .join(t, "gtw_txn_id", "inner")
        .where((F.col("log_status") != F.col("transfer_status")) & (F.col("transfer_status") != "ROLLEDBACK"))
        .select("log_id", "gtw_txn_id", "log_status", "transfer_status")
    )


def with_delay(logs: DataFrame, txns: DataFrame) -> DataFrame:
    """Logs joined to their transfer, with ``delay_s`` from creation to arrival; null times are out."""
    t = txns.select("gtw_txn_id", "created_at").where(F.col("created_at").isNotNull())
    return (
        logs.where(F.col("log_timestamp").isNotNull())
        .join(t, "gtw_txn_id", "inner")
        .withColumn("delay_s", seconds_between("created_at", "log_timestamp"))
    )


def late_arrivals(logs: DataFrame, txns: DataFrame, tolerance_s: int = 300) -> DataFrame:
    """Logs that arrived more than ``tolerance_s`` seconds after their transfer was created."""
    return (
        with_delay(logs.select("log_id", "gtw_txn_id", "log_timestamp"), txns)
        .where(F.col("delay_s") > tolerance_s)
        .select("log_id", "gtw_txn_id", "created_at", "log_timestamp", "delay_s")
    )


def orphan_logs(logs: DataFrame, txns: DataFrame) -> DataFrame:
    """Logs naming no existing transfer, with the one real id they differ from only in case or spaces.

    Only transfers whose folded id matches a folded orphan id are grouped; the
    orphans are few, so adaptive execution can broadcast them and filter the
    transfer table before any shuffle.
    """
    ids = txns.select("gtw_txn_id")
    orphans = (
        logs.where(F.col("gtw_txn_id").isNotNull())
        .join(ids, "gtw_txn_id", "left_anti")
        .withColumn("__fold", F.lower(strip_space("gtw_txn_id")))
    )
    folded = (
        ids.select(F.lower(strip_space("gtw_txn_id")).alias("__fold"), F.col("gtw_txn_id").alias("near_id"))
        .join(orphans.select("__fold").distinct(), "__fold", "left_semi")
        .groupBy("__fold")
        .agg(F.count(F.lit(1)).alias("__n"), F.min("near_id").alias("near_id"))
        .where(F.col("__n") == 1)
        .drop("__n")
    )
    return orphans.join(folded, "__fold", "left").select(*LOG_COLUMNS, "near_id")


def run_history(jobs: DataFrame) -> DataFrame:
    """Each run with its duration in whole seconds, the first line of its message and whether it is open."""
    return jobs.select(
        "job_id",
        "status",
        "created_at",
        "completed_at",
        seconds_between("created_at", "completed_at").alias("duration_s"),
        F.split_part(F.col("message"), F.lit("\n"), F.lit(1)).alias("headline"),
        (F.col("status") == "RUNNING").alias("is_open"),
    )


def job_status(jobs: DataFrame, job_id: int) -> DataFrame:
    """The run record with this id, if any; the filter reaches the Parquet scan."""
    return jobs.where(F.col("job_id") == F.lit(job_id)).select(
        "job_id", "status", "message", "created_at", "completed_at"
    )


def job_status_json(jobs: DataFrame, job_id: int) -> DataFrame:
    """The run record as one JSON object with every key present; times are ISO-8601 UTC."""
    row = job_status(jobs, job_id)
    iso = "yyyy-MM-dd'T'HH:mm:ssXXX"
    body = F.struct(
        F.col("job_id"),
        F.col("status"),
        F.col("message"),
        F.date_format("created_at", iso).alias("created_at"),
        F.date_format("completed_at", iso).alias("completed_at"),
    )
    return row.select("job_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def filter_results(results: DataFrame, view: str | None) -> DataFrame:
    """The results view's filter: ``out_of_order`` and ``large`` keep one verdict; anything else keeps all."""
    if view == "out_of_order":
        return results.where(F.col("result") == "OUT_OF_ORDER")
    if view == "large":
        return results.where(F.col("result") == "LARGE_TRANSACTION")
    return results


def results_order(view: str | None) -> list[Column]:
    if view == "recent":
        return [F.col("created_at").desc_nulls_last(), F.col("recon_id").desc()]
    return [F.col("recon_id").desc()]


def results_page(
    results: DataFrame, view: str | None, page: int, as_of: datetime | str | Column, per_page: int = 10
) -> DataFrame:
    """One page of verdicts in the view's order, with positions, age labels and groups.

    The page is a top-k: Spark keeps only ``page * per_page`` rows per task
    before the final merge, so no task sorts the whole table.
    """
    first = (page - 1) * per_page
    if page < 1:
        return results.limit(0)
    order = results_order(view)
    top = filter_results(results, view).orderBy(*order).limit(page * per_page)
    # The page holds at most page * per_page rows, so numbering it in one task is cheap.
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col("position") > first).select(
        "position",
        "recon_id",
        "gtw_txn_id",
        "gateway_status",
        "internal_status",
        "gateway_amount",
        "internal_amount",
        "result",
        "action_taken",
        "created_at",
        time_ago("created_at", as_of).alias("time_ago"),
        result_group("result").alias("result_group"),
    )


def result_summary(results: DataFrame, view: str | None, page: int, per_page: int = 10) -> DataFrame:
    """Totals behind the results view and whether earlier and later pages exist."""
    r = F.col("result")
    return (
        filter_results(results, view)
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(r == "MATCH").alias("n_match"),
            F.count_if(r == "MISMATCH").alias("n_mismatch"),
            F.count_if(r == "MISSING_INTERNAL").alias("n_missing"),
        )
        .withColumn("has_previous", F.lit(page > 1))
        .withColumn("has_next", F.lit(page * per_page) < F.col("total"))
    )


def search_accounts(accounts: DataFrame, q: str, limit: int = 5) -> DataFrame:
    """Accounts whose number contains ``q`` ignoring case; ``%`` and ``_`` in ``q`` are wildcards."""
    pattern = "%" + q.replace("\\", "\\\\") + "%"
    return (
        accounts.where(F.col("acc_no").ilike(pattern))
        .orderBy("account_id")
        .limit(limit)
        .select("account_id", "acc_no", F.col("acc_no").alias("name"))
    )


def daily_result_counts(results: DataFrame) -> DataFrame:
    """Verdicts per UTC day and result: rows, distinct transfers, rollbacks and amount sums."""
    return results.groupBy(F.to_date("created_at").alias("day"), "result").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("gtw_txn_id").alias("n_transfers"),
        F.count_if(F.col("action_taken") == "ROLLBACK").alias("n_rollback"),
        money_sum("gateway_amount").alias("gateway_amount_sum"),
        money_sum("internal_amount").alias("internal_amount_sum"),
    )


def _known(logs: DataFrame, txns: DataFrame) -> DataFrame:
    """Logs with ``__known``: true when the id names an existing transfer exactly.

    Logs without an id bypass the join, so they never pile up on the one task
    that a null join key would hash to.
    """
    ids = txns.select("gtw_txn_id").distinct().withColumn("__known", F.lit(True))
    with_id = logs.where(F.col("gtw_txn_id").isNotNull()).join(ids, "gtw_txn_id", "left")
    without_id = logs.where(F.col("gtw_txn_id").isNull()).withColumn("__known", F.lit(False))
    return with_id.withColumn("__known", F.coalesce("__known", F.lit(False))).unionByName(without_id)


def gateway_health(logs: DataFrame, txns: DataFrame) -> DataFrame:
    """Per gateway: volume, backlog, null flags, missing and unknown ids, repeats, amount."""
    has_id = F.col("gtw_txn_id").isNotNull()
    per_id = (
        _known(logs, txns)
        .groupBy("gateway_id", "gtw_txn_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("processed_flag") == F.lit(False)).alias("n_unprocessed"),
            F.count_if(F.col("processed_flag").isNull()).alias("n_flag_null"),
            F.first("__known").alias("__known"),
            F.sum("amount").alias("amount_sum"),
        )
    )
    return per_id.groupBy("gateway_id").agg(
        F.sum("n").cast("long").alias("n_logs"),
        F.sum("n_unprocessed").cast("long").alias("n_unprocessed"),
        F.sum("n_flag_null").cast("long").alias("n_flag_null"),
        F.coalesce(F.sum(F.when(~has_id, F.col("n"))), F.lit(0)).cast("long").alias("n_no_id"),
        F.coalesce(F.sum(F.when(has_id & ~F.col("__known"), F.col("n"))), F.lit(0)).cast("long").alias("n_orphan"),
        F.count_if(has_id).cast("long").alias("n_ids"),
        F.coalesce(F.sum(F.when(has_id, F.col("n") - 1)), F.lit(0)).cast("long").alias("n_repeat"),
        money_sum("amount_sum").alias("amount_sum"),
    )


def pending_backlog(logs: DataFrame, txns: DataFrame) -> DataFrame:
    """Logs not yet consumed, per gateway and arrival day, with those no run can consume."""
    flag = F.col("processed_flag")
    open_logs = _known(logs.where(flag.isNull() | (flag == F.lit(False))), txns)
    pending = flag == F.lit(False)
    return open_logs.groupBy("gateway_id", F.to_date("log_timestamp").alias("day")).agg(
        F.count_if(pending).alias("n_pending"),
        F.count_if(flag.isNull()).alias("n_stuck"),
        F.count_if(pending & ~F.col("__known")).alias("n_unmatched"),
        F.min("log_timestamp").alias("oldest"),
        money_sum(F.when(pending, F.col("amount"))).alias("amount_sum"),
    )


def repeated_verdicts(results: DataFrame) -> DataFrame:
    """Transfers with two or more stored verdicts."""
    return (
        results.where(F.col("gtw_txn_id").isNotNull())
        .groupBy("gtw_txn_id")
        .agg(
            F.count(F.lit(1)).alias("n_verdicts"),
            F.min("recon_id").alias("first_recon_id"),
            F.max("recon_id").alias("last_recon_id"),
            F.countDistinct("result").alias("n_results"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .where(F.col("n_verdicts") >= 2)
    )


def ledger_net_by_account(ledger: DataFrame) -> DataFrame:
    """Per account, successful credits received minus debits paid."""
    ok = ledger.where(F.col("status") == "SUCCESS")
    amt = F.col("amount")
    return (
        ok.groupBy("account_id")
        .agg(
            money_sum(F.when(F.col("entry_type") == "CREDIT", amt).otherwise(F.lit(0))).alias("credits"),
            money_sum(F.when(F.col("entry_type") == "DEBIT", amt).otherwise(F.lit(0))).alias("debits"),
            F.count(F.lit(1)).alias("n_entries"),
        )
        .withColumn("net", (F.col("credits") - F.col("debits")).cast("decimal(25,2)"))
        .select("account_id", "credits", "debits", "net", "n_entries")
    )


