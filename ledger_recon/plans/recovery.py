"""Recovery of gateway logs that no run can judge: give them back their transfer's id, then reconcile."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon.operators.movements import match_unidentified_logs
from ledger_recon.operators.reports import orphan_logs
from ledger_recon.plans.run import next_job_id, reconcile_run
from ledger_recon.plans.store import Store
from ledger_recon.session import DEFAULT_AS_OF, run_dir


def stuck_logs(logs: DataFrame, txns: DataFrame) -> DataFrame:
    """Logs that every run passes over, each with the transfer it belongs to if that can be told.

    A log is stuck without a flag, or when it is pending and names no transfer. The transfer is the one it names, else
    the one whose id differs only in case or spaces, else the only one it can be by gateway, amount and time.
    """
    known = txns.select("gtw_txn_id").distinct().withColumn("own_id", F.col("gtw_txn_id"))
    near = orphan_logs(logs, txns).groupBy("log_id").agg(F.max("near_id").alias("near_id"))
    matched = match_unidentified_logs(logs, txns).groupBy("log_id").agg(F.max("matched_id").alias("matched_id"))
    return (
        logs.where("processed_flag IS NULL OR NOT processed_flag")
        .select("log_id", "gtw_txn_id", "processed_flag")
        .join(known, "gtw_txn_id", "left")
        .where("processed_flag IS NULL OR own_id IS NULL")
        .join(near, "log_id", "left")
        .join(matched, "log_id", "left")
        .select("log_id", "gtw_txn_id", F.coalesce("own_id", "near_id", "matched_id").alias("repaired_id"))
    )


def recover_and_reconcile(store: Store, as_of: datetime | None = None, on_overdraft: str = "error") -> DataFrame:
    """Repair the store's stuck logs, then judge everything pending.

    The repairs are committed with the ids that the logs had, and the run after them is an ordinary one, so a transfer
    that has a verdict gets no second one. Logs that cannot be repaired stay as they are. Returns one row per stuck log
    with what became of it. After a stop between the two steps, the next run judges the repaired logs.
    """
    spark = store.spark
    for attempt in store.attempts():
        with attempt:
            name = uuid.uuid4().hex[:12]
            out = f"{store.root}/repairs/{name}"
            judged = store.table("reconciliation").select(F.col("gtw_txn_id").alias("repaired_id"), F.lit(True).alias("judged")).distinct()
            stuck = stuck_logs(store.table("gateway_logs"), store.table("gateway_txn"))
            stuck.join(judged, "repaired_id", "left").write.parquet(f"{out}/stuck_logs")
            stuck = spark.read.parquet(f"{out}/stuck_logs")
            stuck.where("repaired_id IS NOT NULL").select("log_id", "gtw_txn_id", "repaired_id").write.parquet(f"{out}/log_repairs")
            store.commit_folder(f"repairs-{name}", out, ["log_repairs"])
    results = reconcile_run(store, next_job_id(store), as_of, on_overdraft).select(F.col("gtw_txn_id").alias("repaired_id"), "result")
    outcome = F.when(F.col("repaired_id").isNull(), "UNREPAIRED").when(F.col("judged"), "ALREADY_JUDGED").otherwise(F.col("result"))
    return stuck.join(results, "repaired_id", "left").select("log_id", "gtw_txn_id", "repaired_id", outcome.alias("outcome"))


def recover_stuck_logs(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Repair and reconcile the tables kept under ``root`` (by default new ones), reporting overdrafts."""
    return recover_and_reconcile(Store(spark, data_dir, root or run_dir(spark, "store")), as_of, "report")
