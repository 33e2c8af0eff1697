"""A whole cycle on the stored tables: post what was requested, then reconcile what the gateways reported."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon.plans.batches import post_days
from ledger_recon.plans.run import next_job_id, reconcile_run
from ledger_recon.plans.store import Store
from ledger_recon.session import DEFAULT_AS_OF, run_dir

CYCLE_COLUMNS = [
    "gtw_txn_id", "recon_id", "posted", "gateway_status", "gateway_amount", "internal_status", "internal_amount", "debit", "credit",
    "is_out_of_order", "is_large", "result", "action_taken", "transfer_status",
]


def post_and_reconcile(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Post all requests day by day, then judge every pending gateway log, old and new alike.

    Returns the verdicts of the run, whether each transfer was posted here, and the status it has now. A posted
    transfer's log arrives when it was requested. ``root`` names the store to go on with: a repeat posts nothing
    and judges nothing twice, and after a stop it does what is left.
    """
    store = Store(spark, data_dir, root or run_dir(spark, "store"))
    post_days(store, F.col("ts"))
    verdicts = reconcile_run(store, next_job_id(store), as_of, "report")
    posted = store.facts("gateway_txn").select("gtw_txn_id", F.lit(True).alias("posted"))
    status = store.table("gateway_txn").groupBy("gtw_txn_id").agg(F.max("status").alias("transfer_status"))
    return (
        verdicts.join(posted, "gtw_txn_id", "left")
        .join(status, "gtw_txn_id", "left")
        .withColumn("posted", F.coalesce("posted", F.lit(False)))
        .select(*CYCLE_COLUMNS)
    )
