"""Hot keys: one transfer reported many times, one account holding a third of the ledger.

All rows are made up for the test.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from ledger_recon import schemas
from ledger_recon.operators import quality, reconcile, reports

T0 = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_transfer_keeps_its_first_report(spark):
    n = 30000
    logs = spark.range(n).select(
        (F.col("id") + 1).alias("log_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("T"), F.col("id"))).alias("gtw_txn_id"),
        F.lit(1).cast("long").alias("gateway_id"),
        F.lit(1).cast("decimal(15,2)").alias("amount"),
        F.lit("SUCCESS").alias("status"),
        (F.lit(T0) + F.expr("make_interval(0, 0, 0, 0, 0, 0, id % 500)")).alias("log_timestamp"),
        F.lit(False).alias("processed_flag"),
    )
    firsts = reconcile.first_per_transaction(logs, count_as="n_logs")
    hot = firsts.where("gtw_txn_id = 'HOT'").first()
    assert hot.n_logs == n // 3 and hot.log_timestamp == T0.replace(tzinfo=None) and hot.log_id == 1
    assert firsts.count() == 1 + n - n // 3
    assert "partial_min_by" in _plan(firsts)


def test_hot_account_in_ledger_and_references(spark):
    n = 30000
    ledger = spark.range(n).select(
        F.col("id").alias("txn_id"),
        F.concat(F.lit("T"), (F.col("id") / 2).cast("long")).alias("gtw_txn_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 100 + 2).cast("long").alias("account_id"),
        F.when(F.col("id") % 2 == 0, "DEBIT").otherwise("CREDIT").alias("entry_type"),
        F.lit(2).cast("decimal(15,2)").alias("amount"),
        F.lit("SUCCESS").alias("status"),
        F.lit(T0).alias("created_at"),
    )
    net = reports.ledger_net_by_account(ledger)
    hot = net.where("account_id = 1").first()
    assert hot.n_entries == n // 3
    assert "partial_sum" in _plan(net)
    accounts = spark.createDataFrame(
        [(a, 1, 1, 1, f"A{a}", 0, "SAVINGS", None, None) for a in range(1, 101)],
        "account_id long, cust_id long, bank_id long, branch_id long, acc_no string, balance int, "
        "account_type string, dob date, created_at timestamp",
    ).withColumn("balance", F.col("balance").cast("decimal(15,2)"))
    tables = {"transaction_log": ledger, "accounts": accounts,
              "gateway_txn": spark.createDataFrame([], schemas.GATEWAY_TXN)}
    refs = [r for r in schemas.REFERENCES if r[0] == "transaction_log" and r[1] == "account_id"]
    dangling = quality.reference_violations(tables, refs)
    # Accounts 101 (id % 100 == 99) is the only missing parent.
    assert dangling.select("value").distinct().collect()[0][0] == "101"
    assert dangling.count() == ledger.where("account_id = 101").count()
