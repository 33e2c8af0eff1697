"""Plan shape of the verdict job, and JDBC reads and retry-safe appends against an embedded Derby database.

The database rows are made up for the test; Derby runs inside the test's own JVM.
"""

import uuid

import pytest
from ledger_recon.plans import reconciliation

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_verdict_plan_stays_in_the_jvm_and_ranks_without_a_global_window(spark, sf001):
    plan = _plan(reconciliation.reconcile_verdicts(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = [line for line in plan.splitlines() if " Window [" in line or line.strip().startswith("Window [")]
    # The only windows run over the per-partition count table, never over log rows.
    assert all("__rank_part" in line for line in windows)


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(reconciliation.enrich_logs(spark, sf001))
    assert "PushedFilters: [IsNotNull(processed_flag), Not(EqualTo(processed_flag,true)), IsNotNull(gtw_txn_id)]" in plan
    assert "ReadSchema: struct<account_id:bigint,balance:decimal(15,2)>" in plan


def _execute(spark, url, *sql):
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName(DRIVER["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        for s in sql:
            conn.createStatement().execute(s)
    finally:
        conn.close()
