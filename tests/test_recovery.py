"""Recovery of gateway logs that no run can judge."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

from ledger_recon.plans import recovery
from ledger_recon.plans.store import Store
from ledger_recon.session import DEFAULT_AS_OF

T0 = datetime(2026, 4, 1, tzinfo=timezone.utc)


def test_a_stuck_log_finds_its_transfer_by_id_then_spelling_then_amount(spark):
    txns = spark.createDataFrame(
        [("T_a", 1, D("5"), T0), ("T_b", 1, D("6"), T0), ("T_c", 2, D("7"), T0), ("T_d", 2, D("8"), T0), ("T_e", 2, D("8"), T0)],
        "gtw_txn_id string, gateway_id long, amount decimal(15,2), created_at timestamp")
    # Made-up reports: id, amount, flag.
    reports = [("T_a", "5", None), ("t_B ", "6", False), (None, "7", False), (None, "8", None), ("T_a", "5", False), ("T_x", "9", True), ("T_x", "9", False)]
    logs = spark.createDataFrame(
        [(n, i, 2 if a in "789" else 1, D(a), "SUCCESS", T0 + timedelta(minutes=5), f) for n, (i, a, f) in enumerate(reports)],
        "log_id long, gtw_txn_id string, gateway_id long, amount decimal(15,2), status string, log_timestamp timestamp, processed_flag boolean")
    got = {r.log_id: r.repaired_id for r in recovery.stuck_logs(logs, txns).collect()}
    assert got == {0: "T_a", 1: "T_b", 2: "T_c", 3: None, 6: None}


def test_recovery_judges_each_transfer_once_and_leaves_the_rest_pending(spark, sf001, tmp_path):
    store = Store(spark, sf001, f"{tmp_path}/store")
    before = {r.log_id: r for r in store.table("gateway_logs").collect()}
    judged = {r.gtw_txn_id for r in store.table("reconciliation").collect()}
    rows = recovery.recover_and_reconcile(store, DEFAULT_AS_OF, "report").collect()
    after = {r.log_id: r for r in store.table("gateway_logs").collect()}
    assert {"UNREPAIRED", "ALREADY_JUDGED", "MATCH"} <= {r.outcome for r in rows}
    for r in rows:
        assert r.gtw_txn_id == before[r.log_id].gtw_txn_id
        assert (r.outcome == "ALREADY_JUDGED") == (r.repaired_id in judged)
        assert after[r.log_id] == before[r.log_id] if r.repaired_id is None else after[r.log_id].gtw_txn_id == r.repaired_id
    new = [r.gtw_txn_id for r in store.facts("reconciliation").collect()]
    assert len(set(new)) == len(new) and not judged & set(new)
    again = recovery.recover_and_reconcile(store, DEFAULT_AS_OF, "report").collect()
    assert {r.outcome for r in again} <= {"UNREPAIRED", "ALREADY_JUDGED"}
    assert len(store.facts("reconciliation").collect()) == len(new)
