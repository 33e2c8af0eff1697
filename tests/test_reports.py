"""Reports on a few made-up rows with answers worked out by hand."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal as D

import pytest

from ledger_recon import schemas
from ledger_recon.operators import posting, remediate, reports

T0 = datetime(2026, 4, 1, 10, 0, 0, tzinfo=timezone.utc)
NEXT_DAY = T0 + timedelta(days=1)


@pytest.fixture(scope="module")
def tables(spark):
    """T1 is fine, T2 was reported twice, T3 was rolled back, T4 was never reported, and some logs name no transfer."""
    txns = [(i, f"k{i}", 1, 7, 8, D("10.00"), status, T0, T0)
            for i, status in (("T1", "SUCCESS"), ("T2", "SUCCESS"), ("T3", "ROLLEDBACK"), ("T4", "FAILED"))]
    logs = [
        (1, "T1", 1, D("10.00"), "SUCCESS", T0, True),
        (2, "T2", 1, D("10.00"), "FAILED", T0, False),
        (3, "T2", 1, D("10.00"), "SUCCESS", NEXT_DAY, False),
        (4, "T3", 2, D("10.00"), "SUCCESS", T0, None),
        (5, "t1 ", 2, D("5.00"), "SUCCESS", T0, False),
        (6, None, 2, None, "PENDING", None, False),
    ]
    ledger = [(1, "T4", 7, "DEBIT", D("6.00"), "SUCCESS", T0), (2, "T4", 7, "DEBIT", D("4.00"), "SUCCESS", T0),
              (3, "T1", 8, "CREDIT", D("10.00"), "SUCCESS", T0), (4, "T5", 8, "CREDIT", D("1.00"), "PENDING", T0)]
    verdicts = [
        (1, "T1", "SUCCESS", "SUCCESS", D("10.00"), D("10.00"), "MATCH", "NONE", T0),
        (2, "T2", "FAILED", "MISSING", D("10.00"), D("0.00"), "MISSING_INTERNAL", "ROLLBACK", T0),
        (3, "T2", "FAILED", "MISSING", None, D("0.00"), "MISSING_INTERNAL", "ROLLBACK", T0),
        (4, "T2", "SUCCESS", "SUCCESS", D("10.00"), D("10.00"), "MATCH", "NONE", NEXT_DAY),
    ]
    return {
        "txns": spark.createDataFrame(txns, schemas.GATEWAY_TXN),
        "logs": spark.createDataFrame(logs, schemas.GATEWAY_LOGS),
        "ledger": spark.createDataFrame(ledger, schemas.TRANSACTION_LOG),
        "verdicts": spark.createDataFrame(verdicts, schemas.RECONCILIATION),
    }


def rows(df, *columns):
    """Rows as tuples, nulls first."""
    return sorted(map(tuple, df.select(*columns).collect()), key=lambda r: [(v is not None, v) for v in r])


def test_transfers_no_gateway_reported(tables):
    got = reports.missing_gateway(tables["ledger"], tables["logs"], tables["txns"])
    assert rows(got, "gtw_txn_id", "debit", "credit", "transfer_status") == [
        ("T4", D("10.00"), D("0.00"), "FAILED"), ("T5", D("0.00"), D("1.00"), None)]


def test_contradicting_and_orphan_logs(tables):
    got = reports.status_mismatches(tables["logs"], tables["txns"])
    assert rows(got, "log_id", "log_status", "transfer_status") == [(2, "FAILED", "SUCCESS")]
    assert rows(reports.orphan_logs(tables["logs"], tables["txns"]), "log_id", "near_id") == [(5, "T1")]


def test_gateway_health(tables):
    got = reports.gateway_health(tables["logs"], tables["txns"])
    columns = ["gateway_id", "n_logs", "n_unprocessed", "n_flag_null", "n_no_id", "n_orphan", "n_ids", "n_repeat", "amount_sum"]
    assert rows(got, *columns) == [(1, 3, 2, 0, 0, 0, 2, 1, D("30.00")), (2, 3, 2, 1, 1, 1, 2, 0, D("15.00"))]


def test_pending_backlog(tables):
    got = reports.pending_backlog(tables["logs"], tables["txns"])
    day = T0.date()
    assert rows(got, "gateway_id", "day", "n_pending", "n_stuck", "n_unmatched", "amount_sum") == [
        (1, day, 1, 0, 0, D("10.00")), (1, date(2026, 4, 2), 1, 0, 0, D("10.00")),
        (2, None, 1, 0, 1, None), (2, day, 1, 1, 1, D("5.00"))]


def test_daily_counts_and_repeated_verdicts(tables):
    got = reports.daily_result_counts(tables["verdicts"])
    assert rows(got, "day", "result", "n_rows", "n_transfers", "n_rollback", "gateway_amount_sum") == [
        (T0.date(), "MATCH", 1, 1, 0, D("10.00")), (T0.date(), "MISSING_INTERNAL", 2, 1, 2, D("10.00")),
        (date(2026, 4, 2), "MATCH", 1, 1, 0, D("10.00"))]
    again = reports.repeated_verdicts(tables["verdicts"])
    assert rows(again, "gtw_txn_id", "n_verdicts", "first_recon_id", "last_recon_id", "n_results") == [("T2", 3, 2, 4, 2)]


def test_only_large_verdicts_are_audited(spark):
    verdicts = spark.createDataFrame([(11, "T1", D("30000.00"), "LARGE_TRANSACTION"), (12, "T2", D("40000.00"), "OUT_OF_ORDER")],
                                     "recon_id long, gtw_txn_id string, gateway_amount decimal(15,2), result string")
    got = remediate.large_audit(verdicts, T0)
    assert rows(got, "audit_id", "gtw_txn_id", "amount", "threshold_limit", "remark") == [
        (11, "T1", D("30000.00"), D("25000.00"), "High value transaction flagged")]


def test_senders_who_can_pay_everything_are_admitted_like_the_others(spark):
    accounts = spark.createDataFrame([(1, D("100.00")), (2, D("10.00")), (3, D("5.00"))], "account_id long, balance decimal(15,2)")
    asked = [(1, 1, "60.00", 100), (2, 1, "40.00", 100), (3, 2, "8.00", 10), (4, 2, "8.00", 10), (5, 2, "2.00", 10), (6, 3, "5.01", 5)]
    candidates = spark.createDataFrame(
        [(i, T0 + timedelta(seconds=i), s, D(a), "SUCCESS", D(b)) for i, s, a, b in asked],
        "request_id long, ts timestamp, sender_id long, amount decimal(15,2), outcome string, sender_balance decimal(15,2)")
    want = [(1, True), (2, True), (3, True), (4, False), (5, True), (6, False)]
    assert rows(posting.admissions(candidates, accounts), "request_id", "admitted") == want
    assert rows(posting.admit_transfers(candidates, accounts), "request_id", "admitted") == want
