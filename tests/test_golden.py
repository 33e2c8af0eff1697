"""Verdict rules, precedence and boundaries on small hand-built tables.

All rows here are made up for the test: one transfer per case, each with its
own sender, one batch.
"""

from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledger_recon import schemas
from ledger_recon.functions.columns import time_ago
from ledger_recon.operators import posting as po
from ledger_recon.operators import reconcile as rc
from ledger_recon.operators import reports

BASE = datetime(2026, 3, 1, tzinfo=timezone.utc)
AS_OF = datetime(2026, 5, 8, tzinfo=timezone.utc)

# id, balance, log amount, log status, created s, logged s (one or two), ledger rows, expected result,
# internal status, internal amount, action
CASES = [
    ("G01", "500", "100", "SUCCESS", 0, [0], [("DEBIT", "100"), ("CREDIT", "100")], "MATCH", "SUCCESS", "100", "NONE"),
    ("G02", "500", "100", "FAILED", 10, [10], [], "MISSING_INTERNAL", "MISSING", "0", "ROLLBACK"),
    ("G03", "500", "125", "SUCCESS", 20, [20], [("DEBIT", "100"), ("CREDIT", "100")], "AMOUNT_MISMATCH", "SUCCESS",
     "100", "ROLLBACK"),
    ("G04", "500", "100", "SUCCESS", 30, [30], [("DEBIT", "100")], "MISMATCH", "FAILED", "0", "ROLLBACK"),
    ("G05", "500", "100", "SUCCESS", 40, [40], [("CREDIT", "100")], "MISMATCH", "FAILED", "100", "ROLLBACK"),
    ("G06", "500", "100", "SUCCESS", 50, [50], [("DEBIT", "60"), ("DEBIT", "40"), ("CREDIT", "100")], "MATCH",
     "SUCCESS", "100", "NONE"),
    ("G07", "500", None, "SUCCESS", 60, [60], [("DEBIT", "100"), ("CREDIT", "100")], "AMOUNT_MISMATCH", "SUCCESS",
     "100", "ROLLBACK"),
    ("G08", "500", "100", "FAILED", 70, [70], [("DEBIT", "100"), ("CREDIT", "100")], "MATCH", "SUCCESS", "100", "NONE"),
    ("G09", "25000", "20000", "SUCCESS", 80, [80], [("DEBIT", "20000"), ("CREDIT", "20000")], "LARGE_TRANSACTION",
     "SUCCESS", "20000", "NONE"),
    ("G10", "500", "19999.99", "SUCCESS", 90, [90], [("DEBIT", "19999.99"), ("CREDIT", "19999.99")], "MATCH",
     "SUCCESS", "19999.99", "NONE"),
    ("G11", "25000.01", "20000", "SUCCESS", 100, [100], [("DEBIT", "20000"), ("CREDIT", "20000")], "MATCH", "SUCCESS",
     "20000", "NONE"),
    ("G12", "25000.15", "20000.12", "SUCCESS", 110, [110], [("DEBIT", "20000.12"), ("CREDIT", "20000.12")],
     "LARGE_TRANSACTION", "SUCCESS", "20000.12", "NONE"),
    ("G13", "25000", "30000", "SUCCESS", 120, [120], [], "LARGE_TRANSACTION", "MISSING", "0", "NONE"),
    ("G14", "25000", "30000", "SUCCESS", 130, [145], [("DEBIT", "30000"), ("CREDIT", "30000")], "OUT_OF_ORDER",
     "SUCCESS", "30000", "NONE"),
    ("G15", "500", "100", "SUCCESS", 140, [140], [], "OUT_OF_ORDER", "MISSING", "0", "NONE"),
    ("G16", "500", "100", "SUCCESS", 150, [150, 155], [("DEBIT", "100"), ("CREDIT", "100")], "MATCH", "SUCCESS", "100",
     "NONE"),
]


def _money(v):
    return None if v is None else D(v).quantize(D("0.01"))


@pytest.fixture(scope="module")
def golden(spark):
    accounts, txns, logs, ledger = [], [], [], []
    log_id = txn_id = 0
    for i, (gid, bal, amt, st, created, logged, entries, *_rest) in enumerate(CASES):
        sender, receiver = 1000 + i, 9999
        accounts.append((sender, 1, 1, 1, f"ACC{sender}", _money(bal), "SAVINGS", None, BASE))
        t = f"TXN_{gid}"
        txns.append((t, f"key-{gid}", 1, sender, receiver, _money(amt or "100"), "SUCCESS",
                     BASE + timedelta(seconds=created), None))
        for s in logged:
            log_id += 1
            logs.append((log_id, t, 1, _money(amt), st, BASE + timedelta(seconds=s), False))
        for entry_type, a in entries:
            txn_id += 1
            acct = sender if entry_type == "DEBIT" else receiver
            ledger.append((txn_id, t, acct, entry_type, _money(a), "SUCCESS", BASE + timedelta(seconds=created)))
    accounts.append((9999, 1, 1, 1, "ACC9999", _money("0"), "CURRENT", None, BASE))
    return (
        spark.createDataFrame(logs, schemas.GATEWAY_LOGS),
        spark.createDataFrame(txns, schemas.GATEWAY_TXN),
        spark.createDataFrame(accounts, schemas.ACCOUNTS),
        spark.createDataFrame(ledger, schemas.TRANSACTION_LOG),
    )


def test_golden_verdicts(golden):
    logs, txns, accounts, ledger = golden
    got = {r.gtw_txn_id: r for r in rc.reconcile(logs, txns, accounts, ledger, None, AS_OF).collect()}
    assert len(got) == len(CASES)
    for gid, *_x, result, internal, amount, action in CASES:
        r = got[f"TXN_{gid}"]
        assert (r.result, r.internal_status, r.internal_amount, r.action_taken) == (
            result, internal, _money(amount), action,
        ), gid


def test_repeated_log_keeps_first_arrival(golden):
    logs, txns, accounts, ledger = golden
    r = rc.reconcile(logs, txns, accounts, ledger, None, AS_OF).where("gtw_txn_id = 'TXN_G16'").first()
    first_log = logs.where("gtw_txn_id = 'TXN_G16'").agg(F.min("log_id")).first()[0]
    assert r.log_id == first_log


def test_prior_verdicts_are_skipped(golden, spark):
    logs, txns, accounts, ledger = golden
    prior = spark.createDataFrame(
        [(1, "TXN_G01", None, None, None, None, "MATCH", "NONE", AS_OF)], schemas.RECONCILIATION
    )
    got = rc.reconcile(logs, txns, accounts, ledger, prior, AS_OF)
    assert got.where("gtw_txn_id = 'TXN_G01'").count() == 0
    assert got.count() == len(CASES) - 1


def test_time_ago_boundaries(spark):
    ages = [59, 60, 3599, 3600, 86399, 86400, -5]
    want = ["59s ago", "1m ago", "59m ago", "1h ago", "23h ago", "1d ago", "-5s ago"]
    df = spark.createDataFrame([(AS_OF - timedelta(seconds=a),) for a in ages] + [(None,)], "ts timestamp")
    got = [r[0] for r in df.select(time_ago("ts", AS_OF)).collect()]
    assert got == want + [None]


def test_pages_of_twenty_rows(spark):
    rows = [(i, f"TXN_{i}", "SUCCESS", "SUCCESS", _money("1"), _money("1"), "MATCH", "NONE", AS_OF)
            for i in range(1, 21)]
    results = spark.createDataFrame(rows, schemas.RECONCILIATION)
    page2 = reports.results_page(results, "all", 2, AS_OF).collect()
    assert [r.position for r in page2] == list(range(11, 21))
    assert [r.recon_id for r in page2] == list(range(10, 0, -1))
    assert reports.results_page(results, "all", 3, AS_OF).count() == 0
    s = reports.result_summary(results, "all", 2).first()
    assert (s.total, s.has_previous, s.has_next) == (20, True, False)


def test_admission_example(spark):
    reqs = spark.createDataFrame(
        [(1, BASE, 7, D("80.00"), "SUCCESS"), (2, BASE + timedelta(seconds=1), 7, D("50.00"), "SUCCESS"),
         (3, BASE + timedelta(seconds=2), 7, D("20.00"), "SUCCESS")],
        "request_id long, ts timestamp, sender_id long, amount decimal(15,2), outcome string",
    )
    accounts = spark.createDataFrame([(7, D("100.00"))], "account_id long, balance decimal(15,2)")
    got = {r.request_id: r.admitted for r in po.admit_transfers(reqs, accounts).collect()}
    assert got == {1: True, 2: False, 3: True}


@pytest.mark.parametrize("partitions", [1, 3, 13])
def test_verdicts_do_not_depend_on_partitioning(spark, data_root, partitions):
    from ledger_recon.plans import reconciliation

    data = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        want = sorted(map(tuple, reconciliation.reconcile_verdicts(spark, data).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        got = sorted(map(tuple, reconciliation.reconcile_verdicts(spark, data).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want
