"""Constraint checks on tables with planted faults (all rows made up for the test)."""

from decimal import Decimal as D

from pyspark.sql import types as T

from ledger_recon import schemas
from ledger_recon.operators import quality


def _loose(schema):
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def _tables(spark):
    rows = {
        "bank": [(1, "B1", "Bank one"), (1, "B2", "Bank two"), (3, None, "x" * 101)],
        "branch": [(1, 1, "IFSC1", None), (2, 77, "IFSC1", "y" * 256)],
        "accounts": [(10, 1, 1, 1, "A1", D("-1.00"), "SAVINGS", None, None),
                     (11, 1, 1, 9, "A2", D("5.00"), "GOLD", None, None)],
        "gateway": [(1, "G", "UPI"), (2, "H", "CARD")],
        "gateway_txn": [("T1", "k1", 1, 10, 11, D("0.00"), "SUCCESS", None, None),
                        ("T2", "k1", 5, 10, 99, D("3.00"), "DONE", None, None)],
        "transaction_log": [(1, "T1", 10, "DEBIT", D("1.00"), "SUCCESS", None),
                            (2, "T9", 98, "CREDIT", D("-2.00"), "SUCCESS", None)],
        "gateway_logs": [(1, "T1", 1, D("1.00"), "SUCCESS", None, None), (1, "T2", 1, None, "LOST", None, False)],
        "reconciliation": [(1, "T1", "SUCCESS", "SUCCESS", None, None, "WEIRD", "NONE", None)],
        "reconciliation_jobs": [(1, "RUNNING", None, None, None)],
        "transfer_requests": [],
    }
    return {t: spark.createDataFrame(r, _loose(schemas.TABLES[t])) for t, r in rows.items()}


def test_key_violations(spark):
    got = {tuple(r) for r in quality.key_violations(_tables(spark)).collect()}
    assert got == {
        ("bank", "bank_id", "1", 2), ("branch", "ifsc", "IFSC1", 2), ("gateway_txn", "idempotency_key", "k1", 2),
        ("gateway_logs", "log_id", "1", 2),
    }


def test_reference_violations(spark):
    got = {tuple(r) for r in quality.reference_violations(_tables(spark)).collect()}
    assert got == {
        ("branch", "bank_id", "2", "77"), ("accounts", "branch_id", "11", "9"),
        ("gateway_txn", "gateway_id", "T2", "5"), ("gateway_txn", "receiver_account_id", "T2", "99"),
        ("transaction_log", "account_id", "2", "98"), ("transaction_log", "gtw_txn_id", "2", "T9"),
    }


def test_range_violations(spark):
    got = {tuple(r) for r in quality.range_violations(_tables(spark)).collect()}
    assert got == {
        ("accounts", "balance", "10", D("-1.00")), ("gateway_txn", "amount", "T1", D("0.00")),
        ("transaction_log", "amount", "2", D("-2.00")),
    }


def test_domain_violations(spark):
    got = {tuple(r) for r in quality.domain_violations(_tables(spark)).collect()}
    assert ("bank", "3", "bank_code", "NOT_NULL", None) in got
    assert ("bank", "3", "bank_name", "LENGTH", "x" * 101) in got
    assert ("branch", "2", "address", "LENGTH", "y" * 256) in got
    assert ("accounts", "11", "account_type", "DOMAIN", "GOLD") in got
    assert ("gateway", "2", "type", "DOMAIN", "CARD") in got
    assert ("gateway_txn", "T2", "status", "DOMAIN", "DONE") in got
    assert ("gateway_logs", "1", "status", "DOMAIN", "LOST") in got
    assert ("reconciliation", "1", "result", "DOMAIN", "WEIRD") in got
    assert len(got) == 8


def test_constraint_report_counts_surplus_rows(spark):
    got = {(r.table_name, r.kind): r.n_violations for r in quality.constraint_report(_tables(spark)).collect()}
    assert got[("bank", "KEY")] == 1
    assert got[("transaction_log", "REFERENCE")] == 2
    assert got[("bank", "NOT_NULL")] == 1
    assert got[("bank", "LENGTH")] == 1
    assert all(v > 0 for v in got.values())


def test_counted_values_do_not_carry_their_names(spark):
    """Distinct values are held in memory, each with whatever it is counted by."""
    tables = {"a": spark.createDataFrame([(1, "x"), (1, "1"), (2, "x"), (None, None), (None, None)], "n long, t string")}
    found = quality.key_violations(tables, [("a", "n"), ("a", "t")])
    assert sorted(map(tuple, found.collect())) == [("a", "n", "1", 2), ("a", "t", "x", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [" in plan and "Aggregate [table_name" not in plan
