"""Display-header CSV files: exact round trips, strict reads, and file reconciliation.

The file contents here are made up for the test.
"""

import os
from datetime import datetime, timezone

import pytest
from ledger_recon.plans import files
from ledger_recon.sources.tables import read_table

T0 = datetime(2026, 4, 1, 10, 0, 0, tzinfo=timezone.utc)


def _write(tmp_path, name, text):
    folder = tmp_path / name
    folder.mkdir()
    (folder / "data.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_reconciling_files_judges_each_reported_transfer(spark, tmp_path):
    """A split debit adds up, a missing credit does not, and a report without an id matches nothing."""
    gw = _write(tmp_path, "gw", "Transaction ID,Gateway ID,Amount,Status,Timestamp\n"
                "TXN_split,3,250.40,SUCCESS,2026-03-07 08:15:21\n"
                "TXN_half,2,99.95,SUCCESS,2026-03-07 08:16:02\n"
                ",5,12.00,PENDING,2026-03-07 08:17:44\n")
    ledger = _write(tmp_path, "ledger", "Transaction ID,Account ID,Type,Amount,Status,Timestamp\n"
                    "TXN_split,41,DEBIT,200.40,SUCCESS,2026-03-07 08:15:02\n"
                    "TXN_split,41,DEBIT,50.00,SUCCESS,2026-03-07 08:15:03\n"
                    "TXN_split,77,CREDIT,250.40,SUCCESS,2026-03-07 08:15:03\n"
                    "TXN_half,41,DEBIT,99.95,SUCCESS,2026-03-07 08:15:59\n")
    got = {r.gtw_txn_id: r.result for r in files.reconcile_files(spark, gw, ledger).collect()}
    assert got == {"TXN_split": "MATCH", "TXN_half": "MISMATCH", None: "MISSING_INTERNAL"}


def test_file_inputs_are_checked_first(spark, tmp_path):
    with pytest.raises(ValueError):
        files.load_file_inputs(spark, "db", "a", "b")
    with pytest.raises(ValueError):
        files.load_file_inputs(spark, "csv", None, "b")
    with pytest.raises(FileNotFoundError):
        files.load_file_inputs(spark, "csv", str(tmp_path / "none"), str(tmp_path / "none"))
    with pytest.raises(ValueError):
        files.load_inputs(spark, "ftp")
    with pytest.raises(ValueError):
        files.load_inputs(spark, "db")
