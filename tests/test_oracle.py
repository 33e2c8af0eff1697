"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from ledger_recon.plans import files, movements, posting, reconciliation, reports, streams

from oracle import diff, duck, rows_of_spark, rows_of_sql

CASES = [
    (reconciliation, name)
    for name in [
        "enrich_logs", "ledger_totals", "log_sequence", "large_transactions", "reconcile_verdicts", "dedupe_logs",
        "rollback_entries", "reversal_deltas", "rollback_balances", "overdraft_report", "rollback_status",
        "mark_processed", "append_verdicts",
    ]
] + [
    (reports, name)
    for name in [
        "missing_gateway", "duplicate_events", "status_mismatches", "late_arrivals", "orphan_logs", "key_violations",
        "reference_violations", "range_violations", "domain_violations", "constraint_report", "run_history",
        "job_status", "results_page", "results_recent", "result_summary", "search_accounts", "daily_result_counts", "gateway_health",
        "pending_backlog", "repeated_verdicts", "ledger_net_by_account",
    ]
] + [
    (posting, name) for name in ["route_gateway", "parse_requests", "validate_transfers", "dedupe_requests", "transfer_ids"]
] + [
    (movements, name)
    for name in ["account_statements", "interbank_settlement", "split_payments", "match_unidentified_logs", "recheck_verdicts",
                 "payment_facts", "ledger_corrections", "circular_payments"]
] + [(files, name) for name in ["export_gateway_csv", "export_ledger_csv", "export_tables"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_root, folder, module, name):
    data_dir = f"{data_root}/{folder}"
    got = rows_of_spark(getattr(module, name)(spark, data_dir))
    want = rows_of_sql(duck(data_dir), getattr(module, name.upper() + "_SQL"))
    assert not diff(got, want)


def test_stream_volume_matches_reference_sql(spark, odd):
    got = rows_of_spark(streams.stream_gateway_volume(spark, odd))
    assert not diff(got, rows_of_sql(duck(odd), streams.GATEWAY_VOLUME_SQL))


def test_missing_reports_match_reference_sql(spark, sf001):
    got = rows_of_spark(streams.stream_missing_reports(spark, sf001))
    assert got and not diff(got, rows_of_sql(duck(sf001), streams.MISSING_REPORTS_SQL))
