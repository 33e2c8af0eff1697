"""Search, status and history views on small made-up rows."""

import json
from datetime import datetime, timezone
from decimal import Decimal as D

from ledger_recon import schemas
from ledger_recon.operators import reports

T0 = datetime(2026, 4, 1, 10, 0, 0, tzinfo=timezone.utc)


def _accounts(spark, numbers):
    rows = [(i + 1, 1, 1, 1, n, D("1.00"), "SAVINGS", None, None) for i, n in enumerate(numbers)]
    return spark.createDataFrame(rows, schemas.ACCOUNTS)


def test_search_wildcards_case_and_limit(spark):
    acc = _accounts(spark, ["AB12", "ab1x2", "XY99", "a%b", "A_B", "Q\\Z", "ab12c", "zab12", "ab120", "ab129", "ab12z"])
    def ids(q):
        return [r.account_id for r in reports.search_accounts(acc, q).collect()]
    assert ids("ab12") == [1, 7, 8, 9, 10]
    assert ids("1_2") == [2]
    assert ids("b1_2") == [2]
    assert ids("a%2") == [1, 2, 7, 8, 9]
    assert ids("\\") == [6]
    assert ids("") == [1, 2, 3, 4, 5]
    assert all(r.name == r.acc_no for r in reports.search_accounts(acc, "a").collect())


def _jobs(spark):
    rows = [
        (1, "FAILED", 'Job aborted: "x"\nat line 2', T0, T0.replace(second=33)),
        (2, "RUNNING", None, T0, None),
        (3, "SUCCESS", "Reconciliation completed", T0, T0.replace(minute=1, second=5)),
    ]
    return spark.createDataFrame(rows, schemas.RECONCILIATION_JOBS)


def test_job_status_json_keeps_nulls_and_round_trips(spark):
    jobs = _jobs(spark)
    running = json.loads(reports.job_status_json(jobs, 2).first().json)
    assert running == {"job_id": 2, "status": "RUNNING", "message": None,
                       "created_at": "2026-04-01T10:00:00Z", "completed_at": None}
    failed = json.loads(reports.job_status_json(jobs, 1).first().json)
    assert failed["message"] == 'Job aborted: "x"\nat line 2'
    assert datetime.fromisoformat(failed["completed_at"]) == T0.replace(second=33)
    assert reports.job_status_json(jobs, 99).count() == 0


def test_run_history_headline_and_duration(spark):
    got = {r.job_id: r for r in reports.run_history(_jobs(spark)).collect()}
    assert (got[1].headline, got[1].duration_s, got[1].is_open) == ('Job aborted: "x"', 33, False)
    assert (got[2].headline, got[2].duration_s, got[2].is_open) == (None, None, True)
    assert (got[3].headline, got[3].duration_s) == ("Reconciliation completed", 65)
