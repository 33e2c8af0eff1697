"""Posting laws: admission equals a plain loop, money is conserved, reposting posts nothing."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_recon import schemas
from ledger_recon.operators import posting as po
from ledger_recon.plans import batches, cycle, posting
from ledger_recon.plans.store import Store
from ledger_recon.sources.tables import Tables

AS_OF = datetime(2026, 5, 8, tzinfo=timezone.utc)


def test_admission_matches_a_plain_loop(spark, sf001):
    t = Tables(spark, sf001)
    validated = po.validate_transfers(po.parse_requests(t.transfer_requests), t.accounts, t.gateway)
    kept = po.dedupe_requests(t.transfer_requests, t.gateway_txn)
    candidates = po.candidates_of(validated, kept)
    got = {r.request_id: r for r in po.admit_transfers(candidates, t.accounts).collect()}
    balance = {r.account_id: r.balance for r in t.accounts.collect()}
    by_sender = defaultdict(list)
    for r in candidates.select("request_id", "ts", "sender_id", "amount", "outcome").collect():
        by_sender[r.sender_id].append(r)
    for sender, rows in by_sender.items():
        remaining = balance[sender]
        for r in sorted(rows, key=lambda r: (r.ts, r.request_id)):
            ok = remaining >= r.amount
            before = remaining
            if ok and r.outcome == "SUCCESS":
                remaining -= r.amount
            assert (got[r.request_id].admitted, got[r.request_id].balance_before,
                    got[r.request_id].balance_after) == (ok, before, remaining)
            assert remaining >= 0


def test_posting_conserves_money_and_accounts_for_every_request(spark, sf001):
    t = Tables(spark, sf001)
    p = po.post_transfers(t.transfer_requests, t.accounts, t.gateway, t.gateway_txn, t.transaction_log,
                          t.gateway_logs, AS_OF)
    totals = p.balances.agg(F.sum("old_balance"), F.sum("balance"), F.min("balance")).first()
    assert totals[0] == totals[1] and totals[2] >= 0
    assert p.transfers.count() + p.rejects.count() == t.transfer_requests.count()
    net = p.ledger.groupBy("gtw_txn_id").agg(
        F.sum(F.when(F.col("entry_type") == "DEBIT", F.col("amount")).otherwise(-F.col("amount"))).alias("n"))
    assert net.where("n <> 0").count() == 0
    assert p.ledger.agg(F.min("txn_id")).first()[0] > t.transaction_log.agg(F.max("txn_id")).first()[0]
    assert p.logs.agg(F.min("log_id")).first()[0] > t.gateway_logs.agg(F.max("log_id")).first()[0]
    assert p.logs.count() == p.transfers.count()


def test_reposting_posts_nothing(spark, sf001):
    t = Tables(spark, sf001)
    first = po.post_transfers(t.transfer_requests, t.accounts, t.gateway, t.gateway_txn, t.transaction_log,
                              t.gateway_logs, AS_OF)
    posted = t.gateway_txn.unionByName(first.transfers.select(*t.gateway_txn.columns))
    balances = t.accounts.drop("balance").join(first.balances.select("account_id", "balance"), "account_id")
    again = po.post_transfers(t.transfer_requests, balances, t.gateway, posted, t.transaction_log,
                              t.gateway_logs, AS_OF, rejected=first.rejects)
    assert first.transfers.count() > 0 and again.transfers.count() == 0


def _requests(spark, tmp):
    """Three days of made-up requests: money received on day 1 is spent on day 2; a key is reused."""
    d0 = datetime(2026, 3, 1, 9, tzinfo=timezone.utc)
    rows = [
        (1, "k1", d0, "1", "2", "80.00", "UPI", "SUCCESS"),
        (2, "k2", d0 + timedelta(hours=1), "2", "1", "150.00", "UPI", "SUCCESS"),
        (3, "k3", d0 + timedelta(days=1), "2", "3", "150.00", "UPI", "SUCCESS"),
        (4, "k1", d0 + timedelta(days=1, hours=1), "1", "2", "10.00", "UPI", "SUCCESS"),
        (5, "k5", d0 + timedelta(days=1, hours=2), "1", "3", "30.00", "upi ", "FAILED"),
        (6, "k6", d0 + timedelta(days=2), "3", "1", "150.00", "UPI", "SUCCESS"),
        (7, "k7", d0 + timedelta(days=2, hours=1), "1", "1", "5.00", "UPI", "SUCCESS"),
    ]
    accounts = [(1, 1, 1, 1, "A1", D("100.00"), "SAVINGS", None, None),
                (2, 1, 1, 1, "A2", D("100.00"), "SAVINGS", None, None),
                (3, 1, 1, 1, "A3", D("0.00"), "SAVINGS", None, None)]
    frames = {
        "transfer_requests": spark.createDataFrame(rows, schemas.TRANSFER_REQUESTS),
        "accounts": spark.createDataFrame(accounts, schemas.ACCOUNTS),
        "gateway": spark.createDataFrame([(1, "G", "UPI")], schemas.GATEWAY),
        "gateway_txn": spark.createDataFrame([], schemas.GATEWAY_TXN),
        "transaction_log": spark.createDataFrame([], schemas.TRANSACTION_LOG),
        "gateway_logs": spark.createDataFrame([], schemas.GATEWAY_LOGS),
    }
    for name, df in frames.items():
        df.write.parquet(f"{tmp}/{name}.parquet")
    return tmp


def test_daily_batches_fixed_point_equals_day_by_day(spark, tmp_path):
    data = _requests(spark, str(tmp_path / "data"))
    fixed = {r.request_id: tuple(r) for r in batches.post_transfer_batches(spark, data, str(tmp_path / "a")).collect()}
    ordered = {r.request_id: tuple(r) for r in batches.post_days_in_order(spark, data, str(tmp_path / "b")).collect()}
    assert fixed == ordered
    # Day 2: account 2 spends the 150 it received on day 1; key k1 was posted on day 1.
    assert fixed[3][3] == "SUCCESS" and fixed[4][4] == "DUPLICATE"
    assert fixed[7][4] == "SAME_ACCOUNT"
    assert fixed[6][3] == "SUCCESS"


def test_own_spending_is_carried_over_all_days_in_one_pass(spark, tmp_path):
    """Made-up requests: what account 1 can pay on a day depends on what it paid on each day before."""
    data, d0 = _requests(spark, str(tmp_path / "data")), datetime(2026, 3, 1, tzinfo=timezone.utc)
    cents = [6000, 5000, 3000, 2000, 1000, 500]
    rows = [(n, f"k{n}", d0 + timedelta(days=n), "1", "2", str(D(c) / 100), "UPI", "SUCCESS") for n, c in enumerate(cents)]
    spark.createDataFrame(rows, schemas.TRANSFER_REQUESTS).write.mode("overwrite").parquet(f"{data}/transfer_requests.parquet")
    # The second pass only confirms the first.
    posted = batches.post_transfer_batches(spark, data, str(tmp_path / "run"), max_passes=2).where("status = 'SUCCESS'")
    assert sorted(r.request_id for r in posted.collect()) == [0, 2, 4]


def test_busy_senders_are_judged_like_others(spark):
    """Made-up requests of one account over two days, the second of which begins with 40 of its 100."""
    requests = spark.createDataFrame([(1, 1, 60), (2, 1, 50), (3, 2, 30), (4, 2, 20), (5, 2, 45)], "request_id long, d int, a int").selectExpr(
        "request_id", "string(request_id) AS idempotency_key", "timestamp_seconds(86400 * d + request_id) AS ts",
        "date_add(date'1970-01-01', d) AS day", "7L AS sender_id", "8L AS receiver_id", "CAST(a AS DECIMAL(15,2)) AS amount", "'SUCCESS' AS outcome",
        "CAST(100 AS DECIMAL(15,2)) AS sender_balance", "true AS receiver_ok", "1L AS gateway_id", "true AS parse_ok",
    )
    accounts = spark.sql("SELECT 7L AS account_id, CAST(100 AS DECIMAL(15,2)) AS balance")
    used, before = spark.sql("SELECT 'other' AS idempotency_key"), requests.where("request_id IN (1, 3)").select("request_id", "day")
    for busy in (None, requests.select("sender_id").distinct()):
        rows = batches._judge(requests, accounts, used, before, busy).select("request_id", "was", "admitted", "reject_reason").collect()
        assert sorted(map(tuple, rows)) == [
            (1, True, True, None), (2, False, False, None), (3, True, True, None), (4, False, False, None), (5, False, False, "INSUFFICIENT_BALANCE"),
        ]


def test_passes_over_open_days_broadcast_no_requests(spark):
    """However small they are here: requests, accounts and keys grow, and each pass joins them again."""
    requests = spark.range(3).selectExpr(
        "id AS request_id", "string(id) AS idempotency_key", "current_timestamp() AS ts", "current_date() AS day", "id AS sender_id",
        "id + 1 AS receiver_id", "CAST(1 AS DECIMAL(15,2)) AS amount", "'SUCCESS' AS outcome", "CAST(5 AS DECIMAL(15,2)) AS sender_balance",
        "true AS receiver_ok", "1L AS gateway_id", "true AS parse_ok",
    )
    accounts = spark.range(4).selectExpr("id AS account_id", "CAST(5 AS DECIMAL(15,2)) AS balance")
    judged = batches._judge(requests, accounts, spark.range(5, 9).selectExpr("string(id) AS idempotency_key"), requests.select("request_id", "day"), None)
    assert judged.where("admitted").count() == 3
    assert "Broadcast" not in judged._jdf.queryExecution().executedPlan().toString()


def test_daily_batches_look_accounts_up_without_a_broadcast(spark, sf001, tmp_path):
    requests = batches._open_requests(Store(spark, sf001, str(tmp_path / "store")))
    assert requests.count() == Tables(spark, sf001).transfer_requests.count()
    plan = requests._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [sender_id#" in plan and "SortMergeJoin [receiver_id#" in plan


def test_daily_batches_resume_from_written_passes(spark, tmp_path):
    data = _requests(spark, str(tmp_path / "data"))
    root = str(tmp_path / "run")
    with pytest.raises(batches.PassLimitReached):
        batches.post_transfer_batches(spark, data, root, max_passes=1)
    resumed = sorted(tuple(r) for r in batches.post_transfer_batches(spark, data, root).collect())
    fresh = sorted(tuple(r) for r in batches.post_transfer_batches(spark, data, str(tmp_path / "fresh")).collect())
    assert resumed == fresh
    assert len(resumed) == 7


def _state(store):
    """Balances by account, and how many rows each growing table has; ids must be unique."""
    counts = []
    for table, ident in (("gateway_txn", "gtw_txn_id"), ("transaction_log", "txn_id"), ("gateway_logs", "log_id")):
        n, distinct = store.table(table).agg(F.count("*"), F.countDistinct(ident)).first()
        assert n == distinct
        counts.append(n)
    return {r.account_id: r.balance for r in store.table("accounts").collect()}, counts


def test_postings_build_on_each_other_and_repeats_post_nothing(spark, sf001, tmp_path, monkeypatch):
    """The requests arrive in two parts; the second posting stops once just before its commit."""
    store = Store(spark, sf001, str(tmp_path / "store"))
    requests = store.table("transfer_requests").orderBy("ts", "request_id")
    early = requests.limit(requests.count() // 2)
    before = _state(store)
    first = posting.post_requests(store, early, AS_OF).count()
    between = _state(store)
    with monkeypatch.context() as stop:
        stop.setattr(store, "commit_folder", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            posting.post_requests(store, requests, AS_OF)
    assert _state(Store(spark, sf001, store.root)) == between
    second = posting.post_requests(store, requests, AS_OF)
    after = _state(store)
    assert first > 0 and second.count() > 0
    assert sum(after[0].values()) == sum(before[0].values()) and min(after[0].values()) >= 0
    assert after[1][0] == before[1][0] + first + second.count() and after[1][2] == before[1][2] + first + second.count()
    moved = second.where("status = 'SUCCESS'").collect()
    assert after[1][1] == between[1][1] + 2 * len(moved)
    for t in moved:
        between[0][t.sender_account_id] -= t.amount
        between[0][t.receiver_account_id] += t.amount
    assert between[0] == after[0]
    assert posting.post_transfers(spark, sf001, AS_OF, store.root).count() == 0
    assert _state(Store(spark, sf001, store.root)) == after
    settled = store.facts("settled_requests")
    assert settled.count() == settled.select("request_id").distinct().count() == requests.count()


def test_a_repeated_cycle_changes_nothing(spark, data_root, tmp_path):
    folder, root = f"{data_root}/sf0.001", str(tmp_path / "store")
    store = Store(spark, folder, root)
    batches.post_days(store, F.col("ts"))
    total = sum(_state(store)[0].values())
    assert total == Tables(spark, folder).accounts.agg(F.sum("balance")).first()[0]
    rows = cycle.post_and_reconcile(spark, folder, AS_OF, root).collect()
    after = _state(Store(spark, folder, root))
    assert {r.posted for r in rows} == {True, False} and len({r.recon_id for r in rows}) == len({r.gtw_txn_id for r in rows}) == len(rows)
    assert all(r.transfer_status == "ROLLEDBACK" for r in rows if r.action_taken == "ROLLBACK")
    assert cycle.post_and_reconcile(spark, folder, AS_OF, root).count() == 0
    assert _state(Store(spark, folder, root)) == after


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 5), st.integers(1, 9000),
                          st.sampled_from(["SUCCESS", "FAILED", "PENDING", None])), min_size=1, max_size=40),
       st.lists(st.integers(0, 20000), min_size=4, max_size=4))
def test_admission_property(spark, reqs, balances):
    """Made-up requests: (sender, second, cents, outcome); the fold equals a plain loop per sender."""
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(i, t0 + timedelta(seconds=s), snd, D(c) / 100, out) for i, (snd, s, c, out) in enumerate(reqs)]
    cands = spark.createDataFrame(rows, "request_id long, ts timestamp, sender_id long, amount decimal(15,2), "
                                        "outcome string")
    accounts = spark.createDataFrame([(a + 1, D(b) / 100) for a, b in enumerate(balances)],
                                     "account_id long, balance decimal(15,2)")
    got = {r.request_id: (r.admitted, r.balance_before, r.balance_after)
           for r in po.admit_transfers(cands, accounts).collect()}
    remaining = {a + 1: D(b) / 100 for a, b in enumerate(balances)}
    for i, ts, snd, amt, out in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        before = remaining[snd]
        ok = before >= amt
        if ok and out == "SUCCESS":
            remaining[snd] -= amt
        assert got[i] == (ok, before, remaining[snd])
