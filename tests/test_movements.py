"""Running totals over hot groups, ranges without meeting pairs, daily balances, and file runs on hand-made rows."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

from ledger_recon.operators import movements, sequence
from ledger_recon.plans import batches

T0 = datetime(2026, 4, 1, tzinfo=timezone.utc)


def test_totals_of_a_hot_group_span_parts(spark):
    df = spark.createDataFrame([(1 if i % 5 else i, i, i % 7) for i in range(500)], "g long, at long, v long")
    rows = sequence.with_running_totals(df, ["g"], ["at"], {"s": "v"}, num_partitions=6).collect()
    assert len(rows) == 500
    for r in rows:
        group = [(i, i % 7) for i in range(500) if (1 if i % 5 else i) == r.g]
        assert r.s == sum(v for i, v in group if i <= r["at"]) and r.s_all == sum(v for _, v in group)


def test_split_payments_count_less_than_a_day_and_ties(spark):
    made = [("a", 0, 9000), ("b", 86400, 9000), ("c", 86401, 9000), ("d", 86401, 3000), ("e", 90000, 30000)]
    txns = spark.createDataFrame(
        [(i, 1, T0 + timedelta(seconds=s), D(a), "SUCCESS") for i, s, a in made],
        "gtw_txn_id string, sender_account_id long, created_at timestamp, amount decimal(15,2), status string",
    )
    accounts = spark.createDataFrame([(1, D("100"))], "account_id long, balance decimal(15,2)")
    got = {r.gtw_txn_id: (r.n_payments, r.total_amount) for r in movements.split_payments(txns, accounts).collect()}
    assert got == {"c": (3, D("21000")), "d": (3, D("21000"))}


def test_day_balances_follow_the_posted_transfers(spark, odd, tmp_path):
    rows = batches.posting_day_balances(spark, odd, f"{tmp_path}/posting").collect()
    by_day, last = defaultdict(D), {}
    assert rows
    for r in sorted(rows, key=lambda r: (r.account_id, r.day)):
        assert r.balance == r.old_balance + r.delta
        assert last.get(r.account_id, r.old_balance) == r.old_balance
        last[r.account_id] = r.balance
        by_day[r.day] += r.delta
    assert not any(by_day.values())
