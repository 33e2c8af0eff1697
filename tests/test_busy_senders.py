"""Requests of busy senders, settled in rounds, get what walking them in order gives. All requests are made up."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from ledger_recon.operators import busy_senders, posting

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
COLUMNS = "request_id long, ts timestamp, sender_id long, day_num int, balance_cents long, amount_cents long, spends boolean"


def _requests(seed):
    rng, rows = random.Random(seed), []
    for sender, balance, top in [(1, 100_000, 3_000), (2, 5_000, 20_000), (3, 0, 10), (4, 10**9, 100), (5, 777, 777)]:
        for day in (0, 1):
            rows += [(sender, day, balance, rng.randint(1, top), rng.random() < 0.8) for _ in range(80)]
    # Large and small amounts in turn, which leave the balance just too low again and again.
    rows += [(6, 0, 200, a, True) for i in range(40) for a in (1, 200 - i)]
    return [(i, T0 + timedelta(seconds=i // 3), s, d, b, a, sp) for i, (s, d, b, a, sp) in enumerate(rows)]


@pytest.mark.parametrize("seed", [1, 2])
def test_rounds_equal_the_walk(spark, seed):
    prepared = spark.createDataFrame(_requests(seed), COLUMNS)
    walked = posting.fold_admissions(prepared).collect()
    busy = busy_senders.busy_senders(prepared, above=79)
    assert busy.count() == 6
    some = busy.where("sender_id != 4")
    assert sorted(posting.fold_admissions(prepared, busy if seed == 1 else some).collect()) == sorted(walked)


def test_nobody_is_busy(spark):
    assert busy_senders.busy_senders(spark.createDataFrame([(1,), (None,)], "sender_id long")) is None
