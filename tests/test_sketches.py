"""Approximate statistics stay within their stated error of the exact values."""

from pyspark.sql import functions as F

from ledger_recon.operators import reports, sketches
from ledger_recon.sources.tables import Tables


def test_delay_quantiles_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.gateway_id: r for r in sketches.arrival_delay_quantiles(t.gateway_logs, t.gateway_txn).collect()}
    delays = {}
    for r in reports.with_delay(t.gateway_logs, t.gateway_txn).select("gateway_id", "delay_s").collect():
        delays.setdefault(r.gateway_id, []).append(r.delay_s)
    for gid, values in delays.items():
        n = len(values)
        assert got[gid].n == n
        for f, q in ((0.5, got[gid].p50_s), (0.9, got[gid].p90_s), (0.99, got[gid].p99_s)):
            assert sum(v <= q for v in values) >= (f - 0.01) * n
            assert sum(v < q for v in values) <= (f + 0.01) * n


def test_distinct_senders_within_five_percent(spark, sf001):
    txns = Tables(spark, sf001).gateway_txn
    exact = txns.groupBy("gateway_id", F.to_date("created_at").alias("day")).agg(
        F.countDistinct("sender_account_id").alias("exact"))
    got = sketches.distinct_senders_approx(txns).join(exact, ["gateway_id", "day"])
    assert got.where(F.abs(F.col("n_senders") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_top_receivers_hold_one_percent(spark, sf001):
    ledger = Tables(spark, sf001).transaction_log
    credits = ledger.where("entry_type = 'CREDIT'")
    n = credits.count()
    exact = {r.account_id: r["count"] for r in credits.groupBy("account_id").count().collect()}
    got = {r.account_id: r.est_credits for r in sketches.top_receivers(ledger).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.009 * n and abs(c - exact[a]) <= 0.001 * n for a, c in got.items())
