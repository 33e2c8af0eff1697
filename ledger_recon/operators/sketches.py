"""Approximate statistics for tuning and dashboards, each computed in one distributed pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.operators.reports import with_delay


def arrival_delay_quantiles(
    logs: DataFrame, txns: DataFrame, fractions=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate delay quantiles per gateway, to choose the lateness tolerance.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is
    at most ``1 / accuracy`` of the group size.
    """
    pairs = with_delay(logs.select("gateway_id", "gtw_txn_id", "log_timestamp"), txns)
    q = F.percentile_approx("delay_s", list(fractions), accuracy)
    return pairs.groupBy("gateway_id").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "gateway_id",
        "n",
        *[F.col("__q")[i].cast("long").alias(f"p{round(f * 100)}_s") for i, f in enumerate(fractions)],
    )


def distinct_senders_approx(txns: DataFrame, lg_k: int = 14) -> DataFrame:
    """Transfers and an estimate of distinct paying accounts per gateway and UTC day.

    A DataSketches HLL sketch per group (``2**lg_k`` buckets, relative standard
    error about ``1.04 / sqrt(2**lg_k)``, 0.8% by default), merged across tasks.
    Small groups are counted exactly, as the sketch keeps a plain list of
    hashes until it fills.
    """
    return txns.groupBy("gateway_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sender_account_id", lg_k)).cast("double").alias("n_senders"),
    )


def top_receivers(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all CREDIT rows, with their credit-row counts.

    Counting per account is one partially aggregated pass (a hot account is
    summed on the map side); the total is a scalar subquery over the same rows.
    The counts are exact, which is within any tolerance an estimate would need.
    """
    credits = ledger.where(F.col("entry_type") == "CREDIT").select("account_id")
    total = credits.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (
        credits.groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("est_credits"))
        .where(F.col("est_credits") >= F.lit(share) * total)
    )
