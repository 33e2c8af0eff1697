"""Balance admission for senders with so many requests that one task should not walk them in order.

The balance left only falls, which settles most requests together. Take the balance a sender has at some point. Requests
above it can never be paid. Those of up to half of it are all paid until half is spent, and where that happens follows
from running totals. A larger one is paid if what the small ones before it left is enough, and then half is spent too.
So each round settles everything up to the point where the balance has halved: a balance
of a billion takes some forty rounds at most, however many requests there are, and far fewer as a rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.operators.sequence import with_running_totals

# Senders with more requests than this are settled in rounds; a task walks so many in seconds.
BUSY = 1_000_000
GROUP = ["sender_id", "day_num"]


def busy_senders(requests: DataFrame, above: int = BUSY) -> DataFrame | None:
    """``sender_id`` of those with more than ``above`` requests, or None if there are none."""
    busy = requests.where("sender_id IS NOT NULL").groupBy("sender_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > above)
    busy = busy.select("sender_id").checkpoint()
    return None if busy.isEmpty() else busy


def admit_in_rounds(prepared: DataFrame) -> DataFrame:
    """Admission of every request with the balance before and after it, as walking them in order gives.

    ``prepared`` has request_id, ts, sender_id, day_num, balance_cents, amount_cents (above 0) and spends.
    """
    one = prepared.withColumn("one", F.lit(1).cast("long"))
    rows = with_running_totals(one, GROUP, ["ts", "request_id"], {"position": "one"}).drop("one", "position_all").checkpoint()
    left = rows.where("spends AND amount_cents <= balance_cents").select(*GROUP, "position", "amount_cents", F.col("balance_cents").alias("has"))
    paid = []
    while paid == [] or not left.isEmpty():
        small = F.when(2 * F.col("amount_cents") <= F.col("has"), F.col("amount_cents")).otherwise(0)
        run = with_running_totals(left.withColumn("small", small), GROUP, ["position"], {"spent": "small"}).drop("spent_all").checkpoint()
        halves = F.when(F.col("small") > 0, 2 * F.col("spent") > F.col("has")).otherwise(F.col("has") - F.col("spent") >= F.col("amount_cents"))
        spent = F.col("spent") + F.when(F.col("small") > 0, 0).otherwise(F.col("amount_cents"))
        stops = run.where(halves).groupBy(*GROUP).agg(F.min("position").alias("stop"), F.min_by(spent, "position").alias("gone"))
        run = run.join(stops, GROUP, "left")
        paid.append(run.where("position = stop OR (small > 0 AND (stop IS NULL OR position < stop))").select(*GROUP, "position"))
        left = (
            run.where("position > stop AND amount_cents <= has - gone")
            .select(*GROUP, "position", "amount_cents", (F.col("has") - F.col("gone")).alias("has"))
            .checkpoint()
        )
    settled = reduce(DataFrame.unionByName, paid).withColumn("paid", F.lit(True))
    cost = F.when(F.col("paid"), F.col("amount_cents")).otherwise(0)
    rows = rows.join(settled, [*GROUP, "position"], "left").withColumn("cost", cost)
    before = F.col("balance_cents") - F.col("spent") + F.col("cost")
    return with_running_totals(rows, GROUP, ["position"], {"spent": "cost"}).select(
        "request_id", "sender_id",
        # A request that moves no money only needs the balance to be there.
        F.when(F.col("spends"), F.coalesce("paid", F.lit(False))).otherwise(before >= F.col("amount_cents")).alias("admitted"),
        before.alias("before_cents"), (before - F.col("cost")).alias("after_cents"),
    )
