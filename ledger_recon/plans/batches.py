"""Posting requests as a sequence of daily batches.

Each UTC day is posted against the balances and the used idempotency keys that
the earlier days left, so money received on an earlier day is spendable and a
key posted earlier makes a later request a duplicate.

Two ways to run it, with the same results:

* ``post_days_in_order`` - the daily production job over history: one
  ``posting.post_requests`` per day, each committed to the store before the next starts.
* ``post_days`` - a backfill over many days at once. A day depends on earlier days only
  through what they posted, so repeated passes that judge every open day from the previous
  pass's admissions reach the day-by-day answer in a few distributed jobs instead of one chain
  of jobs per day. Days are committed to the store as soon as they are final, in date order,
  and leave the passes; a restart goes on with the first day that was not committed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, time, timedelta, timezone
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledger_recon.functions.columns import final_status, money, transaction_id
from ledger_recon.operators import posting as po
from ledger_recon.operators import remediate as rm
from ledger_recon.operators.busy_senders import admit_in_rounds, busy_senders
from ledger_recon.operators.sequence import numbered
from ledger_recon.plans.posting import POSTED, post_requests
from ledger_recon.plans.store import Store
from ledger_recon.session import run_dir
from ledger_recon.sources.commits import names_in
from ledger_recon.sources.tables import Tables

RESULT_COLUMNS = ["request_id", "day", "gtw_txn_id", "status", "reject_reason"]


def day_end(ts: str | Column = "ts") -> Column:
    """Midnight after the day of ``ts``: when a day's gateway logs arrive unless told otherwise."""
    return F.to_timestamp(F.date_add(F.to_date(ts), 1))


def _results(store: Store) -> DataFrame:
    return store.facts("settled_requests").select(*RESULT_COLUMNS)


def post_days_in_order(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Post every request day by day, one posting after another; one result row per request.

    ``root`` names the store to go on with. ``post_transfer_batches`` gives the same results with far fewer jobs.
    """
    store = Store(spark, data_dir, root or run_dir(spark, "store"))
    requests = store.table("transfer_requests")
    # One row per calendar day: the loop runs over dates, not over data.
    for (day,) in requests.select(F.to_date("ts")).distinct().orderBy(F.to_date("ts")).collect():
        post_requests(store, requests.where(F.to_date("ts") == F.lit(day)), datetime.combine(day + timedelta(days=1), time(0), timezone.utc))
    return _results(store)


def _join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two sides that both grow with the requests. Every pass joins them again, so neither is gathered for a broadcast."""
    return left.join(right.hint("merge"), on, how)


def _day_opening(base: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Balance of each (sender, day) of ``base`` at the start of that day, given posted ``transfers``.

    Per account, the day's requests are placed after the net changes of
    earlier days in one ordered window; an account has at most one change row
    and one request row per day, so even a hot account's window stays small.
    """
    changes = _moves(transfers, "day").groupBy("account_id", "day").agg(F.sum("amount").alias("change")).withColumn("kind", F.lit(0))
    asks = base.select(F.col("sender_id").alias("account_id"), "day").distinct()
    asks = asks.withColumn("change", F.lit(0).cast(changes.schema["change"].dataType)).withColumn("kind", F.lit(1))
    w = Window.partitionBy("account_id").orderBy(F.col("day"), F.col("kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = changes.unionByName(asks).withColumn("earlier", F.sum("change").over(w)).where(F.col("kind") == 1)
    opening = accounts.select("account_id", "balance")
    return _join(earlier, opening, "account_id").select(
        F.col("account_id").alias("sender_id"),
        "day",
        (F.col("balance") + F.col("earlier")).cast("decimal(15,2)").alias("day_balance"),
    )


def _moves(transfers: DataFrame, *columns: str) -> DataFrame:
    """What successful transfers take from senders and give to receivers."""
    return transfers.where(F.col("status") == "SUCCESS").select(
        *columns,
        F.inline(F.array(
            F.struct(F.col("sender_account_id").alias("account_id"), (-F.col("amount")).alias("amount")),
            F.struct(F.col("receiver_account_id").alias("account_id"), F.col("amount").alias("amount")),
        )),
    )


def _judge(
    open_requests: DataFrame, accounts: DataFrame, used: DataFrame, admitted: DataFrame, busy: DataFrame | None
) -> DataFrame:
    """Judge open days, given the requests that the previous pass admitted on them (``was`` in the result).

    ``accounts`` has the balances before the first open day, ``used`` the keys of stored transfers. What a sender spends
    is carried from day to day within the pass; only what others send it, and keys posted earlier, come from the previous one.
    """
    marked = _join(open_requests, admitted.select("request_id", F.lit(True).alias("was")).distinct(), "request_id", "left")
    earlier = Window.partitionBy("idempotency_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        marked.groupBy("idempotency_key", "day")
        .agg(F.min_by("request_id", F.struct("ts", "request_id")).alias("request_id"), F.max("was").alias("posted"))
        .withColumn("posted", F.max("posted").over(earlier))
        .where("posted IS NULL OR idempotency_key IS NULL")
    )
    kept = _join(firsts, used, "idempotency_key", "left_anti").select("request_id", F.lit(True).alias("kept"))
    judged = _join(marked, kept, "request_id", "left").select(
        "request_id", "day", "ts", "sender_id", "amount", (F.col("amount") * 100).cast("long").alias("cents"),
        F.coalesce(F.col("outcome") == "SUCCESS", F.lit(False)).alias("spends"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("kept", "was")],
        # The first failed rule but for the balance, which comes before the last two.
        po.reject_reason(F.lit(None).cast("decimal(15,2)")).alias("rule"),
    )
    asks = F.col("day").isNotNull() & F.coalesce("rule", F.lit("INVALID_TYPE")).isin("INVALID_TYPE", "NON_POSITIVE_AMOUNT")
    asking, transfers = judged.where(asks), _transfers(marked.where("was"))
    walked = asking if busy is None else asking.join(busy, "sender_id", "left_anti")
    received = transfers.where("status = 'SUCCESS'").groupBy(F.col("receiver_account_id").alias("account_id"), "day").agg(F.sum("amount").alias("amount"))
    decided = po.walk_days(walked, accounts, received)
    if busy is not None:
        decided = decided.unionByName(_judge_busy(asking.join(busy, "sender_id", "left_semi"), accounts, transfers))
    others = judged.where(~asks).withColumns({"short": F.lit(False), "admitted": F.lit(False)}).select(*decided.columns)
    reason = F.when(F.col("short"), "INSUFFICIENT_BALANCE").otherwise(F.col("rule"))
    return decided.unionByName(others).select("request_id", "day", "kept", "was", reason.alias("reject_reason"), "admitted")


def _transfers(requests: DataFrame) -> DataFrame:
    return requests.select(
        "day", F.col("sender_id").alias("sender_account_id"), F.col("receiver_id").alias("receiver_account_id"), "amount",
        final_status("outcome").alias("status"),
    )


def _judge_busy(asking: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """As ``walk_days`` judges, for senders with too many requests to walk; their own spending comes from ``transfers`` too."""
    opened = _join(asking, _day_opening(asking, accounts, transfers), ["sender_id", "day"], "left")
    prepared = opened.where("kept AND rule IS NULL").select(
        "request_id", "ts", "sender_id", F.datediff("day", F.lit("1970-01-01")).alias("day_num"),
        (F.col("day_balance") * 100).cast("long").alias("balance_cents"), F.col("cents").alias("amount_cents"), "spends",
    )
    admission = admit_in_rounds(prepared).select("request_id", "admitted")
    return _join(opened, admission, "request_id", "left").select(
        "request_id", "day", "kept", "was", "rule", (F.col("day_balance") < F.col("amount")).alias("short"),
        F.coalesce("admitted", F.lit(False)).alias("admitted"),
    )


class PassLimitReached(RuntimeError):
    """The passes allowed ran out before every day was settled."""


def post_days(store: Store, arrival: Column | None = None, max_passes: int | None = None) -> None:
    """Post all requests of the store that are not settled yet, as daily batches.

    Each pass judges all open days at once from what the previous pass admitted. When two passes agree on all
    days before some day, that day is final too: the days up to it are committed, and the next
    pass starts from the balances and keys they left. ``arrival`` is the time of the gateway logs, by
    default the end of the day.
    """
    for attempt in store.attempts():
        with attempt:
            _post_open_days(store, day_end() if arrival is None else arrival, max_passes)
    store.merge_commits()


def _open_requests(store: Store) -> DataFrame:
    """Requests that are not settled yet, with their day and what their rules need."""
    settled = store.facts("settled_requests").select("request_id")
    parsed = po.parse_requests(store.table("transfer_requests").join(settled, "request_id", "left_anti")).withColumn("day", F.to_date("ts"))
    # Accounts are looked up twice and may be many, so they are not gathered for a broadcast either.
    return po.validation_inputs(parsed, store.table("accounts").hint("merge"), store.table("gateway"))


def _post_open_days(store: Store, arrival: Column, max_passes: int | None) -> None:
    spark, name = store.spark, uuid.uuid4().hex[:12]
    work = f"{store.root}/postings/{name}"
    _open_requests(store).write.parquet(f"{work}/requests")
    requests = spark.read.parquet(f"{work}/requests")
    last = requests.agg(F.max("day")).first()[0]
    store.table("accounts").select("account_id", "balance").write.parquet(f"{work}/opening")
    opening = spark.read.parquet(f"{work}/opening")
    keys = store.table("gateway_txn").select("idempotency_key")
    _join(keys, requests, "idempotency_key", "left_semi").distinct().write.parquet(f"{work}/used_keys")
    used = spark.read.parquet(f"{work}/used_keys")
    admitted, upto = spark.createDataFrame([], "request_id long, day date"), None
    written: list[str] = []
    if last is None:
        return
    busy = busy_senders(requests)
    for number in count(1):
        if max_passes and number > max_passes:
            raise PassLimitReached(f"{last} is not settled after {max_passes} passes; run again to go on")
        later = requests if upto is None else requests.where(F.col("day") > F.lit(upto))
        accounts, keys = opening, used
        if written:
            changes = spark.read.parquet(*[f"{w}/part=balance_changes" for w in written]).select("account_id", "delta")
            accounts = rm.with_balance_changes(opening, changes)
            keys = used.union(spark.read.parquet(*[f"{w}/part=gateway_txn" for w in written]).select("idempotency_key"))
        _judge(later, accounts, keys, admitted, busy).write.parquet(f"{work}/passes/{number:04d}")
        judged = spark.read.parquet(f"{work}/passes/{number:04d}")
        # The earliest day on which the two passes admitted different requests.
        changed = judged.where("admitted != was").agg(F.min("day")).first()[0]
        final = F.col("day") <= F.lit(changed or last)
        out = f"{work}/days-{number:04d}"
        _write_days(store, _join(later.where(final), judged.drop("day"), "request_id"), arrival, out)
        store.commit_folder(f"days-{name}-{number}", f"{out}/part=", POSTED)
        written.append(out)
        if changed in (None, last):
            return
        admitted, upto = judged.where(F.col("admitted") & ~final).select("request_id", "day"), changed


def post_transfer_batches(
    spark: SparkSession, data_dir: str, root: str | None = None, max_passes: int | None = None
) -> DataFrame:
    """Post every request as daily batches, each day starting from what the earlier days left.

    Returns one row per request: its day, and the transfer id and status if posted, else the reject reason.
    ``root`` names the store to go on with.
    """
    store = Store(spark, data_dir, root or run_dir(spark, "store"))
    post_days(store, max_passes=max_passes)
    return _results(store)


def posting_day_balances(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every account's balance at the end of each day of the daily posting."""
    t = Tables(spark, data_dir)
    results = post_transfer_batches(spark, data_dir, root).where("status = 'SUCCESS'").select("request_id", "day")
    posted = po.parse_requests(t.transfer_requests).join(results, "request_id")
    return po.day_balances(posted, t.accounts, t.transfer_requests.select(F.to_date("ts").alias("day")))


def _write_days(store: Store, judged: DataFrame, arrival: Column, out: str) -> None:
    """Write all outputs of final days at once, each under its own ``part``."""
    posted = F.col("admitted")
    reason = F.coalesce("reject_reason", F.when(F.col("kept"), "INSUFFICIENT_BALANCE").otherwise("DUPLICATE"))
    settled = judged.select(
        "request_id", "day", F.when(posted, transaction_id("idempotency_key")).alias("gtw_txn_id"),
        F.when(posted, final_status("outcome")).alias("status"), F.when(~posted, reason).alias("reject_reason"),
    )
    transfers = numbered(
        judged.where(posted).select(
            transaction_id("idempotency_key").alias("gtw_txn_id"), "idempotency_key", "gateway_id",
            F.col("sender_id").alias("sender_account_id"), F.col("receiver_id").alias("receiver_account_id"), "amount",
            final_status("outcome").alias("status"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
            arrival.alias("log_timestamp"),
        ), "n",
    )
    last_txn, last_log = (store.top_id(t) for t in ("transaction_log", "gateway_logs"))
    side = F.inline(F.array(
        F.struct(F.lit(1).alias("side"), F.col("sender_account_id").alias("account_id"), F.lit("DEBIT").alias("entry_type")),
        F.struct(F.lit(2).alias("side"), F.col("receiver_account_id").alias("account_id"), F.lit("CREDIT").alias("entry_type")),
    ))
    ledger = transfers.where("status = 'SUCCESS'").select("n", "gtw_txn_id", "amount", "status", "created_at", side)
    parts = {
        "settled_requests": settled,
        "gateway_txn": transfers.drop("n", "log_timestamp"),
        "transaction_log": ledger.withColumn("txn_id", F.lit(last_txn) + 2 * (F.col("n") - 1) + F.col("side")).drop("n", "side"),
        "gateway_logs": transfers.select(
            (F.lit(last_log) + F.col("n")).alias("log_id"), "gtw_txn_id", "gateway_id", "amount", "status", "log_timestamp",
            F.lit(False).alias("processed_flag"),
        ),
        "balance_changes": _moves(transfers).groupBy("account_id").agg(money(F.sum("amount")).alias("delta")),
    }
    union = None
    for part, rows in parts.items():
        rows = rows.withColumn("part", F.lit(part))
        union = rows if union is None else union.unionByName(rows, allowMissingColumns=True)
    union.write.partitionBy("part").parquet(out)
    # A part without rows gets an empty table of its own.
    for part in set(parts) - {n.removeprefix("part=") for n in names_in(store.spark, out)}:
        store.spark.createDataFrame([], union.drop("part").schema).write.parquet(f"{out}/part={part}")
