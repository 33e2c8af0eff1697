"""Posting a batch of transfer requests: parse, validate, dedupe, admit, then record.

The outputs are the rows a posting appends - transfers, ledger pairs and
gateway logs - plus a new balance snapshot and one reject row per request that
was not posted.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.functions.columns import (
    final_status,
    money,
    parse_amount,
    parse_long,
    transaction_id,
    ts_literal,
)
from ledger_recon.operators.busy_senders import admit_in_rounds, busy_senders
from ledger_recon.operators.remediate import apply_deltas, posting_deltas
from ledger_recon.operators.sequence import assign_ids_after
from ledger_recon.session import checkpoint_root

TRANSFER_COLUMNS = [
    "gtw_txn_id", "idempotency_key", "gateway_id", "sender_account_id", "receiver_account_id", "amount", "status",
    "created_at", "updated_at",
]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed account ids and amounts from the text of a form; unparseable fields become null."""
    return requests.select(
        "request_id",
        "idempotency_key",
        "ts",
        parse_long("sender").alias("sender_id"),
        parse_long("receiver").alias("receiver_id"),
        parse_amount("amount").alias("amount"),
        "txn_type",
        "outcome",
    ).withColumn(
        "parse_ok", F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull() & F.col("amount").isNotNull()
    )


def route_gateway(gateways: DataFrame) -> DataFrame:
    """The gateway that carries each transfer type: the smallest id of that type."""
    return gateways.groupBy("type").agg(F.min("gateway_id").alias("gateway_id"))


def _type_key(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.rtrim(col))


def validation_inputs(parsed: DataFrame, accounts: DataFrame, gateways: DataFrame) -> DataFrame:
    """Parsed requests with the sender's balance, the receiver's existence and the routed gateway.

    The account and route lookups are left joins that Spark broadcasts when
    the sides are small, or shuffles (splitting hot accounts) when they are not.
    """
    senders = accounts.select(F.col("account_id").alias("sender_id"), F.col("balance").alias("sender_balance"))
    receivers = accounts.select(F.col("account_id").alias("receiver_id"), F.lit(True).alias("receiver_ok"))
    routes = route_gateway(gateways).select(F.col("type").alias("__type_key"), F.col("gateway_id"))
    return (
        parsed.join(senders, "sender_id", "left")
        .join(receivers, "receiver_id", "left")
        .withColumn("__type_key", _type_key("txn_type"))
        .join(routes, "__type_key", "left")
        .drop("__type_key")
    )


def reject_reason(balance: str | Column = "sender_balance") -> Column:
    """The first failed rule, else null; ``balance`` is the sender balance the request is judged against."""
    b = F.col(balance) if isinstance(balance, str) else balance
    return (
        F.when(~F.col("parse_ok"), "UNPARSEABLE")
        .when(F.col("sender_balance").isNull(), "NO_SENDER")
        .when(F.col("receiver_ok").isNull(), "NO_RECEIVER")
        .when(F.col("sender_id") == F.col("receiver_id"), "SAME_ACCOUNT")
        .when(b < F.col("amount"), "INSUFFICIENT_BALANCE")
        .when(F.col("gateway_id").isNull(), "INVALID_TYPE")
        .when(F.col("amount") <= 0, "NON_POSITIVE_AMOUNT")
    )


def validate_transfers(parsed: DataFrame, accounts: DataFrame, gateways: DataFrame) -> DataFrame:
    """Parsed requests with ``reject_reason`` (the first failed rule, else null) and ``gateway_id``.

    Each request is judged alone against the balances in ``accounts``.
    """
    return validation_inputs(parsed, accounts, gateways).withColumn("reject_reason", reject_reason()).drop(
        "receiver_ok"
    )


def dedupe_requests(requests: DataFrame, txns: DataFrame) -> DataFrame:
    """One request per exact idempotency key (earliest ts, then id), unless a transfer already used the key.

    An aggregate with ``min_by``: a key submitted very many times is reduced
    on the map side.
    """
    used = txns.select("idempotency_key").where(F.col("idempotency_key").isNotNull()).distinct()
    firsts = requests.groupBy("idempotency_key").agg(
        F.min_by("request_id", F.struct("ts", "request_id")).alias("request_id"),
        F.count(F.lit(1)).alias("n_submissions"),
    )
    return firsts.join(used, "idempotency_key", "left_anti").select("request_id", "idempotency_key", "n_submissions")


ADMISSION_SCHEMA = "request_id long, sender_id long, admitted boolean, before_cents long, after_cents long"


def _admission_fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk rows sorted by (sender, day, ts, request_id), carrying one sender-day's remaining balance.

    Only the current group's balance is held, so memory does not grow with a
    sender's number of requests.
    """
    current, remaining = None, 0
    for pdf in batches:
        n = len(pdf)
        senders = pdf["sender_id"].to_numpy()
        days = pdf["day_num"].to_numpy()
        opening = pdf["balance_cents"].to_numpy()
        amount = pdf["amount_cents"].to_numpy()
        spends = pdf["spends"].to_numpy()
        admitted = np.zeros(n, dtype=bool)
        before = np.empty(n, dtype=np.int64)
        after = np.empty(n, dtype=np.int64)
        for i in range(n):
            group = (senders[i], days[i])
            if group != current:
                current, remaining = group, int(opening[i])
            before[i] = remaining
            if remaining >= amount[i]:
                admitted[i] = True
                if spends[i]:
                    remaining -= int(amount[i])
            after[i] = remaining
        yield pd.DataFrame(
            {
                "request_id": pdf["request_id"].to_numpy(),
                "sender_id": senders,
                "admitted": admitted,
                "before_cents": before,
                "after_cents": after,
            }
        )


def fold_admissions(prepared: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Admission over rows with request_id, ts, sender_id, day_num, balance_cents, amount_cents, spends.

    Rows are hash-partitioned by sender and sorted, then folded in one streaming
    pass per partition; the answer for one request depends on every earlier
    request of its sender that day, so those are walked in order by one task,
    without ever being collected. The requests of ``busy`` senders are settled in rounds by many tasks instead.
    """
    walked = prepared if busy is None else prepared.join(busy, "sender_id", "left_anti")
    folded = (
        walked.repartition("sender_id")
        .sortWithinPartitions("sender_id", "day_num", "ts", "request_id")
        .mapInPandas(_admission_fold, ADMISSION_SCHEMA)
    )
    if busy is not None:
        folded = folded.unionByName(admit_in_rounds(prepared.join(busy, "sender_id", "left_semi")))
    return folded.select(
        "request_id",
        "sender_id",
        "admitted",
        money(F.col("before_cents").cast("decimal(17,0)") / 100).alias("balance_before"),
        money(F.col("after_cents").cast("decimal(17,0)") / 100).alias("balance_after"),
    )


# What moves an account's balance, in the order in which it counts on a day.
_OPENS, _RECEIVES, _ASKS = range(3)
WALKED_SCHEMA = "request_id long, day_num int, kept boolean, was boolean, rule string, short boolean, admitted boolean"


def _day_fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk rows sorted by (account, day, kind, ts, request_id), carrying one account's balance from day to day."""
    current, left, today, opening = None, 0, None, 0
    for pdf in batches:
        short, admitted = [], []
        columns = ("account_id", "day_num", "kind", "cents", "spends", "contends")
        for account, day, kind, cents, spends, contends in zip(*(pdf[c].tolist() for c in columns), strict=True):
            if account != current:
                current, left, today = account, 0, None
            if kind == _OPENS:
                left = cents
            elif kind == _RECEIVES:
                left += cents
            else:
                if day != today:
                    today, opening = day, left
                paid = contends and left >= cents
                if paid and spends:
                    left -= cents
                short.append(opening < cents)
                admitted.append(paid)
        asked = pdf.loc[pdf["kind"] == _ASKS, ["request_id", "day_num", "kept", "was", "rule"]]
        yield asked.assign(short=np.array(short, dtype=bool), admitted=np.array(admitted, dtype=bool))


def walk_days(requests: DataFrame, accounts: DataFrame, received: DataFrame) -> DataFrame:
    """Admit requests of many days, each sender's in order, against what is left of all that came before.

    ``received`` has the ``amount`` that each ``account_id`` receives on a ``day``, to be spent from the next day on.
    Only requests that are ``kept`` and break no other ``rule`` are admitted; ``short`` tells which exceed the balance
    that their day began with. An account's rows are walked in order by one task that holds only its balance.
    """
    day_num = F.datediff("day", F.lit("1970-01-01"))
    rows = requests.select(
        F.col("sender_id").alias("account_id"), day_num.alias("day_num"), F.lit(_ASKS).alias("kind"), "ts", "request_id", "cents", "spends",
        (F.col("kept") & F.col("rule").isNull()).alias("contends"), "kept", "was", "rule",
    )
    opens = accounts.select("account_id", F.lit(-(2**31)).alias("day_num"), F.lit(_OPENS).alias("kind"), (F.col("balance") * 100).cast("long").alias("cents"))
    receives = received.select("account_id", (day_num + 1).alias("day_num"), F.lit(_RECEIVES).alias("kind"), (F.col("amount") * 100).cast("long").alias("cents"))
    return (
        rows.unionByName(opens.unionByName(receives), allowMissingColumns=True)
        .fillna(0, ["request_id", "cents"])
        .fillna(False, ["spends", "contends", "kept", "was"])
        .repartition("account_id")
        .sortWithinPartitions("account_id", "day_num", "kind", "ts", "request_id")
        .drop("ts")
        .mapInPandas(_day_fold, WALKED_SCHEMA)
        .withColumn("day", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_num")))
        .select("request_id", "day", "kept", "was", "rule", "short", "admitted")
    )


def admit_transfers(candidates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Admit each sender's requests in (ts, request_id) order against what earlier ones leave.

    A request is admitted when the remaining balance covers it; only admitted
    SUCCESS requests spend. Money received in the batch is not spendable in it.
    ``candidates`` needs request_id, ts, sender_id, amount and outcome.
    """
    balances = accounts.select(
        F.col("account_id").alias("sender_id"), (F.col("balance") * 100).cast("long").alias("balance_cents")
    )
    prepared = candidates.join(balances, "sender_id", "inner").select(
        "request_id",
        "ts",
        "sender_id",
        F.lit(0).alias("day_num"),
        "balance_cents",
        (F.col("amount") * 100).cast("long").alias("amount_cents"),
        F.coalesce(F.col("outcome") == "SUCCESS", F.lit(False)).alias("spends"),
    )
    return fold_admissions(prepared, busy_senders(candidates))


def admissions(candidates: DataFrame, accounts: DataFrame) -> DataFrame:
    """``request_id`` and ``admitted`` of every candidate, as ``admit_transfers`` decides.

    A sender whose balance covers all they ask for is admitted whole, which one aggregate finds however many
    requests there are. Only the requests of the others are walked in order.
    ``candidates`` also needs sender_balance and is read several times.
    """
    asked = F.sum(F.greatest("amount", F.lit(0)))
    short = candidates.groupBy("sender_id").agg(asked.alias("asked"), F.max("sender_balance").alias("has")).where("asked > has")
    walked = admit_transfers(candidates.join(short, "sender_id", "left_semi"), accounts).select("request_id", "admitted")
    return walked.unionByName(candidates.join(short, "sender_id", "left_anti").select("request_id", F.lit(True).alias("admitted")))


def transfer_ids(requests: DataFrame, digits: int = 32) -> DataFrame:
    """A stable transfer id per request, derived from its idempotency key."""
    return requests.select("request_id", transaction_id("idempotency_key", digits).alias("gtw_txn_id"))


class Posting:
    """The outputs of posting one batch: transfers, ledger rows, logs, balances and rejects.

    Each output is built when first used; ledger rows and logs need fresh ids,
    which take a ranking job, so a caller that only wants transfers pays for
    nothing else.
    """

    def __init__(self, validated, kept, candidates, admission, transfers, accounts, ledger, logs, as_of, digits):
        self.validated = validated
        self.kept = kept
        self.candidates = candidates
        self.admission = admission
        self.transfers = transfers
        self._accounts, self._ledger, self._logs = accounts, ledger, logs
        self._as_of, self._digits = as_of, digits

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger_entries(self.transfers, self._ledger)

    @cached_property
    def logs(self) -> DataFrame:
        return gateway_log_rows(self.transfers, self._logs, self._as_of)

    @cached_property
    def balances(self) -> DataFrame:
        return apply_deltas(self._accounts, posting_deltas(self.transfers), "report").select(
            "account_id", "old_balance", "delta", "balance"
        )

    @cached_property
    def rejects(self) -> DataFrame:
        return reject_rows(self.validated, self.kept, self.admission)


def candidates_of(validated: DataFrame, kept: DataFrame) -> DataFrame:
    """Deduplicated requests that pass every rule but possibly the balance check."""
    ok = F.col("reject_reason").isNull() | (F.col("reject_reason") == "INSUFFICIENT_BALANCE")
    return validated.join(kept.select("request_id"), "request_id", "left_semi").where(ok)


def posted_transfers(candidates: DataFrame, admission: DataFrame, digits: int = 32) -> DataFrame:
    """Transfer rows of the admitted requests; status follows the gateway's answer."""
    admitted = admission.where(F.col("admitted")).select("request_id")
    return candidates.join(admitted, "request_id", "left_semi").select(
        transaction_id("idempotency_key", digits).alias("gtw_txn_id"),
        "idempotency_key",
        "gateway_id",
        F.col("sender_id").alias("sender_account_id"),
        F.col("receiver_id").alias("receiver_account_id"),
        "amount",
        final_status("outcome").alias("status"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )


def reject_rows(validated: DataFrame, kept: DataFrame, admission: DataFrame) -> DataFrame:
    """One row per request not posted: its rule, else DUPLICATE, else INSUFFICIENT_BALANCE."""
    k = kept.select("request_id", F.lit(True).alias("__kept"))
    a = admission.select("request_id", "admitted")
    j = validated.select("request_id", "reject_reason").join(k, "request_id", "left").join(a, "request_id", "left")
    reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("__kept").isNull(), "DUPLICATE")
        .otherwise("INSUFFICIENT_BALANCE")
    )
    return j.where(~F.coalesce(F.col("admitted"), F.lit(False))).select("request_id", reason.alias("reject_reason"))


def ledger_entries(transfers: DataFrame, existing: DataFrame) -> DataFrame:
    """A DEBIT of the sender and a CREDIT of the receiver per successful transfer, with fresh txn ids.

    Both rows come from one scan (``inline`` of a two-element array).
    """
    ok = transfers.where(F.col("status") == "SUCCESS")
    rows = ok.select(
        "gtw_txn_id",
        "amount",
        "created_at",
        F.inline(
            F.array(
                F.struct(F.col("sender_account_id").alias("account_id"), F.lit("DEBIT").alias("entry_type")),
                F.struct(F.col("receiver_account_id").alias("account_id"), F.lit("CREDIT").alias("entry_type")),
            )
        ),
    )
    return assign_ids_after(rows, ["gtw_txn_id", "entry_type"], "txn_id", existing, "txn_id").select(
        "txn_id", "gtw_txn_id", "account_id", "entry_type", "amount", F.lit("SUCCESS").alias("status"), "created_at"
    )


def gateway_log_rows(transfers: DataFrame, existing: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """One unprocessed gateway log per transfer, whatever its status, with fresh log ids."""
    rows = transfers.select("gtw_txn_id", "gateway_id", "amount", "status")
    return assign_ids_after(rows, ["gtw_txn_id"], "log_id", existing, "log_id").select(
        "log_id",
        "gtw_txn_id",
        "gateway_id",
        "amount",
        "status",
        ts_literal(as_of).alias("log_timestamp"),
        F.lit(False).alias("processed_flag"),
    )


def post_transfers(
    requests: DataFrame,
    accounts: DataFrame,
    gateways: DataFrame,
    txns: DataFrame,
    ledger: DataFrame,
    logs: DataFrame,
    as_of: datetime | str | Column,
    digits: int = 32,
    rejected: DataFrame | None = None,
) -> Posting:
    """Post a batch: validate, dedupe and admit the requests, then derive every output.

    A repost never posts a key twice: keys already used by transfers in
    ``txns`` keep no request. Requests in ``rejected``, the reject rows of
    earlier postings, stay rejected even if their sender has money by now.
    """
    if rejected is not None:
        requests = requests.join(rejected.select("request_id"), "request_id", "left_anti")
    validated = validate_transfers(parse_requests(requests), accounts, gateways)
    kept = dedupe_requests(requests, txns)
    checkpoint_root(requests.sparkSession)
    candidates = candidates_of(validated, kept).checkpoint()
    admission = admissions(candidates, accounts).checkpoint()
    transfers = posted_transfers(candidates, admission, digits)
    return Posting(validated, kept, candidates, admission, transfers, accounts, ledger, logs, as_of, digits)


def day_balances(posted: DataFrame, accounts: DataFrame, days: DataFrame) -> DataFrame:
    """Every account's balance at the end of each of ``days`` (column ``day``), also where it didn't move.

    ``posted`` holds the transfers of those days with their ``day``, ``sender_id``, ``receiver_id`` and ``amount``.
    """
    net = posted.select("day", F.inline(F.array(
        F.struct(F.col("sender_id").alias("account_id"), (-F.col("amount")).alias("amount")),
        F.struct(F.col("receiver_id").alias("account_id"), F.col("amount").alias("amount")),
    ))).groupBy("account_id", "day").agg(F.sum("amount").alias("delta"))
    # One value per calendar day, however many rows there are.
    calendar = days.agg(F.collect_set("day")).scalar()
    upto = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    delta = F.coalesce("delta", F.lit(0))
    return (
        accounts.select("account_id", F.col("balance").alias("opening"), F.explode(calendar).alias("day"))
        .join(net, ["account_id", "day"], "left")
        .withColumn("balance", F.col("opening") + F.sum(delta).over(upto))
        .select("day", "account_id", money(F.col("balance") - delta).alias("old_balance"), money(delta).alias("delta"),
                money(F.col("balance")).alias("balance"))
    )
