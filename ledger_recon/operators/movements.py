"""Reports on how money moved: statements, settlement between banks, split payments, unidentified logs, rechecks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.columns import money, seconds_between
from ledger_recon.operators.reconcile import LARGE_RATIO, LARGE_THRESHOLD, ledger_result, ledger_totals
from ledger_recon.operators.sequence import with_running_totals, with_totals_between
from ledger_recon.session import checkpoint_root

DAY_S = 86_400


def account_statements(ledger: DataFrame, txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every posting and reversal of each account in time order, with the balance it left.

    The last movement leaves the account's current balance; the others are worked out backwards from it.
    A ledger row of a rolled-back transfer moves the money a second time, the other way, when it was rolled back.
    """
    amount = F.when(F.col("entry_type") == "CREDIT", F.col("amount")).when(F.col("entry_type") == "DEBIT", -F.col("amount"))
    rows = ledger.select("account_id", "txn_id", "gtw_txn_id", F.col("created_at").alias("moved_at"), F.coalesce(amount, F.lit(0)).alias("change"))
    undone = txns.where("status = 'ROLLEDBACK'").groupBy("gtw_txn_id").agg(F.max("updated_at").alias("moved_at"))
    reversals = rows.drop("moved_at").join(undone, "gtw_txn_id").withColumn("change", -F.col("change"))
    moves = rows.withColumn("kind", F.lit("POSTING")).unionByName(reversals.withColumn("kind", F.lit("REVERSAL")))
    known = moves.join(accounts.select("account_id"), "account_id", "left_semi").withColumn("one", F.lit(1).cast("long"))
    run = with_running_totals(
        known, ["account_id"], ["moved_at", "kind", "txn_id", "gtw_txn_id", "change"], {"position": "one", "moved": "change"}
    )
    return run.join(accounts.select("account_id", "balance"), "account_id").select(
        "account_id", F.col("position").cast("long").alias("position"), "txn_id", "kind", "gtw_txn_id", "moved_at",
        money(F.col("change")).alias("change"),
        (F.col("balance") - F.col("moved_all") + F.col("moved")).cast("decimal(25,2)").alias("balance_after"),
    )


def interbank_settlement(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """What each pair of banks owes each other per UTC day for successful transfers, and who pays the difference."""
    banks = accounts.select("account_id", "bank_id")
    between = (
        txns.where("status = 'SUCCESS'")
        .select(F.to_date("created_at").alias("day"), "sender_account_id", "receiver_account_id", "amount")
        .join(banks.toDF("sender_account_id", "sender_bank"), "sender_account_id")
        .join(banks.toDF("receiver_account_id", "receiver_bank"), "receiver_account_id")
        .where("sender_bank != receiver_bank")
    )

    def sent(forward: bool) -> Column:
        way = F.col("sender_bank") < F.col("receiver_bank")
        return F.sum(F.when(way if forward else ~way, F.col("amount")).otherwise(0)).cast("decimal(25,2)")

    pairs = between.groupBy(
        "day", F.least("sender_bank", "receiver_bank").alias("bank_a"), F.greatest("sender_bank", "receiver_bank").alias("bank_b")
    ).agg(sent(True).alias("a_to_b"), sent(False).alias("b_to_a"), F.count(F.lit(1)).alias("n_transfers"))
    payer = F.when(F.col("a_to_b") > F.col("b_to_a"), F.col("bank_a")).when(F.col("a_to_b") < F.col("b_to_a"), F.col("bank_b"))
    net = F.abs(F.col("a_to_b") - F.col("b_to_a")).cast("decimal(25,2)")
    return pairs.withColumns({"payer": payer, "net_amount": net})


def split_payments(txns: DataFrame, accounts: DataFrame, window_s: int = DAY_S) -> DataFrame:
    """Payments below the large limit that, with the sender's others of the ``window_s`` before, would count as large."""
    senders = accounts.select(F.col("account_id").alias("sender_account_id"), F.col("balance").alias("sender_balance"))
    small = txns.where((F.col("status") == "SUCCESS") & (F.col("amount") < LARGE_THRESHOLD) & F.col("created_at").isNotNull()).select(
        "gtw_txn_id", "sender_account_id", "created_at", "amount"
    )

    def large(total: str) -> Column:
        return (F.col(total) >= LARGE_THRESHOLD) & (F.col(total) >= F.lit(LARGE_RATIO) * F.col("sender_balance"))

    # Amounts above 0 are all a window can add up, so a sender whose sum of these stays below the limits has no such window.
    sums = small.where("amount > 0").groupBy("sender_account_id").agg(F.sum("amount").alias("sum"))
    possible = sums.join(senders, "sender_account_id").where(large("sum")).select("sender_account_id", "sender_balance")
    upto = F.unix_micros("created_at")
    payments = small.join(possible, "sender_account_id").withColumns(
        {"upto": upto, "after": upto - F.lit(window_s * 1_000_000), "one": F.lit(1).cast("long")}
    )
    totals = with_totals_between(
        payments, payments, ["sender_account_id"], "upto", "after", "upto", {"n_payments": "one", "total_amount": "amount"}
    )
    return totals.where(large("total_amount")).select(
        "gtw_txn_id", "sender_account_id", "created_at", "amount", F.col("n_payments").cast("long").alias("n_payments"),
        F.col("total_amount").cast("decimal(25,2)").alias("total_amount"), "sender_balance",
    )


def circular_payments(txns: DataFrame, window_h: int = 168) -> DataFrame:
    """Rings of two or three successful payments that bring money back to its sender within ``window_h`` hours.

    Rings are first looked for among accounts, per stretch of time as long as the window, and payments are joined only along
    the rings found. Three accounts are found from the one with the fewest partners, so an account that
    everyone pays is never paired with all its partners.
    """
    checkpoint_root(txns.sparkSession)
    width = window_h * 3_600_000_000
    payments = txns.where("status = 'SUCCESS' AND created_at IS NOT NULL AND sender_account_id != receiver_account_id").select(
        "gtw_txn_id", F.col("sender_account_id").alias("a"), F.col("receiver_account_id").alias("b"), "created_at", "amount",
        F.unix_micros("created_at").alias("at"),
    )
    # A ring belongs to the stretch of its first payment; the others lie in that stretch or the next.
    stretch = F.floor(F.col("at") / F.lit(width))
    placed = payments.withColumn("span", F.explode(F.array(stretch, stretch - 1))).withColumn("opens", F.col("span") == stretch)
    links = placed.groupBy("span", "a", "b").agg(F.max("opens").alias("opens")).checkpoint()

    ends = links.select("span", F.col("a").alias("x"), F.col("b").alias("y")).unionByName(links.select("span", F.col("b").alias("x"), F.col("a").alias("y")))
    partners = ends.distinct().groupBy("span", "x").agg(F.count(F.lit(1)).alias("n"))
    ranked = (
        links.join(partners.toDF("span", "a", "n_a"), ["span", "a"])
        .join(partners.toDF("span", "b", "n_b"), ["span", "b"])
        .withColumn("a_first", F.struct("n_a", "a") < F.struct("n_b", "b"))
    )
    paid = ranked.where("a_first").select("span", F.col("a").alias("x"), F.col("b").alias("y"))
    paid_by = ranked.where("NOT a_first").select("span", F.col("b").alias("x"), F.col("a").alias("z"))
    triples = paid.join(paid_by, ["span", "x"]).where("y != z").join(links.select("span", F.col("a").alias("y"), F.col("b").alias("z")), ["span", "y", "z"])
    turns = [F.struct(*[F.col(c).alias(n) for c, n in zip(order, "abc")]) for order in ("xyz", "yzx", "zxy")]
    rings = triples.select("span", F.inline(F.array(*turns)))
    back = links.where("opens").join(links.select("span", F.col("a").alias("b"), F.col("b").alias("a")), ["span", "a", "b"], "left_semi")

    def step(start: str, end: str, name: str) -> DataFrame:
        return placed.select("span", F.col("a").alias(start), F.col("b").alias(end), F.struct("gtw_txn_id", "at", "created_at", "amount").alias(name))

    first = placed.where("opens").select("span", "a", "b", F.struct("gtw_txn_id", "at", "created_at", "amount").alias("p1"))

    def ring(rows: DataFrame, ids: list[Column], last: str, amounts: list[str]) -> DataFrame:
        return rows.select(
            *[i.alias(n) for i, n in zip(ids, ("first_id", "second_id", "third_id"))], F.col("a").alias("account_id"),
            F.col("p1.created_at").alias("started_at"), F.col(f"{last}.created_at").alias("returned_at"),
            F.least(*[f"{p}.amount" for p in amounts]).alias("ring_amount"),
        )

    in_time = f"{{0}}.at > {{1}}.at AND {{0}}.at - p1.at <= {width}"
    two = first.join(back.select("span", "a", "b"), ["span", "a", "b"]).join(step("b", "a", "p2"), ["span", "a", "b"]).where(in_time.format("p2", "p1"))
    three = (
        rings.join(first, ["span", "a", "b"])
        .join(step("b", "c", "p2"), ["span", "b", "c"]).where(in_time.format("p2", "p1"))
        .join(step("c", "a", "p3"), ["span", "c", "a"]).where(in_time.format("p3", "p2"))
    )
    return ring(two, [F.col("p1.gtw_txn_id"), F.col("p2.gtw_txn_id"), F.lit(None).cast("string")], "p2", ["p1", "p2"]).unionByName(
        ring(three, [F.col(f"p{i}.gtw_txn_id") for i in (1, 2, 3)], "p3", ["p1", "p2", "p3"])
    )


def match_unidentified_logs(logs: DataFrame, txns: DataFrame, window_s: int = 3600) -> DataFrame:
    """Gateway logs without a known transfer id, each with the one unreported transfer that it can only be, if any.

    A log can stand for a transfer of the same gateway and amount created at most ``window_s`` before it. Candidates
    are counted from running totals; only logs and transfers with a single candidate are joined.
    """
    wide = F.lit(window_s * 1_000_000)
    by = ["gateway_id", "amount"]
    lost = logs.join(txns.select("gtw_txn_id"), "gtw_txn_id", "left_anti").select(
        "log_id", F.col("gtw_txn_id").alias("reported_id"), *by, "log_timestamp", F.unix_micros("log_timestamp").alias("seen")
    )
    unseen = txns.join(logs.select("gtw_txn_id"), "gtw_txn_id", "left_anti").select("gtw_txn_id", *by, F.unix_micros("created_at").alias("made"))
    one = F.lit(1).cast("long")
    timed_logs = lost.dropna(subset=[*by, "seen"]).withColumns({"one": one, "from": F.col("seen") - wide - 1})
    timed_txns = unseen.dropna(subset=[*by, "made"]).withColumns({"one": one, "before": F.col("made") - 1, "until": F.col("made") + wide})
    counted = with_totals_between(timed_logs, timed_txns, by, "made", "from", "seen", {"n": "one"})
    single_logs = counted.where("n = 1").select("log_id", *by, "seen")
    single_txns = with_totals_between(timed_txns, timed_logs, by, "seen", "before", "until", {"n": "one"}).where("n = 1")
    # Slots as long as the window: a match lies in the transfer's slot or the next, and few single ones share a slot.
    slot = F.floor(F.col("made") / wide)
    pairs = (
        single_logs.withColumn("slot", F.floor(F.col("seen") / wide))
        .join(single_txns.select("gtw_txn_id", *by, "made", F.explode(F.array(slot, slot + 1)).alias("slot")), [*by, "slot"])
        .where((F.col("seen") >= F.col("made")) & (F.col("seen") - F.col("made") <= wide))
        .select("log_id", F.col("gtw_txn_id").alias("matched_id"))
    )
    return (
        lost.join(counted.select("log_id", "n").distinct(), "log_id", "left")
        .join(pairs, "log_id", "left")
        .select("log_id", "reported_id", *by, "log_timestamp", F.coalesce("n", F.lit(0)).cast("long").alias("n_candidates"), "matched_id")
    )


def recheck_verdicts(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored verdicts that today's ledger contradicts, with what the ledger says.

    An out-of-order or large verdict says nothing of the ledger, so any ledger result but a match contradicts it.
    Verdicts without a gateway report have no amount to compare and are left out.
    """
    judged = stored.where(~F.col("result").eqNullSafe("MISSING_GATEWAY"))
    ids = judged.select("gtw_txn_id").where("gtw_txn_id IS NOT NULL")
    totals = ledger_totals(ledger.join(ids, "gtw_txn_id", "left_semi")).drop("n_entries")
    checked = judged.join(totals, "gtw_txn_id", "left").withColumn("ledger_result", ledger_result(F.col("gateway_amount")))
    hidden = F.coalesce(F.col("result").isin("OUT_OF_ORDER", "LARGE_TRANSACTION"), F.lit(False))
    wrong = F.when(hidden, F.col("ledger_result") != "MATCH").otherwise(~F.col("result").eqNullSafe(F.col("ledger_result")))
    return checked.where(wrong).select(
        "recon_id", "gtw_txn_id", "result", "ledger_result", "action_taken", "gateway_amount", "debit", "credit"
    )


def payment_facts(
    txns: DataFrame, accounts: DataFrame, gateways: DataFrame, logs: DataFrame, ledger: DataFrame, stored: DataFrame
) -> DataFrame:
    """One row per transfer: its banks and gateway, its reports, what the ledger booked and how it was judged.

    Every other table is reduced to one row per key before it is joined, so no transfer is repeated.
    """
    banks = accounts.groupBy("account_id").agg(F.min("bank_id").alias("bank_id"))
    types = gateways.groupBy("gateway_id").agg(F.min("type").alias("gateway_type"))
    reports = logs.groupBy("gtw_txn_id").agg(F.count(F.lit(1)).alias("n_logs"), F.min("log_timestamp").alias("first_log_at"))
    verdicts = stored.groupBy("gtw_txn_id").agg(
        F.count(F.lit(1)).alias("n_verdicts"), F.max_by(F.struct("result", "action_taken"), "recon_id").alias("last")
    )
    return (
        txns.join(types, "gateway_id", "left")
        .join(banks.toDF("sender_account_id", "sender_bank_id"), "sender_account_id", "left")
        .join(banks.toDF("receiver_account_id", "receiver_bank_id"), "receiver_account_id", "left")
        .join(reports, "gtw_txn_id", "left")
        .join(ledger_totals(ledger).select("gtw_txn_id", "debit", "credit"), "gtw_txn_id", "left")
        .join(verdicts, "gtw_txn_id", "left")
        .select(
            "gtw_txn_id", "created_at", "status", "amount", "gateway_type", "sender_bank_id", "receiver_bank_id",
            F.coalesce("n_logs", F.lit(0)).cast("long").alias("n_logs"), "first_log_at",
            seconds_between("created_at", "first_log_at").alias("delay_s"), "debit", "credit",
            F.coalesce("n_verdicts", F.lit(0)).cast("long").alias("n_verdicts"), "last.result", "last.action_taken",
        )
    )


def ledger_corrections(ledger: DataFrame, txns: DataFrame) -> DataFrame:
    """Entries that bring the ledger in line with each transfer's status, per transfer and account.

    A successful transfer takes its amount from the sender and gives it to the receiver; any other books nothing.
    """
    nothing = F.lit(0).cast("decimal(15,2)")
    signed = F.when(F.col("entry_type") == "CREDIT", F.col("amount")).when(F.col("entry_type") == "DEBIT", -F.col("amount"))
    booked = ledger.select("gtw_txn_id", "account_id", nothing.alias("expected"), F.coalesce(signed, nothing).alias("booked"))
    due = txns.where("status = 'SUCCESS'").select("gtw_txn_id", F.inline(F.array(
        F.struct(F.col("sender_account_id").alias("account_id"), (-F.col("amount")).alias("expected")),
        F.struct(F.col("receiver_account_id").alias("account_id"), F.col("amount").alias("expected")),
    )), nothing.alias("booked"))
    sides = booked.unionByName(due).groupBy("gtw_txn_id", "account_id").agg(
        money(F.sum("expected")).alias("expected"), money(F.sum("booked")).alias("booked")
    )
    wrong = sides.where("expected != booked")
    status = txns.groupBy("gtw_txn_id").agg(F.max("status").alias("transfer_status"))
    return wrong.join(status, "gtw_txn_id", "left").select(
        "gtw_txn_id", "account_id", "transfer_status", "expected", "booked",
        F.when(F.col("expected") > F.col("booked"), "CREDIT").otherwise("DEBIT").alias("entry_type"),
        money(F.abs(F.col("expected") - F.col("booked"))).alias("amount"),
    )
