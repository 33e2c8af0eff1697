"""Column expressions shared by the operators.

All are built-in Spark expressions, so they compile into whole-stage code and
never leave the JVM.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.schemas import MONEY, MONEY_SUM

# Verdicts that reverse a transfer's ledger rows.
ROLLBACK_RESULTS = ["MISMATCH", "AMOUNT_MISMATCH", "MISSING_INTERNAL"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast to ``decimal(15,2)``."""
    return col_of(c).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum of money, ``decimal(25,2)``; null when every value is null."""
    return F.sum(col_of(c)).cast(MONEY_SUM)


def ts_literal(value: datetime | str | Column) -> Column:
    """A timestamp constant; strings are read as UTC instants."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def parse_minute(text: str | Column) -> Column:
    """Parse minute text such as ``2026-05-06T22:29``; seconds are 00."""
    c = F.lit(text) if isinstance(text, str) else text
    return F.to_timestamp(c, "yyyy-MM-dd'T'HH:mm")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def time_ago(ts: str | Column, as_of: datetime | str | Column) -> Column:
    """Age label: ``Ns ago`` under a minute, then minutes, hours and days, truncated.

    A time after ``as_of`` gives a negative ``Ns ago``; null stays null.
    """
    s = seconds_between(ts, ts_literal(as_of))
    return (
        F.when(s < 60, F.concat(s.cast("string"), F.lit("s ago")))
        .when(s < 3600, F.concat((s / 60).cast("long").cast("string"), F.lit("m ago")))
        .when(s < 86400, F.concat((s / 3600).cast("long").cast("string"), F.lit("h ago")))
        .otherwise(F.concat((s / 86400).cast("long").cast("string"), F.lit("d ago")))
    )


def result_group(result: str | Column) -> Column:
    """Group of a verdict on the results view; anything unknown, null included, is ``missing``."""
    r = col_of(result)
    return (
        F.when(r == "MATCH", "match")
        .when(r.isin("MISMATCH", "AMOUNT_MISMATCH"), "mismatch")
        .when(r == "OUT_OF_ORDER", "outoforder")
        .when(r == "LARGE_TRANSACTION", "large")
        .otherwise("missing")
    )


def internal_status(debit: str | Column = "debit", credit: str | Column = "credit") -> Column:
    """MISSING without ledger rows, SUCCESS when debit equals credit, else FAILED."""
    d, c = col_of(debit), col_of(credit)
    return F.when(d.isNull(), "MISSING").when(d == c, "SUCCESS").otherwise("FAILED")


def internal_amount(credit: str | Column = "credit") -> Column:
    """The credit total, 0 without ledger rows."""
    return F.coalesce(col_of(credit), F.lit(0)).cast(MONEY)


def action_taken(result: str | Column = "result") -> Column:
    """ROLLBACK for verdicts that reverse the transfer, else NONE."""
    return F.when(col_of(result).isin(*ROLLBACK_RESULTS), "ROLLBACK").otherwise("NONE")


def final_status(outcome: str | Column) -> Column:
    """Transfer status from the gateway's answer: SUCCESS, FAILED, anything else PENDING."""
    o = col_of(outcome)
    return F.when(o == "SUCCESS", "SUCCESS").when(o == "FAILED", "FAILED").otherwise("PENDING")


def transaction_id(key: str | Column, digits: int = 32) -> Column:
    """Stable transfer id: ``TXN_`` and the first hex digits of SHA-256 of the key.

    Equal keys give equal ids, so a retried task or a resubmitted request maps
    to the same transfer.
    """
    return F.concat(F.lit("TXN_"), F.substring(F.sha2(col_of(key).cast("binary"), 256), 1, digits))


def strip_space(c: str | Column) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def parse_long(text: str | Column) -> Column:
    """Integer in the trimmed text (optional sign and digits, 64-bit range), else null."""
    t = strip_space(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def parse_amount(text: str | Column, max_int_digits: int = 13) -> Column:
    """Exact two-decimal amount from text, rounded half away from zero, else null.

    Accepts an optional sign, digits, an optional point and fraction and an
    optional exponent. Separators, words, empty text and values that need more
    than ``max_int_digits`` integer digits give null.
    """
    t = strip_space(text)
    wide = t.try_cast("decimal(38,24)")
    rounded = F.round(wide, 2)
    ok = t.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$") & (F.abs(rounded) < F.lit(10 ** max_int_digits))
    return F.when(ok, rounded.cast(MONEY))


def as_json(df: DataFrame, name: str = "json") -> Column:
    """All columns of ``df`` as one JSON object, keeping null fields as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias(name)
