"""Repair of damaged chat transcripts by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Rows are read in order of ``turn`` (nulls first; equal turns by role and text),
and each may be kept (free), given another role (1) or deleted (2); an empty turn may be
inserted anywhere (5). Blank rows and repeats of an earlier role and text must go; a row that
breaks off before a full stop costs 5 more unless it is deleted. Null roles and texts count as
one space.

The cheapest repair is a lightest derivation, found with Knuth's generalisation of Dijkstra's
algorithm. An item ``(left, last)`` says how to finish a conversation when ``left`` rows remain and
``last`` spoke last. A deduction joins one edit with a finished item; its weight is the
item's cost plus the edit's, and its audit the edit's initial before the item's. Items leave
an agenda in order of cost, rows handled and audit, a value which no deduction lowers, so an item
is final when it leaves, and the search ends with the goal: all rows left and nobody has spoken.
Two deductions of one item never start with the same initial, so of equally cheap audits the
first initial alone decides which is least in ASCII order.

A long conversation is derived block by block from its end; the final items at a block's border
are the axioms of the next. The digest of a repaired conversation takes its rows in turn, so one
task reads a whole conversation, but holds no more than a block of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.llm.columns import WORD

NOBODY = ""
# Who may have spoken before each speaker; speakers are named by the initials of their roles.
BEFORE = {NOBODY: [], "s": [NOBODY], "u": [NOBODY, "s", "a"], "a": ["u"]}
SPEAKERS = list(BEFORE)
NEXT_ROLE = {NOBODY: "user", "s": "user", "u": "assistant", "a": "user"}
RENAME, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
BLOCK = 2000

EDIT_FIELDS = "turn long, edit string, cost long, fault string, old_role string, role string, text string"
REPORT_FIELDS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)

Item = tuple[int, str]


def derive(rows: list[tuple[str, str | None]], finish: dict[str, int], goals: Iterable[str]) -> dict[Item, tuple[int, str]]:
    """The cost and first edit of final items, for the last rows of a conversation in reverse order.

    ``rows`` are pairs of a role's initial and a fault. ``finish`` gives the cost of what follows them, per last speaker.
    Ends when the items with all rows left are final for each speaker in ``goals``.
    """
    agenda = [(cost, 0, "", last) for last, cost in finish.items()]
    heapify(agenda)
    final: dict[Item, tuple[int, str]] = {}
    wanted = {(len(rows), last) for last in goals}
    while wanted:
        cost, left, edit, last = heappop(agenda)
        if (left, last) in final:
            continue
        final[left, last] = cost, edit
        wanted.discard((left, last))
        if last in ("u", "a"):
            for before in BEFORE[last]:
                heappush(agenda, (cost + INSERT, left, "I", before))
        if left == len(rows):
            continue
        initial, fault = rows[left]
        heappush(agenda, (cost + DELETE, left + 1, "D", last))
        if fault not in ("blank", "duplicate") and (initial == last or last in ("u", "a")):
            paid = cost + (BROKEN_OFF if fault else 0) + (0 if initial == last else RENAME)
            for before in BEFORE[last]:
                heappush(agenda, (paid, left + 1, "K" if initial == last else "R", before))
    return final


def _tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _written(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, BLOCK)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema, strict=True)], schema=schema)


def _choices(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Adds to rows in reverse order their place from the start, and the best edit after each speaker."""
    for _, conversation in groupby(rows, itemgetter(0)):
        finish, place = {NOBODY: 0, "a": 0}, 0
        block = list(islice(conversation, BLOCK))
        while block:
            following = list(islice(conversation, BLOCK))
            final = derive([(role[:1], fault) for _, _, role, _, fault in block], finish, SPEAKERS if following else [NOBODY])
            for left, row in enumerate(block, 1):
                place -= 1
                yield *row, place, "".join(final.get((left, last), (0, "-"))[1] for last in SPEAKERS)
            finish = {last: final[len(block), last][0] for last in SPEAKERS} if following else {}
            block = following


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of each conversation in order, inserted turns included."""
    for ident, conversation in groupby(rows, itemgetter(0)):
        last = NOBODY
        for _, turn, role, text, fault, _, best in conversation:
            while (edit := best[SPEAKERS.index(last)]) == "I":
                new = NEXT_ROLE[last]
                yield ident, None, "I", INSERT, None, None, new, ""
                last = new[0]
            if edit == "D":
                yield ident, turn, edit, DELETE, fault, role, None, text
                continue
            new = role if edit == "K" else NEXT_ROLE[last]
            yield ident, turn, edit, (edit == "R") * RENAME + bool(fault) * BROKEN_OFF, fault, role, new, text
            last = new[0]
        while last in ("s", "u"):
            new = NEXT_ROLE[last]
            yield ident, None, "I", INSERT, None, None, new, ""
            last = new[0]


def _reports(edits: Iterator[tuple]) -> Iterator[tuple]:
    for ident, conversation in groupby(edits, itemgetter(0)):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        turns, distinct, illegal, total, audit = [], 0, 0, 0, []
        digest, lines, speaker = hashlib.sha256(), 0, None
        for _, turn, edit, cost, fault, old_role, role, text in conversation:
            total += cost
            audit.append(edit)
            if fault:
                faults[fault] += 1
            if edit != "I":
                illegal += speaker is not None and speaker + old_role[:1] not in ("su", "ua", "au")
                speaker = old_role[:1]
            if turn is not None and turn not in turns[-1:]:
                turns = [*turns[:1], turn]
                distinct += 1
            if edit != "D":
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        gaps = turns[-1] - turns[0] + 1 - distinct if turns else 0
        yield ident, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()


def _mapped(rows: DataFrame, function, schema: str) -> DataFrame:
    out = rows.sparkSession.createDataFrame([], schema)
    shape = out.toArrow().schema
    return rows.mapInArrow(lambda batches: _written(function(_tuples(batches)), shape), out.schema)


def edits(turns: DataFrame, ident: str = "conv_id") -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``ident``, ``turn``, ``role``, ``text``), in order.

    Columns: the conversation, ``turn`` (null for inserted turns), ``edit`` (D, I, K or R), its ``cost``, the row's ``fault``
    (blank, duplicate, truncated or null), ``old_role``, and the repaired ``role`` (null if deleted) and ``text``.
    A partition holds whole conversations, each in order.
    """
    key = f"`{ident}` {dict(turns.dtypes)[ident]}"
    space = F.lit(" ")
    rows = turns.select(
        F.col(ident), F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    ).repartition(ident)
    # The rows of a conversation are together already: neither the window nor the sorts move them again.
    seen = Window.partitionBy(ident, "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("text").rlike(WORD), "blank")
        .when(F.row_number().over(seen) > 1, "duplicate")
        .when(~F.col("text").rlike("[.!?][\\x20\\x09-\\x0D]*\\z"), "truncated")
    )
    # Of equal rows in one turn, the first stays and the repeats follow it.
    repeated = F.col("fault").eqNullSafe("duplicate")
    backwards = rows.withColumn("fault", fault).sortWithinPartitions(
        ident, F.col("turn").desc_nulls_last(), F.col("role").desc(), F.col("text").desc(), repeated.desc()
    )
    chosen = _mapped(backwards, _choices, f"{key}, turn long, role string, text string, fault string, place long, best string")
    return _mapped(chosen.sortWithinPartitions(ident, "place"), _edits, f"{key}, {EDIT_FIELDS}")


def reports(turns: DataFrame, conversations: DataFrame, ident: str = "conv_id") -> DataFrame:
    """What was wrong with each of ``conversations`` (a column of ids, which may repeat), and how it was repaired.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours whose roles do not follow
    each other. ``audit`` has the initials of the edits, ``repaired_sha256`` digests the repaired ``role:text`` lines.
    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    found = _mapped(edits(turns, ident), _reports, f"`{ident}` {dict(turns.dtypes)[ident]}, {REPORT_FIELDS}")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return conversations.select(ident).distinct().join(found, ident, "left").select(
        ident, *[F.coalesce(F.col(c), empty.get(c, F.lit(0).cast("long"))).alias(c) for c in found.columns[1:]]
    )
