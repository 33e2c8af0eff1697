"""Transcript repair against a search through all edits. The chat turns are made up for the test."""

import hashlib
import itertools
import random
import re

from ledger_recon.llm import transcripts

FIELDS = "conv_id long, turn long, role string, text string, fault string, place int"
NOTHING = hashlib.sha256(b"").hexdigest()


def _faults(rows):
    out, seen = [], set()
    for _, role, text in rows:
        words = re.sub("[\x20\x09-\x0d]", "", text)
        out.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(rows):
    """The least (cost, audit) over all edits with up to two turns inserted before each row and at the end."""
    faults, best = _faults(rows), None
    inserts = ["", "I", "II"]
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)):
            continue
        for extra in itertools.product(inserts, repeat=len(rows) + 1):
            audit = "".join(x + e for x, e in zip(extra, [*edits, ""]))
            cost = sum({"D": 2, "K": 0, "R": 1, "I": 5}[e] for e in audit) + sum(5 for f, e in zip(faults, edits) if f == "truncated" and e != "D")
            if best and (cost, audit) >= best[:2]:
                continue
            said, row = [], iter(rows)
            for e in audit:
                role, text = next(row)[1:] if e != "I" else (None, "")
                if e != "D":
                    said.append([role if e == "K" else "assistant" if said and said[-1][0][:1] == "u" else "user", text])
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in said)):
                best = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest()
    return best


def _expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    faults = _faults(rows)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *_cheapest(rows)


def _reports(spark, conversations, ids=()):
    rows = [(c, *r, "x", 1) for c, turns in enumerate(conversations) for r in turns]
    turns = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), FIELDS).repartition(3)
    known = spark.createDataFrame([(c,) for c in (*range(len(conversations)), *ids)], "conv_id long")
    return {r[0]: tuple(r)[1:] for r in transcripts.reports(turns, known).collect()}


def _conversations(n):
    rng = random.Random(7)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?\n", "and then", "", " \t", "a. b", None, "Sure.", "Ok."]
    for _ in range(n):
        yield [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(5))]


def test_matches_a_search_through_all_edits(spark):
    conversations = list(_conversations(250))
    found = _reports(spark, conversations)
    for number, turns in enumerate(conversations):
        assert found[number] == _expected(turns), turns


def test_a_repeat_within_a_turn_follows_its_original(spark):
    turns = [(0, "user", "Why?"), (0, "user", "Why?"), (1, "assistant", "Rain."), (1, "assistant", "Rain."), (1, "assistant", "Rain.")]
    found = _reports(spark, [turns] * 5)
    assert {r[:7] for r in found.values()} == {(0, 0, 3, 0, 3, 6, "KDKDD")}


def test_long_conversations_are_repaired_alike_in_blocks():
    rng = random.Random(2)
    rows = [(1, t, rng.choice(["user", "assistant", "system"]), f"{t}{rng.choice('..,')}", rng.choice([None, None, "blank", "truncated"])) for t in range(400, 0, -1)]
    whole = list(transcripts._choices(iter(rows)))
    size, transcripts.BLOCK = transcripts.BLOCK, 7
    try:
        blocks = list(transcripts._choices(iter(rows)))
    finally:
        transcripts.BLOCK = size
    edits = [list(transcripts._edits(iter(r[::-1]))) for r in (whole, blocks)]
    assert edits[0] == edits[1] and len(edits[0]) >= 400


def test_conversations_without_turns(spark):
    assert _reports(spark, [], [4, 4]) == {4: (0, 0, 0, 0, 0, 0, "", NOTHING)}
    assert _reports(spark, []) == {}
