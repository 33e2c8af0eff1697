"""Quality rules, run as a short-circuit cascade.

Every rule is a condition on a document's text that rejects it. A document is
rejected when any rule rejects it, so the order of the rules changes the cost of
a verdict and never the verdict. ``ordered`` runs each rule over a bounded sample,
measures how long it takes and how many documents it rejects, and puts the rules
with most rejections per second first; ``verdict`` then evaluates them in one CASE
expression, which stops at the first rule that rejects. The sample is judged many times over, and the time that
the same job takes without a rule is subtracted, so that the time is the rule's own.

Everything is built from Spark's own functions and works on one row at a time:
no shuffle, and hot sources or repeated documents cost no more than others.

Null text counts as empty text, which the word count rule rejects. Rows that repeat
are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.columns import WORD, let, whole, words

SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 400
# How often the sample is judged to time a rule.
REPEATS = 10
# The base rules: a document needs so many words, and at most so many per cent of them in repeated runs.
FEWEST_WORDS, MOST_REPEATED = 50, 50


class Rule(NamedTuple):
    """``rejects`` takes the text and its words and returns a boolean column."""

    name: str
    rejects: Callable[[Column, Column], Column]


def word_chars(tokens: Column) -> Column:
    return F.length(F.array_join(tokens, ""))


def n_symbols(text: Column) -> Column:
    return F.when(text.rlike(SYMBOLS), F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).otherwise(0)


def _filled_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(_filled_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def n_repeat_words(tokens: Column, window: int = 3) -> Column:
    """Words inside a run of ``window`` words that occurs twice or more in the text.

    Runs are compared by a 64-bit hash. Texts without a repeated run, the usual case,
    need one pass; the others sort their hashes to bring equal runs together.
    """
    starts = F.when(F.size(tokens) >= window, F.sequence(F.lit(0), F.size(tokens) - window)).otherwise(
        F.array().cast("array<int>")
    )
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(window)]))

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            by_hash,
            lambda s: F.filter(
                s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | F.coalesce(x["h"] == F.get(s, j + 1)["h"], F.lit(False))
            ),
        )
        places = F.flatten(F.transform(repeated, lambda x: F.array(*[x["i"] + k for k in range(window)])))
        return F.size(F.array_distinct(places))

    return let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def default_rules() -> list[Rule]:
    """Length, repetition, symbols, word length, repeated lines and words without letters.

    The first two are the base rules; the rest catch markup debris, tables of
    symbols, boilerplate and lists of numbers, with room for ordinary prose.
    """
    return [
        Rule("few_words", lambda text, w: F.size(w) < FEWEST_WORDS),
        Rule("repeated_words", lambda text, w: n_repeat_words(w) * 100 > F.size(w) * MOST_REPEATED),
        Rule("symbols", lambda text, w: n_symbols(text) * 10 > F.size(w)),
        Rule("word_length", lambda text, w: ~word_chars(w).between(F.size(w) * 3, F.size(w) * 12)),
        Rule("repeated_lines", lambda text, w: let(_filled_lines(text), lambda s: (F.size(s) - F.size(F.array_distinct(s))) * 2 > F.size(s))),
        Rule("no_letters", lambda text, w: F.size(F.filter(w, lambda x: x.rlike("\\p{L}"))) * 10 < F.size(w) * 6),
    ]


def measured(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> dict[str, tuple[float, int]]:
    """For each rule, the seconds it takes on the first ``sample_rows`` rows and how many of them it rejects.

    Nothing for an empty table.
    """
    rows = docs.select(F.col(text).cast("string")).take(sample_rows)
    if not rows:
        return {}
    once, often = (
        docs.sparkSession.createDataFrame([(r[0], n) for r in rows], f"`{text}` string, times int").coalesce(1)
        .select(text, F.explode(F.sequence(F.lit(1), "times")).alias("time"))
        for n in (1, REPEATS)
    )

    def run(rule: Rule) -> tuple[float, int]:
        count = F.count_if(verdict([rule], text).isNotNull())
        rejected = once.agg(count).first()[0]  # compiles the expression, which is no cost of the rule
        began = time.perf_counter()
        often.agg(count).collect()
        return time.perf_counter() - began, rejected

    # Finds the words of the text, as every rule needs them, and no more.
    idle, _ = run(Rule("none", lambda text, w: F.size(w) < 0))
    # A rule that takes no time to speak of still needs a cost to divide by.
    return {rule.name: (max(spent - idle, idle / 100) / REPEATS, rejected) for rule in rules for spent, rejected in [run(rule)]}


def ordered(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, most first, and the cheaper first among those that reject nothing.

    Only the order depends on the sample; every rule stays. An empty table keeps the given order.
    """
    figures = measured(docs, rules, text, sample_rows)
    return sorted(rules, key=lambda r: (-figures[r.name][1] / figures[r.name][0], figures[r.name][0])) if figures else list(rules)


def _first_rejection(rules: Sequence[Rule], text: Column, tokens: Column) -> Column:
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule.rejects(text, tokens), rule.name).otherwise(out)
    return out


def verdict(rules: Sequence[Rule], text: str = "text") -> Column:
    """The name of the first rule that rejects the document, null if none does."""
    body = whole(F.col(text))
    return let(words(body), lambda w: _first_rejection(rules, body, w))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    return docs.where(verdict(ordered(docs, default_rules(), text), text).isNull())


def judged(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, the counts that rules rest on, ``base_failed`` and ``kept``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    Documents that fail a base rule are not kept; the cascade judges the others.
    """
    body = whole(F.col(text))
    rest = ordered(docs, default_rules()[2:], text)

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            word_chars(w).cast("long").alias("word_chars"),
            n_symbols(body).cast("long").alias("n_symbols"),
            n_dup_lines(body).cast("long").alias("n_dup_lines"),
            n_repeat_words(w).cast("long").alias("n_repeat_words"),
        )

    def judge(w: Column, c: Column) -> Column:
        failed = (c["n_words"] < FEWEST_WORDS) | (c["n_repeat_words"] * 100 > c["n_words"] * MOST_REPEATED)
        kept = F.when(failed, False).otherwise(_first_rejection(rest, body, w).isNull())
        return F.struct(c.alias("counts"), failed.alias("base_failed"), kept.alias("kept"))

    verdicts = let(words(body), lambda w: let(counts(w), lambda c: judge(w, c)))
    return docs.select(F.col(ident), verdicts.alias("v")).select(ident, "v.counts.*", "v.base_failed", "v.kept")
