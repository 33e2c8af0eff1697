"""Secrets in texts: assignments, access keys, long hex strings and strings that look random.

Three patterns find the known shapes. A fourth kind, ``entropy``, finds keys of unknown
shape: candidates are long unbroken strings of letters and digits, and a window slides over
each. The window's Shannon entropy is kept up to date from character counts: one character
enters, one leaves, and only their two counts and terms change. A candidate is reported when some window
exceeds the limit of its character class (hexadecimal, one letter case with digits, mixed case, or
anything else). Placeholders,
UUIDs, and strings on an allow-list are suppressed, as are candidates that a pattern found.

Everything runs on Spark's own functions, one row at a time, without a shuffle. Each pattern
is first tested on the text; only texts that have it pay for positions. Null text counts as
empty. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.columns import let, whole

ASSIGN = "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = "AKIA[A-Z0-9]+"
# Kind, pattern, and what a match must have to count.
KINDS = [
    ("assign", ASSIGN, f"^{ASSIGN[:-2]}{{8,}})$"),
    ("access", ACCESS, "^.{16}"),
    ("hex", "[0-9a-f]{32,}", "^.{32}"),
]
# A candidate: 20 or more letters, digits and +/_- with a digit among them.
CANDIDATE = "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
ALLOWED = [
    "(?i)example|placeholder|your[_-]|x{6}|0{8}|12345678",
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "^[0-9/_+-]+$",
]
WINDOW = 20
# Bits per character above which a window looks random, by character class. Of random strings of ``WINDOW``
# characters, less than one in a hundred stays below the limit of its class.
HEX_BITS, CASE_BITS, MIXED_BITS = 2.8, 3.25, 3.55
# For strings joined by +/_-, as names and paths are, unless a part of them is a long string of one case with digits.
ANY_BITS = 3.7
ONE_CASE = "(?<![A-Za-z0-9])(?:(?=[a-z]*[0-9])[a-z0-9]{20,}|(?=[A-Z]*[0-9])[A-Z0-9]{20,})(?![A-Za-z0-9])"


FOUND = "struct<start: int, kind_no: int, kind: string, end: int, hit: string>"


def running(values: Column, join: Callable[[Column, Column], Column], start: int) -> Column:
    """Each whole number joined with ``start`` and all before it.

    What 64 neighbours come to is worked out once, and again what 64 of these come to, so each value needs few steps. A
    single fold that gathers the results would copy them all for every value.
    """

    def fold(v: Column, first: Column, count: Column) -> Column:
        return F.aggregate(F.slice(v, first + 1, count), F.lit(start), join)

    def blocks(v: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(v), 6)), lambda b: fold(v, b * 64, F.lit(64)))

    def total(v: Column, small: Column, large: Column, i: Column) -> Column:
        block, group = F.shiftright(i, 6), F.shiftright(i, 12)
        before = join(fold(large, F.lit(0), group), fold(small, group * 64, block - group * 64))
        return join(before, fold(v, block * 64, i - block * 64 + 1))

    return let(values, lambda v: let(blocks(v), lambda small: let(blocks(small), lambda large: F.transform(v, lambda _, i: total(v, small, large, i)))))


def _spans(text: Column, pattern: str, number: int, kind: str) -> Column:
    """All leftmost matches, as spans with the matched string.

    Each is extracted together with the text before it, and the lengths add up to positions.
    """
    # \G ties each match to the end of the one before; without it the text after the last match is searched from every position.
    both = F.lit(f"(?s)\\G(.*?)({pattern})")
    gaps, hits = (F.regexp_extract_all(text, both, F.lit(group)) for group in (1, 2))

    def placed(hits: Column) -> Column:
        ends = running(F.zip_with(gaps, hits, lambda gap, hit: F.length(gap) + F.length(hit)), lambda a, b: a + b, 0)

        def span(hit: Column, end: Column) -> Column:
            start = end - F.length(hit)
            return F.struct(start.alias("start"), F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"), end.alias("end"), hit.alias("hit"))

        return F.zip_with(hits, ends, span)

    return F.when(text.rlike(pattern), let(hits, placed)).otherwise(F.array().cast(f"array<{FOUND}>"))


def base_spans(text: Column) -> Column:
    """The spans of the three patterns by start, then in the order of ``KINDS``."""

    def matching(number: int, kind: str, pattern: str, test: str) -> Column:
        return F.filter(_spans(text, pattern, number, kind), lambda s: s["hit"].rlike(test))

    each = [matching(n, *kind) for n, kind in enumerate(KINDS)]
    return F.array_sort(F.transform(F.concat(*each), lambda s: F.struct(s["start"], s["kind_no"], s["kind"], s["end"])))


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window`` consecutive characters."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def slide(codes: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            held = F.slice(codes, F.greatest(i - window, F.lit(0)) + 1, F.least(i, F.lit(window)))
            new, old = F.get(codes, i), F.get(codes, i - window)

            def times(c: Column) -> Column:
                return F.size(held) - F.size(F.array_remove(held, c))

            entered = let(times(new), lambda n: term(n + 1) - term(n))
            left = F.when(i >= window, let(times(old), lambda n: term(n - 1) - term(n))).otherwise(0.0)
            # Characters that enter and leave alike change nothing.
            total = acc["sum"] + F.when(new.eqNullSafe(old), 0.0).otherwise(entered + left)
            bits = F.when(i >= window - 1, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
            return F.struct(total.alias("sum"), F.greatest(acc["best"], bits).alias("best"))

        zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), zero, step, lambda acc: acc["best"])

    return let(codes, slide)


def _apart(spans: Column, base: Column) -> Column:
    """The ``spans`` that overlap none of ``base``, found by comparing neighbours in order of start."""
    nothing = F.lit(None).cast("string")
    known = F.transform(base, lambda b: F.struct(b["start"], b["kind_no"], b["kind"], b["end"], nothing.alias("hit")))

    def compare(items: Column) -> Column:
        is_base = F.transform(items, lambda s: s["hit"].isNull())
        # How far the base spans up to each item reach, and where the next one starts.
        reach = running(F.zip_with(items, is_base, lambda s, b: F.when(b, s["end"]).otherwise(0)), lambda a, b: F.greatest(a, b), 0)
        starts = F.reverse(F.zip_with(items, is_base, lambda s, b: F.when(b, s["start"]).otherwise(2**31 - 1)))
        ahead = F.reverse(running(starts, lambda a, b: F.least(a, b), 2**31 - 1))
        edges = F.zip_with(items, F.arrays_zip(reach.alias("reach"), ahead.alias("ahead")), lambda s, e: F.struct(s.alias("s"), e["reach"].alias("reach"), e["ahead"].alias("ahead")))
        free = F.filter(edges, lambda e: e["s"]["hit"].isNotNull() & (e["reach"] <= e["s"]["start"]) & (e["ahead"] >= e["s"]["end"]))
        return F.transform(free, lambda e: e["s"])

    return F.when((F.size(spans) > 0) & (F.size(base) > 0), let(F.array_sort(F.concat(spans, known)), compare)).otherwise(spans)


def random_spans(text: Column, base: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Spans of kind ``entropy`` that overlap none of ``base``."""
    spans = _spans(text, CANDIDATE, len(KINDS), "entropy")

    def suspicious(s: Column) -> Column:
        listed = s["hit"].rlike("|".join(f"(?:{a})" for a in allowed)) if allowed else F.lit(False)
        limit = (
            F.when(s["hit"].rlike("^[0-9a-fA-F]+$"), HEX_BITS)
            .when(s["hit"].rlike(ONE_CASE), CASE_BITS)
            .when(s["hit"].rlike("^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]+$"), MIXED_BITS)
            .otherwise(ANY_BITS)
        )
        return F.when(listed, False).otherwise(peak_entropy(s["hit"]) > limit)

    return F.transform(F.filter(let(spans, lambda found: _apart(found, base)), suspicious), lambda s: F.struct(s["start"], s["kind_no"], s["kind"], s["end"]))


def found(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """``struct<base, all>``: the spans of the patterns, and these with those of kind ``entropy``."""
    body = whole(text)
    return let(base_spans(body), lambda b: F.struct(b.alias("base"), F.array_sort(F.concat(b, random_spans(body, b, allowed))).alias("all")))


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, ident: str = "doc_id", text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Per document its id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` of the base listing, and ``spans``, the full one."""

    def count(number: int) -> Column:
        return F.size(F.filter("f.base", lambda s: s["kind_no"] == number)).cast("long")

    return docs.select(F.col(ident), found(F.col(text), allowed).alias("f")).select(
        ident,
        *[count(n).alias(f"n_{kind}") for n, (kind, _, _) in enumerate(KINDS)],
        F.sha2(listing(F.col("f.base")), 256).alias("base_sha256"),
        listing(F.col("f.all")).alias("spans"),
    )


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every stretch that spans cover replaced by ``mark``."""

    def replace(reach: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            # A span that overlaps one before it lengthens its stretch.
            at = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(s["start"] >= at, F.concat(text.substr(at + 1, s["start"] - at), F.lit(mark))).otherwise("")

        return F.concat(F.array_join(F.transform(spans, piece), ""), text.substr(F.element_at(reach, -1) + 1, F.length(text)))

    ends = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b), 0)
    return F.when(F.size(spans) > 0, let(ends, replace)).otherwise(text)


def redact(docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """The documents with their secrets replaced by a mark; every document and column stays.

    A column ``n_chars``, where there is one, follows the length of the changed texts.
    """
    changed = docs.withColumn("__found", found(F.col(text), allowed)).withColumn(text, redacted(F.col(text), F.col("__found.all")))
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.size("__found.all") > 0, length).otherwise(F.col("n_chars")))
    return changed.drop("__found")
