"""Near-duplicate groups by SimHash.

A document's fingerprint has 64 bits; a bit is set when more than half of the hashes
of its word shingles have it set, so texts that share most shingles differ in few bits.

To find all fingerprints at most ``distance`` bits apart without comparing each with
each, the 64 bits are cut into ``distance + 2`` blocks. By the pigeonhole principle
two close fingerprints agree in at least two whole blocks, so it is enough to join on
every pair of blocks and to verify the distance of what meets there.

Copies share a fingerprint, so the search runs over distinct fingerprints only. Where
many distinct ones still share a block pair (thousands of slightly edited copies of
one page), joining them would emit all pairs. Those are linked through hubs instead:
each fingerprint is listed under every value half the distance away from it, and
fingerprints under one value are close by the triangle inequality. A hub has at most
65 of them, so the work stays in proportion to the fingerprints, and no link is lost:
the groups are the same as with all pairs.

Null or wordless text has fingerprint zero and links like any other. Rows that repeat
are documents of their own with equal results; a null id never names a group unless
all ids of the group are null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.session import checkpoint_root

_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_SEED = 42
# Distinct fingerprints that share a block pair are joined with each other up to this number, linked through hubs beyond.
PAIRED = 32


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of the word shingles of ``text``, A-Z in lower case, as a signed 64-bit number."""
    words = _WORDS.findall((text or "").encode().lower())
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _flips(most: int) -> list[int]:
    """All 64-bit masks with at most ``most`` bits set."""
    return [_signed(sum(1 << b for b in bits)) for n in range(most + 1) for bits in combinations(range(64), n)]


def close_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``fp`` at most ``distance`` bits apart.

    Every two such fingerprints are linked, directly or over others that are as close.
    """
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [_signed(x | y) for x, y in combinations(blocks, 2)]
    keyed = prints.select(
        "fp",
        F.explode(F.array(*[F.struct(F.lit(i).alias("k"), F.col("fp").bitwiseAND(m).alias("v")) for i, m in enumerate(masks)])).alias("b"),
    ).select("fp", "b.k", "b.v")
    shared = keyed.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = keyed.join(shared, ["k", "v"]).checkpoint()

    few = members.where(F.col("n") <= PAIRED).select("k", "v", "fp")
    pairs = (
        few.withColumnRenamed("fp", "a")
        .join(few.withColumnRenamed("fp", "b"), ["k", "v"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
    )
    near, far = _flips(distance // 2), _flips((distance + 1) // 2)
    hubs = (
        members.where(F.col("n") > PAIRED)
        .select("fp")
        .distinct()
        .select("fp", F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.lit(m in set(near)).alias("near")) for m in far])).alias("f"))
        .groupBy(F.col("fp").bitwiseXOR(F.col("f.m")).alias("hub"))
        .agg(F.min(F.when(F.col("f.near"), F.col("fp"))).alias("a"), F.collect_list("fp").alias("all"))
        .where(F.size("all") > 1)
        .select("a", F.explode("all").alias("b"))
        .where("a != b")
    )
    return pairs.unionByName(hubs)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its smallest
    neighbour, then its smaller ones. Paths shrink to stars in a number of rounds that grows with the logarithm
    of their length. Each round is written by ``checkpoint()``.
    """

    def star(edges: DataFrame) -> DataFrame:
        """Link the neighbours ``v`` of each ``u`` to the smallest of them and ``u``."""
        low = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return edges.join(low, "u")

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = star(large).select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = small.select("e.u", F.col("e.m").alias("v")).where("u != v").distinct().checkpoint()


def groups(prints: DataFrame, ident: str, distance: int = 2) -> DataFrame:
    """For every distinct ``fp`` of ``prints`` the smallest ``ident`` of its group, as ``first``."""
    each = prints.groupBy("fp").agg(F.min(ident).alias("own")).checkpoint()
    linked = components(close_pairs(each.select("fp"), distance))
    roots = linked.select(F.col("node").alias("fp"), "root").unionByName(linked.select(F.col("root").alias("fp"), "root").distinct())
    known = each.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first = known.groupBy("root").agg(F.min("own").alias("first"))
    return known.join(first, "root").select("fp", "first")


def near_duplicates(docs: DataFrame, ident: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of its group."""
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(ident), fingerprints(F.col(text), shingle).alias("fp")).checkpoint()
    return prints.join(groups(prints, ident, distance), "fp", "left").select(
        ident, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def keep_one(docs: DataFrame, ident: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group, the one with the smallest id, with its columns unchanged."""
    checkpoint_root(docs.sparkSession)
    # Two hashes of the id and the text name a document, also where ids repeat or are null.
    keys = {"__k1": F.xxhash64(ident, text), "__k2": F.xxhash64(text, ident, F.lit(1))}
    prints = docs.select(
        F.struct(F.col(ident).isNull().alias("no_id"), F.col(ident).alias("id"), keys["__k1"].alias("k1"), keys["__k2"].alias("k2")).alias("who"),
        fingerprints(F.col(text), shingle).alias("fp"),
    ).checkpoint()
    kept = groups(prints, "who", distance).select(F.col("first.k1").alias("__k1"), F.col("first.k2").alias("__k2")).distinct()
    keyed = docs.withColumns(keys)
    return keyed.join(kept, ["__k1", "__k2"], "left_semi").dropDuplicates(["__k1", "__k2"]).drop("__k1", "__k2")
