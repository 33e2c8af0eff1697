"""Best-fit packing of whole documents into training sequences.

How well pieces fill sequences depends on their lengths alone, and there are at most
``capacity`` different lengths. So the packing is planned on a histogram of lengths, whose
size no amount of data changes, and covers the whole corpus at once:

1. pieces longer than a third of the capacity fit at most twice into a sequence; the longest
   is matched with the longest other that fits beside it;
2. shorter pieces go, longest first, where they leave the smallest gap.

The plan speaks of ranks ("pieces 12,000 to 15,000 in order of length go to sequences 70 to
3,070 at offset 2,100"). A distributed sort ranks the pieces, each looks up its place, and no
group of documents ever meets in one task. Equal lengths are told apart by id, so one hot
length is split over many tasks.

A document ends with an end token; null text has only that. Documents longer than the
capacity are cut into full pieces and a rest. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.tokens import word_ids
from ledger_recon.operators.sequence import with_rank
from ledger_recon.session import checkpoint_root

CAPACITY = 4096
END = 1


def plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where to put ``counts[length]`` pieces of each length.

    One row per run of equal pieces, in order of length: the ``rank`` of its first piece (from
    0, shortest first), the first ``sequence`` it goes to, the ``offset`` there, and how many
    pieces follow each other in one sequence (``each``) before the next sequence is used.
    """
    lengths = sorted(counts)
    left = {n: int(counts[n]) for n in lengths}
    rank = dict(zip(lengths, np.cumsum([0, *(left[n] for n in lengths)])[:-1].tolist(), strict=True))
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room: ranges of sequences that have it
    sizes: list[int] = []
    made = 0

    def put(length: int, sequence: int, sequences: int, offset: int, each: int = 1) -> None:
        rows.append((rank[length], sequence, offset, each, length))
        rank[length] += sequences * each
        left[length] -= sequences * each

    def free(room: int, sequence: int, sequences: int) -> None:
        if room and sequences:
            if room not in gaps:
                gaps[room] = []
                insort(sizes, room)
            gaps[room].append((sequence, sequences))

    large = [n for n in lengths if 3 * n > capacity]
    for n in reversed(large):
        while left[n]:
            fits = [m for m in large[: bisect_left(large, min(n, capacity - n) + 1)] if left[m] > (m == n)]
            mate = fits[-1] if fits else 0
            pairs = left[n] if not mate else left[n] // 2 if mate == n else min(left[n], left[mate])
            put(n, made, pairs, 0)
            if mate:
                put(mate, made, pairs, n)
            free(capacity - n - mate, made, pairs)
            made += pairs
    for n in reversed(lengths[: len(lengths) - len(large)]):
        while left[n]:
            k = bisect_left(sizes, n)
            if k == len(sizes):
                opened = -(-left[n] // (capacity // n))
                free(capacity, made, opened)
                made += opened
                continue
            room = sizes[k]
            sequence, sequences = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], sizes[k]
            each = min(room // n, left[n])
            filled = min(sequences, left[n] // each)
            put(n, sequence, filled, capacity - room, each)
            free(room - each * n, sequence, filled)
            free(room, sequence + filled, sequences - filled)
    return pd.DataFrame(sorted(rows), columns=["rank", "sequence", "offset", "each", "length"])


def pieces(text: Column, tokenizer: str, capacity: int = CAPACITY) -> Column:
    """The pieces of a text as ``array<struct<length, ids_crc32>>``."""

    @F.pandas_udf("array<struct<length: long, ids_crc32: long>>")
    def cut(texts: pd.Series) -> pd.Series:
        known, end, step = word_ids(tokenizer), END.to_bytes(4, "little"), 4 * capacity
        out = []
        for t in texts:
            ids = known.ids(t) + end
            out.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for p in (ids[i : i + step] for i in range(0, len(ids), step))])
        return pd.Series(out, dtype=object)

    return cut(text)


def _lookup(places: pd.DataFrame) -> Callable[..., Column]:
    first, sequence, offset, each, length = (places[c].to_numpy(np.int64) for c in places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(ranks: pd.Series) -> pd.DataFrame:
        rank = ranks.to_numpy(np.int64)
        row = np.searchsorted(first, rank, "right") - 1
        turn, within = np.divmod(rank - first[row], each[row])
        return pd.DataFrame({"sequence_id": sequence[row] + turn, "offset": offset[row] + within * length[row]})

    return place


def packed(docs: DataFrame, tokenizer: str, ident: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: the document's id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    checkpoint_root(docs.sparkSession)
    cut = (
        docs.select(F.col(ident), F.posexplode(pieces(F.col(text), tokenizer, capacity)).alias("piece", "p"))
        .select(ident, "piece", (F.col("piece") * F.lit(capacity).cast("long")).alias("start"), "p.length", "p.ids_crc32")
        .checkpoint()
    )
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most `capacity` rows
    ranked = with_rank(cut, ["length", ident, "piece"], "__rank")
    place = _lookup(plan(counts, capacity))
    return ranked.withColumn("__at", place(F.col("__rank") - 1)).select(*cut.columns, "__at.sequence_id", "__at.offset")
