"""First-fit decreasing packing of documents into training sequences, in random groups.

Each task deals its documents at random to a few groups and packs a group once it holds
enough tokens, so memory is bounded and no text is shuffled. In a group

1. documents longer than a sequence fill whole sequences and leave a rest;
2. the rests and the other documents go, longest first, to the first sequence with room for
   them, which a tournament tree over the free rooms finds in logarithmic time;
3. the emptiest sequences are taken apart again, and their documents are cut to fill the gaps
   that are left. What remains goes to sequences whose lengths are powers of two.

So no sequence needs padding, and only step 3 cuts a document that would fit: about once per gap.

A document ends with an end token; null text has only that. Repeated rows are packed as often
as they occur. An empty table gives no rows.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.tokens import word_ids

CAPACITY = 4096
END = 2
# Groups open at a time in a task, and the tokens at which one is packed.
GROUPS = 4
GROUP_TOKENS = 1 << 20

Place = tuple[int, int, int, int, int]  # document, start in it, length, sequence, offset there


class Rooms:
    """A tournament over the free rooms of equal, empty sequences: the larger room wins each match."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.tree = [capacity] * (2 * self.leaves)

    def put(self, length: int) -> tuple[int, int]:
        """Take ``length`` from the first sequence with room for it; that sequence and its room before."""
        tree, at = self.tree, 1
        while at < self.leaves:
            at *= 2
            if tree[at] < length:
                at += 1
        found = at - self.leaves, tree[at]
        tree[at] -= length
        while at > 1:
            at //= 2
            tree[at] = max(tree[2 * at], tree[2 * at + 1])
        return found


def plan(lengths: Sequence[int], capacity: int = CAPACITY) -> list[Place]:
    """Where the tokens of each document go. Every sequence is full, or a power of two long."""
    places: list[Place] = []
    rests: list[tuple[int, int, int]] = []
    made = 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            places.append((doc, start, capacity, made, 0))
            made += 1
        if length % capacity:
            rests.append((length % capacity, doc, length - length % capacity))
    rests.sort(key=lambda r: -r[0])
    rooms = Rooms(len(rests), capacity)
    held: dict[int, list[Place]] = {}
    for length, doc, start in rests:
        sequence, room = rooms.put(length)
        held.setdefault(sequence, []).append((doc, start, length, sequence, capacity - room))
    filled = {sequence: last[-1][4] + last[-1][2] for sequence, last in held.items()}
    full, over = divmod(sum(filled.values()), capacity)
    order = sorted(filled, key=lambda s: -filled[s])
    gaps = []
    for number, sequence in enumerate(order[:full], made):
        places += [(doc, start, length, number, offset) for doc, start, length, _, offset in held[sequence]]
        gaps.append((number, filled[sequence], capacity))
    powers = [1 << bit for bit in reversed(range(over.bit_length())) if over >> bit & 1]
    gaps += [(number, 0, power) for number, power in enumerate(powers, made + full)]
    loose = [piece for sequence in order[full:] for piece in held[sequence]]
    return places + _pour([p[:3] for p in loose], gaps)


def _pour(pieces: list[tuple[int, int, int]], gaps: list[tuple[int, int, int]]) -> list[Place]:
    """Fill the gaps (sequence, from, to) with the pieces in turn, cutting them where a gap ends."""
    places, room = [], iter(gaps)
    sequence, at, end = 0, 0, 0
    for doc, start, length in pieces:
        while length:
            while at == end:
                sequence, at, end = next(room)
            taken = min(length, end - at)
            places.append((doc, start, taken, sequence, at))
            start, length, at = start + taken, length - taken, at + taken
    return places


def _packer(tokenizer: str, schema: pa.Schema, capacity: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last = word_ids(tokenizer), end.to_bytes(4, "little")
        part = TaskContext.get().partitionId()
        deal = random.Random(part)
        groups: list[list[tuple[object, bytes]]] = [[] for _ in range(GROUPS)]
        tokens = [0] * GROUPS
        made = part << 33

        def packed(group: list[tuple[object, bytes]]) -> pa.RecordBatch:
            nonlocal made
            places = plan([len(ids) // 4 for _, ids in group], capacity)
            rows = [
                (group[doc][0], start, length, group[doc][1][4 * start : 4 * (start + length)], len(group[doc][1]) // 4, made + sequence, offset)
                for doc, start, length, sequence, offset in places
            ]
            made += 1 + max(p[3] for p in places)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)

        for batch in batches:
            for ident, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, g = known.ids(text) + last, deal.randrange(GROUPS)
                groups[g].append((ident, ids))
                tokens[g] += len(ids) // 4
                if tokens[g] >= GROUP_TOKENS:
                    yield packed(groups[g])
                    groups[g], tokens[g] = [], 0
        yield from (packed(g) for g in groups if g)

    return pack


def packed(
    docs: DataFrame, tokenizer: str, ident: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end: int = END
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place.

    Columns: the document's id, ``start`` (its tokens before the piece), ``length``, ``ids`` (unsigned 32-bit numbers,
    little-endian), ``doc_tokens``, ``sequence_id`` (unique, with gaps) and ``offset``.
    """
    rows = docs.select(F.col(ident), F.col(text))
    shape = f"start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    out = docs.sparkSession.createDataFrame([], f"`{ident}` {rows.dtypes[0][1]}, {shape}")
    return rows.mapInArrow(_packer(tokenizer, out.limit(0).toArrow().schema, capacity, end), out.schema)
