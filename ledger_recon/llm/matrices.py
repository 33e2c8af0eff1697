"""Training sequences as binary token matrices.

Texts become token ids, and documents are packed whole into rows of ``capacity`` ids by
best-fit decreasing: longest first, each into the row with the least room that still holds
it. A segment tree over the amounts of room finds that row in a few steps. Documents longer
than a row are cut into full rows and a rest, and nothing is lost: the segments of a document
in order give its ids back.

Each task packs its own documents in groups of about ``GROUP`` ids, so there is no shuffle,
memory is bounded for any partition, and a lost task is simply run again. Only the last row
or two of a group have room left, well under one per cent.

A row holds ``input_ids`` (``capacity`` little-endian numbers, 16 bits wide where the
vocabulary allows, end tokens as padding), ``position_ids`` (as many 16 or 32-bit numbers,
starting from 0 with each segment), ``cu_seqlens`` (where segments begin, and where the last
ends), and the document and piece of each segment. The binary columns of consecutive rows
joined are a matrix for ``numpy.frombuffer(...).reshape(-1, capacity)``.

Null texts are documents with only an end token. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.tokens import word_ids

CAPACITY = 4096
END = 1
GROUP = 4_000_000


class Room:
    """Rows by the room they have left, in a segment tree of counts."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.size)
        self.rows: dict[int, list[int]] = {}

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.tree[node] += change
            node >>= 1

    def add(self, room: int, row: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The room and number of the fullest row with at least ``length`` left; it is taken out."""
        node = length + self.size
        while not self.tree[node]:
            # Up until there is a larger neighbour; the root has none.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> list[list[int]]:
    """The pieces of each row, by best-fit decreasing."""
    rows: list[list[int]] = []
    room = Room(capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        left, row = room.take(length) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if left > length:
            room.add(left - length, row)
    return rows


def _rows(pieces: list[tuple[int | None, int, np.ndarray]], capacity: int, width: np.dtype) -> pd.DataFrame:
    out = []
    places = np.arange(capacity, dtype="<u2" if capacity <= 1 << 16 else "<u4")
    for row in best_fit(np.array([len(ids) for _, _, ids in pieces]), capacity):
        segments = [pieces[p] for p in row]
        lengths = [len(ids) for _, _, ids in segments]
        used = sum(lengths)
        padding = np.full(capacity - used, END)
        out.append(
            {
                "input_ids": np.concatenate([*(ids for _, _, ids in segments), padding]).astype(width).tobytes(),
                "position_ids": np.concatenate([*(places[:n] for n in lengths), places[: capacity - used]]).tobytes(),
                "cu_seqlens": np.cumsum([0, *lengths]),
                "doc_ids": [ident for ident, _, _ in segments],
                "pieces": [piece for _, piece, _ in segments],
            }
        )
    return pd.DataFrame(out)


def matrices(docs: DataFrame, tokenizer: str, ident: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The documents as packed rows; ``row_id`` is unique."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = word_ids(tokenizer)
        width = np.dtype("<u2" if known.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        pieces, held = [], 0
        for batch in batches:
            for who, t in zip(batch["ident"], batch["text"], strict=True):
                ids = np.append(np.frombuffer(known.ids(t), "<u4").astype(width), width.type(END))
                who = None if pd.isna(who) else int(who)
                pieces += [(who, n, ids[at : at + capacity]) for n, at in enumerate(range(0, len(ids), capacity))]
                held += len(ids)
                if held >= GROUP:
                    yield _rows(pieces, capacity, width)
                    pieces, held = [], 0
        if pieces:
            yield _rows(pieces, capacity, width)

    rows = docs.select(F.col(ident).alias("ident"), F.col(text).alias("text")).mapInPandas(
        pack, "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, pieces array<int>"
    )
    return rows.select(F.monotonically_increasing_id().alias("row_id"), "*")
