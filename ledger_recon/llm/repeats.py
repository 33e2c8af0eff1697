"""Removal of passages that an earlier document has already.

A passage repeats when ``WINDOW`` consecutive words also occur in a document with a smaller id.
Such a window, wherever it lies, contains one whole block of the other document, if that is cut
into non-overlapping blocks of half a window. So the search has two steps:

1. anchors: the blocks of all documents are the index, and every rolling window of a block's
   length probes it. Text that no other document shares ends here, which is most of it;
2. extension: around the hits, whole windows are compared, and each is traced to the smallest id
   that has it. Adjacent repeated windows join to maximal repeats.

Both steps ask which documents share a hash. Each task first settles what its own documents share
and sends every distinct hash once, so a passage in a third of all documents is no hot key: it
arrives once per group of documents, not once per document. Hashes travel as packed arrays, some
five bytes per word instead of a row each. The number of partitions follows the amount of text.

Null texts have no words. Documents without an id neither lose nor lend passages. Rows with one id
are judged one by one, each against smaller ids only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.operators.sequence import default_partitions

WINDOW = 13
# Words that a task holds at once, and characters per partition of the exchanges.
GROUP, PART_CHARS = 3_000_000, 32_000_000
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[bytes]:
    return _WORDS.findall((text or "").encode())


def windows(found: list[bytes], sizes: tuple[int, ...]) -> list[np.ndarray]:
    """A 64-bit hash of every run of so many consecutive words, for each of ``sizes``."""
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    out = []
    for size in sizes:
        h = np.zeros(max(0, len(codes) - size + 1), np.uint64)
        for k in range(size):
            h = (h ^ codes[k : k + len(h)]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(31)
        out.append(h)
    return out


def _pack(a: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which shuffle compression likes."""
    return a.view(np.uint8).reshape(-1, a.itemsize).T.tobytes()


def _unpack(b: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(b, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


Entries = tuple[np.ndarray, np.ndarray, np.ndarray]  # id, hash, and whether it is in the index


def _send(groups: Iterator[Entries], parts: int, width: type) -> Iterator[pd.DataFrame]:
    """One entry per distinct hash and group, dealt by hash; the smallest id stands for the group.

    What the group's other documents share with that one is known already and goes along as ``known``.
    """
    for ident, hashes, indexed in groups:
        order = np.lexsort((ident, hashes))
        ident, hashes, indexed = ident[order], hashes[order], indexed[order]
        new = np.append(True, hashes[1:] != hashes[:-1]) if len(hashes) else np.zeros(0, bool)
        starts = np.flatnonzero(new)
        if not len(starts):
            continue
        smallest = np.repeat(ident[starts], np.diff(np.append(starts, len(hashes))))
        shared = ident != smallest
        lent = np.logical_or.reduceat(shared, starts)
        rows = []
        part = (hashes >> np.uint64(32)) % np.uint64(parts)
        for known, chosen, flag in (
            (False, starts, np.logical_or.reduceat(indexed, starts).astype(np.uint8) + 2 * lent.astype(np.uint8)),
            (True, np.flatnonzero(shared), None),
        ):
            by_part = np.argsort(part[chosen], kind="stable")
            cuts = np.searchsorted(part[chosen][by_part], np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(cuts)).tolist():
                own = by_part[cuts[p] : cuts[p + 1]]
                own = own[np.argsort(ident[chosen[own]], kind="stable")]
                ids = ident[chosen[own]]
                rows.append((p, known, _pack(np.diff(ids, prepend=0)), _pack(hashes[chosen[own]].astype(width)), b"" if flag is None else flag[own].tobytes()))
        yield pd.DataFrame(rows, columns=["part", "known", "ids", "hashes", "flags"])


def _answers(found: list[tuple[np.ndarray, np.ndarray]], parts: int) -> pd.DataFrame:
    """Documents and hashes packed by the documents' home partition."""
    ident, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    home = (ident.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)
    order = np.lexsort((ident, home))
    ident, hashes, home = ident[order], hashes[order], home[order]
    cuts = np.searchsorted(home, np.arange(parts + 1))
    rows = [(p, _pack(np.diff(ident[a:b], prepend=0)), _pack(hashes[a:b])) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    return pd.DataFrame(rows, columns=["home", "ids", "hashes"])


def _shared(entries: DataFrame, parts: int, width: type, earlier: bool) -> DataFrame:
    """Per document, the hashes it shares: with a smaller id if ``earlier``, else with any id, where one of them is in the index."""

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part, known, ids, hashes, flags in batch.itertuples(index=False):
                ident, h = np.cumsum(_unpack(ids, np.int64)), _unpack(hashes, width)
                if known:
                    found.append((ident, h))
                else:
                    held.setdefault(part, []).append((ident, h, np.frombuffer(flags, np.uint8)))
            if sum(len(ident) for ident, _ in found) >= GROUP:
                yield _answers(found, parts)
                found = []
        for part in list(held):
            ident, h, flags = (np.concatenate(x) for x in zip(*held.pop(part), strict=True))
            order = np.lexsort((ident, h))
            ident, h, flags = ident[order], h[order], flags[order]
            starts = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
            counts = np.diff(np.append(starts, len(h)))
            if earlier:
                hit = ident > np.repeat(ident[starts], counts)
            else:
                several = ident[np.append(starts[1:], len(h)) - 1] != ident[starts]
                any_indexed = np.bitwise_or.reduceat(flags & 1, starts) > 0
                hit = np.repeat(several & any_indexed, counts) | (flags >= 2)
            found.append((ident[hit], h[hit]))
        if found:
            yield _answers(found, parts)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per document with all its hashes."""
        found = [(np.cumsum(_unpack(ids, np.int64)), _unpack(h, width)) for b in batches for ids, h in zip(b["ids"], b["hashes"], strict=True)]
        if found:
            ident, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(ident, kind="stable")
            ident, hashes = ident[order], hashes[order]
            cuts = np.flatnonzero(np.append(True, ident[1:] != ident[:-1]))
            yield pd.DataFrame({"id": ident[cuts], "hashes": [h.tobytes() for h in np.split(hashes, cuts[1:])]})

    answers = entries.repartition(parts, "part").mapInPandas(settle, "home int, ids binary, hashes binary")
    return answers.repartition(parts, "home").mapInPandas(gather, "id long, hashes binary")


def _grouped(rows: Iterator[Entries]) -> Iterator[Entries]:
    """The entries of many documents at a time."""
    held: list[Entries] = []
    size = 0
    for entry in rows:
        held.append(entry)
        size += len(entry[0])
        if size >= GROUP:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _covering(h7: np.ndarray, hits: bytes, count: int, block: int, window: int) -> np.ndarray:
    """Which of ``count`` windows contain a block whose hash is among ``hits``."""
    hit = np.isin(h7.astype(np.uint32), np.frombuffer(hits, np.uint32))
    before = np.append(0, np.cumsum(hit))
    at = np.arange(count)
    return before[at + window - block + 1] > before[at]


def _removed(found: list[bytes], hashes: np.ndarray, repeated: bytes, window: int) -> np.ndarray:
    """For each word, whether a repeated window covers it."""
    edge = np.zeros(len(found) + 1, np.int64)
    starts = np.flatnonzero(np.isin(hashes, np.frombuffer(repeated, np.uint64)))
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return np.cumsum(edge)[:-1] > 0


def without_repeats(docs: DataFrame, ident: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document its id, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by single spaces."""
    block = (window + 1) // 2
    own = docs.select(F.col(ident).alias("id"), F.col(text).alias("text"))
    chars = own.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(default_partitions(docs), chars // PART_CHARS + 1)
    schema = "part int, known boolean, ids binary, hashes binary, flags binary"

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def entries() -> Iterator[Entries]:
            for batch in batches:
                for who, t in zip(batch["id"], batch["text"], strict=True):
                    (h,) = windows(words(t), (block,))
                    yield np.full(len(h), who, np.int64), h, np.arange(len(h)) % block == 0

        yield from _send(_grouped(entries()), parts, np.uint32)

    hits = _shared(own.where("id is not null").mapInPandas(anchors, schema), parts, np.uint32, earlier=False)

    def extensions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def entries() -> Iterator[Entries]:
            for batch in batches:
                for who, t, near in zip(batch["id"], batch["text"], batch["hashes"], strict=True):
                    if near:
                        h7, h13 = windows(words(t), (block, window))
                        h = h13[_covering(h7, near, len(h13), block, window)]
                        yield np.full(len(h), who, np.int64), h, np.ones(len(h), bool)

        yield from _send(_grouped(entries()), parts, np.uint64)

    # Both joins are outer joins on the same columns, so that Spark shuffles the texts once.
    repeated = _shared(own.join(hits, "id", "left").mapInPandas(extensions, schema), parts, np.uint64, earlier=True)

    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for t, hashes in zip(texts, repeats, strict=True):
            found = words(t)
            gone = np.zeros(len(found), bool)
            if hashes:
                gone = _removed(found, windows(found, (window,))[0], hashes, window)
            kept = b" ".join(w for w, g in zip(found, gone.tolist(), strict=True) if not g) if gone.any() else b" ".join(found)
            out.append((len(found), int(gone.sum()), kept.decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    result = F.pandas_udf(cut, "n_words long, n_removed long, kept string")("text", "hashes")
    return own.join(repeated, "id", "left").select(F.col("id").alias(ident), result.alias("r")).select(ident, "r.*")
