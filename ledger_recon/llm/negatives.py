"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors become whole numbers, so scores (inner products) are exact and ties are real. Anchors go
through the rows in blocks of bounded size, each in two passes:

1. the best rows of the anchor's own label are its positives;
2. each positive opens a window of scores, and the best rows of other labels inside it are the negatives.

In a task, tiles of anchors and rows are multiplied by Strassen's recursion, padded with zeros
where a side is odd. What a tile offers goes to heaps that keep the best few per anchor or
window. Heaps of different tasks merge, so neither pass moves rows or scores between tasks.

Higher scores come first, and among equal ones the smaller id. Rows with a null label, a null vector, or
a component that is null or not finite take no part. Shorter vectors count as padded with zeros. Rows that share an
anchor's id are not its partners; an id that repeats among the anchors is one anchor, with the
least of its labels and vectors. Scores must fit 64 bits; sums on the way may leave them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.operators.sequence import with_rank
from ledger_recon.session import run_dir

SCALE = 256
# Side at which the recursion ends, anchors in a tile, and most rows in a tile.
LEAF, ANCHORS, ROWS = 32, 512, 2048
# Memory for the anchors of one block.
BLOCK_BYTES = 1 << 26
NO_SCORE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max
EXACT = 2.0**53

FIELDS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
HEAP_FIELDS = "tile int, scores binary, ids binary"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact matrix product of whole numbers, by Strassen's seven products of half the size."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        largest = [max(float(m.max(initial=0)), -float(m.min(initial=0))) for m in (a, b)]
        if largest[0] * largest[1] * a.shape[1] < EXACT:  # then floating-point products are exact, and much faster
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a, b = (np.pad(m, [(0, side % 2) for side in m.shape]) for m in (a, b))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = product(a11 + a22, b11 + b22)
    m2 = product(a21 + a22, b11)
    m3 = product(a11, b12 - b22)
    m4 = product(a22, b21 - b11)
    m5 = product(a11 + a12, b22)
    m6 = product(a21 - a11, b11 + b12)
    m7 = product(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


class Heaps:
    """For each of many questions, the best few answers: highest score first, then smallest id."""

    def __init__(self, scores: np.ndarray, ids: np.ndarray):
        self.scores, self.ids = scores, ids

    @classmethod
    def above(cls, floor: np.ndarray, size: int) -> Heaps:
        """Empty heaps that take scores above ``floor``."""
        return cls(np.repeat(floor[:, None], size, 1), np.full((len(floor), size), NO_ID))

    def offer(self, question: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Let answers in that are good enough."""
        if not len(question):
            return
        asked, size = np.unique(question), self.ids.shape[1]
        question = np.concatenate([np.repeat(asked, size), question])
        scores = np.concatenate([self.scores[asked].ravel(), scores])
        ids = np.concatenate([self.ids[asked].ravel(), ids])
        order = np.lexsort((ids, ~scores, question))
        first = np.searchsorted(question[order], asked)
        best = order[first[:, None] + np.arange(size)]
        self.scores[asked], self.ids[asked] = scores[best], ids[best]

    def merge(self, other: Heaps) -> None:
        question, place = np.nonzero(other.ids != NO_ID)
        self.offer(question, other.scores[question, place], other.ids[question, place])


@dataclass
class Block:
    """A block of anchors, sorted by label, and once known the windows of their positives."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: Heaps | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def tiles(self) -> list[slice]:
        return [slice(at, min(at + ANCHORS, len(self.ids))) for at in range(0, len(self.ids), ANCHORS)]

    def heaps(self, tile: slice, size: int) -> Heaps:
        if self.positives is None:
            return Heaps.above(np.full(tile.stop - tile.start, NO_SCORE), size)
        return Heaps.above(self.low[tile].ravel() - 1, size)


def _vectors(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers, cut or padded with zeros to ``width``."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows, fits = np.repeat(np.arange(len(column)), sizes), within < width
    out = np.zeros((len(column), width), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[rows[fits], within[fits]] = np.floor(values[fits] * SCALE)
    return out


def _tiles_of_rows(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors, a few rows first: these fill the heaps, which then turn most others away at once."""
    size = 64
    for batch in batches:
        at = 0
        while at < len(batch):
            some = batch.slice(at, size)
            at, size = at + size, min(2 * size, ROWS)
            yield *(some.column(c).to_numpy(zero_copy_only=False) for c in (0, 1)), _vectors(some.column(2), width)


def _offer_positives(block: Block, tile: slice, heaps: Heaps, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    for label in np.intersect1d(block.labels[tile], labels):
        mine, theirs = np.flatnonzero(block.labels[tile] == label), np.flatnonzero(labels == label)
        scores = product(block.vectors[tile][mine], vectors[theirs].T)
        row, column = np.nonzero((scores > heaps.scores[mine, -1:]) & (block.ids[tile][mine][:, None] != ids[theirs]))
        heaps.offer(mine[row], scores[row, column], ids[theirs[column]])


def _offer_negatives(block: Block, tile: slice, heaps: Heaps, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    scores = product(block.vectors[tile], vectors.T)
    high = block.high[tile]
    least = heaps.scores[:, -1].reshape(high.shape)
    inside = (scores > np.where(high == NO_SCORE, NO_ID, least).min(1)[:, None]) & (scores <= high.max(1)[:, None])
    row, column = np.nonzero(inside & (block.labels[tile][:, None] != labels))
    found, windows = scores[row, column], high.shape[1]
    for window in range(windows):
        fits = np.flatnonzero((found > least[row, window]) & (found <= high[row, window]))
        heaps.offer(row[fits] * windows + window, found[fits], ids[column[fits]])


def _record(tile: int, heaps: Heaps) -> pa.RecordBatch:
    columns = [pa.array([tile], pa.int32()), pa.array([heaps.scores.tobytes()]), pa.array([heaps.ids.tobytes()])]
    return pa.RecordBatch.from_arrays(columns, ["tile", "scores", "ids"])


def _heaps(scores: bytes, ids: bytes, size: int) -> Heaps:
    return Heaps(*(np.frombuffer(b, np.int64).reshape(-1, size).copy() for b in (scores, ids)))


def _best(rows: DataFrame, shared: Broadcast[Block], size: int) -> DataFrame:
    """The heaps of each tile of anchors over all ``rows``, which come in order of id within a partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        offer = _offer_positives if block.positives is None else _offer_negatives
        tiles = block.tiles()
        heaps = [block.heaps(tile, size) for tile in tiles]
        for part in _tiles_of_rows(batches, block.vectors.shape[1]):
            for tile, found in zip(tiles, heaps, strict=True):
                offer(block, tile, found, *part)
        yield from (_record(n, found) for n, found in enumerate(heaps))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, best = None, None
        for tile, scores, ids in (row.values() for batch in batches for row in batch.to_pylist()):
            heaps = _heaps(scores, ids, size)
            if tile == number:
                best.merge(heaps)
                continue
            if best:
                yield _record(number, best)
            number, best = tile, heaps
        if best:
            yield _record(number, best)

    found = rows.mapInArrow(search, HEAP_FIELDS)
    return found.repartition("tile").sortWithinPartitions("tile").mapInArrow(merge, HEAP_FIELDS)


def _pairs(heaps: DataFrame, shared: Broadcast[Block], size: int) -> DataFrame:
    """The negatives in the heaps of windows, one row each."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        tiles = block.tiles()
        for tile, scores, ids in (row.values() for batch in batches for row in batch.to_pylist()):
            best = _heaps(scores, ids, size)
            window, rank = np.nonzero(best.ids != NO_ID)
            anchor, positive = np.divmod(window, block.high.shape[1])
            anchor += tiles[tile].start
            columns = [
                block.ids[anchor], block.positives.ids[anchor, positive], (rank + 1).astype(np.int32), best.ids[window, rank],
                block.positives.scores[anchor, positive], best.scores[window, rank],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in FIELDS.split(", ")])

    return heaps.mapInArrow(name, FIELDS)


def mined(
    rows: DataFrame, anchors: Column, ident: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3,
) -> DataFrame:
    """For each row where ``anchors`` holds and each of its ``positives`` best partners, up to ``negatives`` hard negatives.

    A negative scores between 50% and 95% of the positive, both included. ``ident`` and ``label`` are whole numbers.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = rows.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    shape = [F.col(ident).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    chosen = whole.where(anchors).select(*shape).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    ranked = with_rank(chosen, ["id"], "rank")
    number, width = ranked.agg(F.max("rank"), F.max(F.size("vector"))).first()
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "hard_negatives")
    spark.createDataFrame([], FIELDS).write.parquet(f"{folder}/none")
    step = max(BLOCK_BYTES // (8 * max(width or 0, 1)), 1)
    # Equal scores are decided by id; in order of id, later rows seldom displace earlier ones.
    whole = whole.select(*shape).sortWithinPartitions("id")
    for at in range(0, number or 0, step):
        some = ranked.where(F.col("rank").between(at + 1, at + step)).orderBy("label", "id").toArrow()
        block = Block(some["id"].to_numpy(), some["label"].to_numpy(), _vectors(some["vector"].combine_chunks(), width))
        shared = spark.sparkContext.broadcast(block)
        found = _best(whole, shared, positives).toArrow().sort_by("tile")
        shared.destroy()
        best = _heaps(*(b"".join(found[c].to_pylist()) for c in ("scores", "ids")), positives)
        # Half of the score, rounded up, and 95% of it, rounded down, without leaving 64 bits.
        score, known = best.scores, best.ids != NO_ID
        block.low = np.where(known, score - score // 2, 0)
        block.high = np.where(known, score + (-score // 20), NO_SCORE)
        block.positives = best
        shared = spark.sparkContext.broadcast(block)
        _pairs(_best(whole, shared, negatives), shared, negatives).write.parquet(f"{folder}/{at}")
        shared.destroy()
    return spark.read.parquet(f"{folder}/*")
