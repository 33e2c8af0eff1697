"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when most of the item's words occur in it, in pieces
of at least ``least`` words, in any order. Tiling finds those pieces: it takes the longest
run of words that both texts have, marks it in both, and repeats with what is left, down
to runs of ``least`` words. Running Karp-Rabin hashes compare runs of one length at a time.
The marked share of the item is its coverage; reordered passages keep a high one.

The benchmark is a given set of queries put to every document, so documents never move:
the items are read in blocks of bounded size, each broadcast once for a pass of its own, and each task joins its
documents' seeds (runs of ``least`` words) with those of the block. Only items that share
enough seeds with a document are tiled. A hot source or a passage that many documents
share costs no more than other text.

Words are runs of letters and digits, in lower case. Chinese, Japanese and Yi have no spaces, so
each of their characters is a word. So is each letter of Thai, Lao, Khmer and Burmese, but single letters
say less: items mostly in these scripts need pieces of ``LETTERS`` times ``least``.

An item shorter than a piece is matched whole, where it stands as a sentence or line of its own, or as several: "Name the
capital" leaks as a question, and not as part of a longer sentence. Items without a word and null texts match
nothing. Repeated rows and repeated ids are judged one by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 5
COVERAGE = 0.8
# The benchmark is broadcast in blocks of about this many characters.
BLOCK_CHARS = 16_000_000
# Letters that stand for one word in scripts that spell words out without spaces.
LETTERS = 3
_SPELLED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\ua9e0-\ua9ff\uaa60-\uaadf"
# Chinese characters, kana, bopomofo and Yi.
_SINGLE = "\u3005-\u3007\u3040-\u312f\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua000-\ua48c\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_WORDS = re.compile(rf"[^\W_{_SINGLE}{_SPELLED}]+|[^\W_]")
# What ends a sentence or line; scripts that spell words out without spaces put spaces between sentences.
_ENDS = re.compile(r"[.!?:;\u2026\u3002\uff01\uff1a\uff1b\uff1f\n\r]+")
_SPACES = re.compile(r"[.!?:;\u2026\s]+")
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


def tokens(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def spelled(text: str) -> bool:
    """Whether most words of ``text`` are single letters of a script that spells words out without spaces."""
    words = tokens(text)
    return 2 * sum(bool(re.match(f"[{_SPELLED}]", w)) for w in words) > len(words)


def _hashes(ids: list[int]) -> list[int]:
    """Running hashes: entry i stands for the first i words."""
    out = [0]
    for x in ids:
        out.append((out[-1] * _BASE + x + 1) % _PRIME)
    return out


def tiled(item: list[int], runs: list[list[int]], least: int = LEAST) -> int:
    """How many words of ``item`` greedy tiles of ``least`` or more words cover, matched with the word runs of a text."""
    free, open_runs = [True] * len(item), [[True] * len(r) for r in runs]
    item_hash, run_hashes = _hashes(item), [_hashes(r) for r in runs]
    size = min(len(item), max(map(len, runs), default=0))
    while size >= least and any(free):
        power = pow(_BASE, size, _PRIME)
        at: dict[int, list[int]] = {}
        for i in range(len(item) - size + 1):
            if all(free[i : i + size]):
                at.setdefault((item_hash[i + size] - item_hash[i] * power) % _PRIME, []).append(i)
        for run, opened, h in zip(runs, open_runs, run_hashes, strict=True):
            j = 0
            while at and j + size <= len(run):
                places = at.get((h[j + size] - h[j] * power) % _PRIME, ()) if all(opened[j : j + size]) else ()
                i = next((i for i in places if all(free[i : i + size]) and item[i : i + size] == run[j : j + size]), None)
                if i is not None:
                    free[i : i + size] = opened[j : j + size] = [False] * size
                j += 1 if i is None else size
        size -= 1
    return free.count(False)


class Block:
    """A part of the benchmark, indexed by seeds."""

    def __init__(self, items: list[tuple[int, str]], least: int, ends: re.Pattern = _ENDS):
        self.least, self.ends = least, ends
        self.short: dict[tuple[str, ...], list[int]] = {}
        for ident, text in items:
            if 0 < len(words := tokens(text)) < least:
                self.short.setdefault(tuple(words), []).append(ident)
        self.words: dict[str, int] = {}
        self.items = [(ident, [self.words.setdefault(w, len(self.words)) for w in tokens(text)]) for ident, text in items]
        seeds = [(s, n, k) for n, (_, ids) in enumerate(self.items) for s, k in Counter(self.seeds(np.array(ids, np.int64)).tolist()).items()]
        seeds.sort()
        self.seed = np.array([s for s, _, _ in seeds], np.uint64)
        self.owner = np.array([n for _, n, _ in seeds], np.int64)
        # At how many places of the item the seed occurs.
        self.times = np.array([k for _, _, k in seeds], np.int64)

    def seeds(self, ids: np.ndarray) -> np.ndarray:
        """A hash of each run of ``least`` words."""
        out = np.zeros(max(0, len(ids) - self.least + 1), np.uint64)
        for k in range(self.least):
            out = out * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + len(out)].astype(np.uint64) + np.uint64(1)
            out ^= out >> np.uint64(29)
        return out

    def whole(self, text: str | None) -> list[dict]:
        """The short items that are sentences or lines of ``text``."""
        found: set[tuple[str, ...]] = set()
        open_runs: list[tuple[str, ...]] = []
        for words in map(tuple, map(tokens, self.ends.split(text or "") if self.short else ())):
            if words:
                # Sentences so far that may go on with this one.
                open_runs = [run for run in (*(r + words for r in open_runs), words) if len(run) < self.least]
                found.update(run for run in open_runs if run in self.short)
        return [{"item_id": ident, "coverage": 1.0} for run in found for ident in self.short[run]]

    def matches(self, text: str | None, coverage: float) -> list[dict]:
        """The items of which ``text`` covers at least ``coverage``."""
        return sorted(self.whole(text) + self.covered(text, coverage), key=lambda m: (m["item_id"] is None, m["item_id"]))

    def covered(self, text: str | None, coverage: float) -> list[dict]:
        """The longer items of which tiles cover at least ``coverage``."""
        ids = np.array([self.words.get(w, -1) for w in tokens(text)], np.int64)
        if len(ids) < self.least or not len(self.seed):
            return []
        seeds = self.seeds(ids)
        lo, hi = np.searchsorted(self.seed, seeds, "left"), np.searchsorted(self.seed, seeds, "right")
        hit = np.flatnonzero(hi > lo)
        if not len(hit):
            return []
        # Stretches of the text in which every run of `least` words is a seed.
        cuts = np.flatnonzero(np.diff(hit) > 1) + 1
        stretches = [(int(s[0]), int(s[-1]) + self.least) for s in np.split(hit, cuts)]
        places: dict[int, set[int]] = {}
        shared: Counter[int] = Counter()
        seen: set[int] = set()
        for n, (a, b) in enumerate(stretches):
            for p in range(a, b - self.least + 1):
                for owner, times in zip(self.owner[lo[p] : hi[p]].tolist(), self.times[lo[p] : hi[p]].tolist(), strict=True):
                    places.setdefault(owner, set()).add(n)
                    if (key := hash((owner, int(seeds[p])))) not in seen:
                        seen.add(key)
                        shared[owner] += times
        out = []
        for owner, count in shared.items():
            ident, item = self.items[owner]
            # Each place of the item with a shared seed covers at most `least` of its words.
            if count * self.least >= coverage * len(item):
                runs = Counter(tuple(ids[a:b].tolist()) for a, b in (stretches[n] for n in sorted(places[owner])))
                # The item has room for so many tiles, so further copies of a run stay unused.
                most = len(item) // self.least
                share = tiled(item, [list(r) for r, copies in runs.items() for _ in range(min(copies, most))], self.least) / len(item)
                if share >= coverage:
                    out.append({"item_id": ident, "coverage": share})
        return out


def blocks(benchmark: DataFrame, ident: str, text: str, least: int) -> Iterator[list[Block]]:
    """The benchmark in parts of about ``BLOCK_CHARS`` characters, each as one block or one for each kind of script."""
    items = benchmark.select(F.col(ident).cast("long").alias("i"), F.col(text).alias("t")).where("t is not null")
    total = items.agg(F.sum(F.length("t"))).first()[0] or 0
    n = total // BLOCK_CHARS + 1
    for k in range(n):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("t", "i"), F.lit(n)) == k).collect()]
        letters = [r for r in rows if spelled(r[1])]
        others = Block([r for r in rows if not spelled(r[1])] if letters else rows, least)
        yield [others, Block(letters, least * LETTERS, _SPACES)] if letters else [others]


def _leaks(shared: Broadcast, coverage: float) -> Callable[..., Column]:
    @F.pandas_udf("array<struct<item_id: long, coverage: double>>")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([[m for block in shared.value for m in block.matches(t, coverage)] for t in texts], dtype=object)

    return leaks


def matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
            least: int = LEAST, coverage: float = COVERAGE) -> Iterator[Column]:
    """Columns over ``docs``, one for each part of the benchmark: the items that each text leaks, as
    ``array<struct<item_id, coverage>>``. Use each in a pass of its own, so that a task holds one part at a time."""
    context = docs.sparkSession.sparkContext
    for part in blocks(benchmark, item, item_text, least):
        yield _leaks(context.broadcast(part), coverage)(F.col(text))


def leaked(docs: DataFrame, benchmark: DataFrame, ident: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """A row for each document and benchmark item it leaks: the id, ``item_id`` and ``coverage``."""
    passes = [docs.select(F.col(ident), m.alias("m")).select(ident, F.inline("m")) for m in matches(docs, benchmark, text, **options)]
    return reduce(DataFrame.unionByName, passes)


def keep_clean(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that leak no benchmark item, with their columns unchanged."""
    for number, leaks in enumerate(matches(docs, benchmark, text, **options)):
        # What earlier parts of the benchmark left is written first, which keeps the passes apart.
        rest = docs.checkpoint() if number else docs
        docs = rest.withColumn("__leaks", leaks).where(F.size("__leaks") == 0).drop("__leaks")
    return docs
