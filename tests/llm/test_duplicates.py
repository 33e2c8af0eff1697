"""Near duplicates and repeated passages against brute force. All texts are made up for the test."""

import hashlib
import random
import re

import pytest

from ledger_recon.llm import repeats, simhash

WORDS = re.compile("[^\x20\x09-\x0d]+")


def _texts(seed, n):
    rng = random.Random(seed)
    pool = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(pool, k=rng.randrange(5, 90))) for _ in range(n // 3)]
    out = []
    for _ in range(n):
        words = rng.choice(base).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice(pool)
        out.append(" ".join(words))
    return out


def _groups(prints, distance):
    """Smallest id reachable over fingerprints at most ``distance`` bits apart."""
    known = dict(enumerate(prints))
    root = {i: i for i in known}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in known:
        for j in range(i):
            if (known[i] ^ known[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in known]


@pytest.mark.parametrize("paired", [0, 32])
def test_groups_equal_all_pairs(spark, monkeypatch, paired):
    """Both ways through a block, pairs and hubs, give the groups of all pairs."""
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = []
    for _ in range(200):
        p = rng.choice(centres)
        for _ in range(rng.randrange(5)):
            p ^= 1 << rng.randrange(64)
        prints.append(p)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    df = spark.createDataFrame(rows, "id long, fp long")
    first = {r.fp: r.first for r in simhash.groups(df, "id").collect()}
    assert [first[fp] for _, fp in rows] == _groups(prints, 2)


def test_odd_documents_are_grouped(docs):
    df = docs((4, None), (2, ""), (7, "  \n"), (9, "One two THREE four"), (3, "one two three four"), (3, "one two three four"), (None, "x"))
    got = sorted(map(tuple, simhash.near_duplicates(df).collect()), key=repr)
    assert [(i, c) for i, _, c in got] == [(2, 2), (3, 3), (3, 3), (4, 2), (7, 2), (9, 3), (None, None)]
    assert {f for i, f, _ in got if i in (2, 4, 7)} == {"0" * 16}
    kept = simhash.keep_one(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == [2, 3, None]


def test_no_documents(docs):
    assert simhash.near_duplicates(docs((1, "a")).limit(0)).count() == 0
    assert repeats.without_repeats(docs((1, "a")).limit(0)).count() == 0


def _cut(rows, size):
    first = {}
    for ident, text in rows:
        words = WORDS.findall(text or "")
        for i in range(len(words) - size + 1):
            key = tuple(words[i : i + size])
            if ident is not None:
                first[key] = min(first.get(key, ident), ident)
    out = []
    for ident, text in rows:
        words = WORDS.findall(text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            if ident is not None and first[tuple(words[i : i + size])] < ident:
                gone |= set(range(i, i + size))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((ident, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_repeated_passages_equal_brute_force(docs):
    texts = _texts(5, 60)
    rows = [*enumerate(texts), (100, " ".join(texts[:9])), (100, texts[3]), (100, texts[3]), (None, texts[2]), (101, None), (102, "é　ü " * 30)]
    got = [(r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in repeats.without_repeats(docs(*rows)).collect()]
    assert sorted(got, key=repr) == _cut(rows, 13)
