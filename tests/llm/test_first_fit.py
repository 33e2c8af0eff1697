"""Packing in random groups: an exact round trip, and no padding. Texts are made up for the test."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledger_recon.llm import first_fit, tokens


@pytest.fixture(scope="module")
def path():
    return tokens.tokenizer_path()


def _full(places, capacity):
    held = defaultdict(list)
    for _, _, length, sequence, offset in places:
        held[sequence].append((offset, length))
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at == capacity or at & (at - 1) == 0 and at < capacity
    return len(held)


def test_plan_places_each_token_once_and_needs_no_padding():
    rng = random.Random(5)
    for capacity in (64, 100):
        for _ in range(50):
            lengths = [int(rng.expovariate(1 / rng.choice([5, 30, 90]))) + 1 for _ in range(rng.randrange(1, 200))]
            places = first_fit.plan(lengths, capacity)
            _full(places, capacity)
            spans = defaultdict(list)
            for doc, start, length, _, _ in places:
                spans[doc].append((start, length))
            for doc, length in enumerate(lengths):
                at = 0
                for start, n in sorted(spans[doc]):
                    assert start == at
                    at += n
                assert at == length


def test_rooms_take_the_first_that_fits():
    rooms, free, rng = first_fit.Rooms(50, 30), [30] * 64, random.Random(6)
    for _ in range(50):
        length = rng.randrange(1, 31)
        first = next(n for n, room in enumerate(free) if room >= length)
        assert rooms.put(length) == (first, free[first])
        free[first] -= length


def test_most_documents_that_fit_stay_whole():
    rng = random.Random(8)
    lengths = [rng.randrange(20, 900) for _ in range(2000)]
    assert len(first_fit.plan(lengths)) < 1.1 * len(lengths)


def test_packed_documents_give_their_ids_back(spark, docs, path, monkeypatch):
    monkeypatch.setattr(first_fit, "GROUP_TOKENS", 9000)
    texts = [None, "", "Hello, WORLD!\x07 \x00", "日本語 🙂", "same", "same", "long tail " * 6000, *(f"word{n} and more. " * n for n in range(1, 300, 13))]
    rows = first_fit.packed(docs(*enumerate(texts)).withColumnRenamed("n_words", "length"), path).collect()
    tokenizer, parts = Tokenizer.from_file(path), defaultdict(list)
    for r in rows:
        parts[r.doc_id].append((r.start, r.ids))
        assert len(r.ids) == 4 * r.length
    for doc, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(i) for _, i in sorted(parts[doc])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert {r.doc_tokens for r in rows if r.doc_id == doc} == {len(ids)}
    _full([(r.doc_id, r.start, r.length, r.sequence_id, r.offset) for r in rows], 4096)
    assert first_fit.packed(docs(), path).count() == 0
