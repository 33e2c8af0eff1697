"""Packing and token matrices: exact round trips through the tokenizer. Texts are made up for the test."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledger_recon.llm import matrices, packing, tokens

TEXTS = [None, "", "Hello, WORLD! it's 42°", "ΑΣ Σ İ ﬁ é 日本語 🙂", "a <|endoftext|> b", "x\x1cy z w", *(f"word{n} and more text. " * n for n in range(1, 400, 23)), "long tail " * 6000]


@pytest.fixture(scope="module")
def path():
    return tokens.tokenizer_path()


def _ids(path, text):
    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def test_cached_words_give_the_ids_of_the_tokenizer(path):
    known = tokens.WordIds(path)
    for text in TEXTS * 2:
        assert known.ids(text) == _ids(path, text)[:-1].tobytes()


def test_every_character_gets_the_ids_of_the_tokenizer(path):
    known, tokenizer = tokens.WordIds(path), Tokenizer.from_file(path)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}b" for c in characters[at : at + 500]) for at in range(0, len(characters), 500)]
    for text, whole in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert known.ids(text) == np.array(whole.ids, "<u4").tobytes(), hex(ord(text[1]))


def test_packed_pieces_fit_and_follow_each_other(docs, path):
    rows = packing.packed(docs(*enumerate(TEXTS), (3, TEXTS[3])), path).collect()
    rooms = defaultdict(list)
    for r in rows:
        ids = _ids(path, TEXTS[r.doc_id])[r.start : r.start + r.length]
        assert r.start == r.piece * 4096 and len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
        rooms[r.sequence_id].append((r.offset, r.length))
    for places in rooms.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(rows) == sum(-(-len(_ids(path, t)) // 4096) for t in [*TEXTS, TEXTS[3]])


def test_plan_needs_few_sequences():
    rng = random.Random(4)
    for _ in range(20):
        lengths = [min(100, int(rng.expovariate(1 / 25)) + 1) for _ in range(500)]
        counts = {n: lengths.count(n) for n in set(lengths)}
        plan = packing.plan(counts, 100)
        assert plan["sequence"].max() + 1 <= -(-sum(lengths) // 100) * 1.03 + 1


def test_matrices_give_every_document_back(docs, path):
    parts = defaultdict(dict)
    for r in matrices.matrices(docs(*enumerate(TEXTS)), path).collect():
        ids, places = (np.frombuffer(b, "<u2") for b in (r.input_ids, r.position_ids))
        assert len(ids) == len(places) == 4096
        for a, b, doc, piece in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.pieces):
            parts[doc][piece] = ids[a:b]
            assert places[a:b].tolist() == list(range(b - a))
    for doc, text in enumerate(TEXTS):
        assert np.concatenate([ids for _, ids in sorted(parts[doc].items())]).tolist() == _ids(path, text).tolist()


def test_best_fit_takes_the_fullest_row():
    assert matrices.best_fit(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]


def test_pipeline_stages_keep_the_columns(spark, data_root):
    """On tables with nulls, repeated rows and repeated ids."""
    folder = f"{data_root}/odd"
    df = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, df, folder)
        assert after.columns == df.columns
        df = after.checkpoint()
    assert 0 < df.count() < 1000
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == df.select("doc_id").distinct().count()
