"""Hard negatives against a search that looks at every pair. Vectors are made up for the test."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ledger_recon.llm import negatives

ROWS = "vec_id long, embedding array<double>, label int, score int, tile int"


def _expected(rows):
    whole = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, ya in whole:
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, y) for i, v, y in whole if i != a)
        for p, pos, _ in [s for s in scored if s[2] == ya][:5]:
            fits = [(i, -n) for n, i, y in scored if y != ya and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, pos, k, i, -p, n) for k, (i, n) in enumerate(fits[:3], 1)]
    return sorted(out)


def _found(spark, rows, parts=3):
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], ROWS).repartition(parts)
    return sorted(tuple(r) for r in negatives.mined(df, F.col("vec_id") % 5 == 0).collect())


def test_product_is_exact_for_odd_sides_and_large_numbers():
    rng = np.random.default_rng(1)
    for m, k, n, top in [(65, 67, 131, 300), (200, 40, 33, 2**28), (1, 70, 70, 9), (90, 90, 90, 2**31), (3, 0, 2, 5)]:
        a, b = rng.integers(-top, top, (m, k)), rng.integers(-top, top, (k, n))
        assert (negatives.product(a, b) == a @ b).all()


def test_matches_a_search_over_all_pairs(spark, monkeypatch):
    """With ties, copies, nulls, components that are not finite, vectors of other lengths and several blocks of anchors."""
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.2, 0.1, 0.3, 0.55]) for _ in range(rng.choice([6, 6, 6, 4, 7]))], rng.randrange(3)) for i in range(300)]
    rows += [(i, [0.3, 0.3, 0.3, 0.3, 0.3, 0.3], i % 2) for i in range(300, 500)]
    rows += [(500, None, 1), (505, [float("nan")] * 6, 1), (510, [0.1, None], 1), (515, [0.5] * 6, None), (520, [float("inf")] * 6, 0), (525, [], 2), (530, [-0.9] * 6, 1)]
    monkeypatch.setattr(negatives, "ANCHORS", 16)
    monkeypatch.setattr(negatives, "BLOCK_BYTES", 40 * 8 * 7)
    expected = _expected(rows)
    assert len(expected) > 500
    assert _found(spark, rows) == expected


def test_without_rows_or_anchors(spark):
    assert _found(spark, []) == [] and _found(spark, [(1, [1.0], 1), (2, [1.0], 2)]) == []


def test_repeated_ids_are_no_partners(spark):
    rows = [(5, [1.0], 1), (5, [1.0], 1), (6, [1.0], 1), (7, [0.9], 2)]
    assert _found(spark, rows) == [(5, 6, 1, 7, 65536, 58880)]
