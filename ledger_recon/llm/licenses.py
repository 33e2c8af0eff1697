"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over word n-grams (single words and pairs) names the licence family
of a paragraph, or ``unknown``. It is trained here, on parts of well-known notices with words
left out, and on paragraphs without a notice from a bounded sample of the corpus. A held-out
part of both sets the temperature that turns scores into honest probabilities. A prediction
counts only if the paragraph also shares most of its word pairs with a template of that family.
Other paragraphs that grant a licence are reported as ``unknown``.

Training happens once, on a few thousand short texts in the driver. Scanning uses only
Spark's own functions: one test of the text for licence words, and n-gram weights looked up for
the few paragraphs that have one. It is a map without a shuffle.

Paragraphs are lines. Null and empty texts have none; repeated rows are reported each.
"""

from __future__ import annotations

import random
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.columns import let, whole

# Opening lines and usual short forms of public licence notices.
TEMPLATES = {
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Distributed under Apache 2.0.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Distributed under MIT.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Released under the BSD License.",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "Distributed under GPL v3.",
        "Released under the GPL.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "Distributed under MPL 2.0.",
    ],
    "cc": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "SPDX-License-Identifier: CC0-1.0",
    ],
}
UNKNOWN = "unknown"
# Sentences that speak of licences without granting one, and notices of other families.
OTHERS = [
    "You need a driving licence to rent a car.",
    "The restaurant lost its liquor license last year.",
    "Permission to enter the building was granted by the guard.",
    "All rights reserved by the organisers of the event.",
    "The software is free to try for thirty days.",
    "A licensed electrician must check the work under the new rules.",
    "SPDX-License-Identifier: ISC",
    "SPDX-License-Identifier: Zlib",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: BSL-1.0",
    "SPDX-License-Identifier:",
    "Released under the ISC License.",
    "Licensed under the Eclipse Public License, version 2.0.",
]
LICENCE_WORDS = (
    "(?i)licen[cs]e|permission is|redistribut|copyleft|public domain|creative commons"
    "|\\b(?:[al]?gpl|mpl|cc0|cc[ -]by)|under (?:the )?(?:mit|bsd|apache)\\b"
)
# Wording that grants a licence, whatever its family.
GRANT = (
    "(?i)spdx-licen[cs]e-identifier|licen[cs]ed under|(?:distributed|released|published|available|provided) under .*(?:licen[cs]e|gpl|mpl)"
    "|(?:into|in) the public domain|permission is (?:hereby )?granted|redistribution .*permitted|(?:governed by|subject to) .*licen[cs]e"
)
SAMPLE_ROWS, VARIANTS = 200, 60
LEAST_PROBABILITY, LEAST_SHARED = 0.5, 0.6


class Model(NamedTuple):
    families: list[str]
    weights: dict[str, list[float]]  # per n-gram, one per family
    bias: list[float]


def ngrams(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({*words, *map(" ".join, zip(words, words[1:], strict=False))})


def _examples(plain: list[str]) -> list[tuple[str, str]]:
    """Notices with words left out or put around, and paragraphs without a notice."""
    rng = random.Random(7)
    out = [(UNKNOWN, line) for line in plain + OTHERS * 10]
    for family, texts in TEMPLATES.items():
        for text in texts:
            out += [(family, text)] * 5
            for _ in range(VARIANTS):
                words = [w for w in text.split() if rng.random() > 0.1]
                around = rng.choice(plain).split() if plain else []
                out.append((family, " ".join(around[: rng.randrange(4)] + words + around[: rng.randrange(4)])))
    rng.shuffle(out)
    return out


def train(docs: DataFrame, text: str = "text") -> Model:
    """The classifier, from the templates and the first ``SAMPLE_ROWS`` documents."""
    rows = docs.select(F.col(text)).take(SAMPLE_ROWS)
    plain = [p for (t,) in rows for p in (t or "").split("\n") if p.strip() and not re.search(LICENCE_WORDS, p)][:3000]
    examples = _examples(plain)
    families = [UNKNOWN, *TEMPLATES]
    vocabulary = {g: n for n, g in enumerate(sorted({g for texts in TEMPLATES.values() for t in texts + OTHERS for g in ngrams(t)}))}
    x = np.zeros((len(examples), len(vocabulary) + 1))
    x[:, -1] = 1
    for n, (_, t) in enumerate(examples):
        x[n, [vocabulary[g] for g in ngrams(t) if g in vocabulary]] = 1
    y = np.eye(len(families))[[families.index(f) for f, _ in examples]]
    held = np.arange(len(examples)) % 5 == 0

    def softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    w = np.zeros((x.shape[1], len(families)))
    for _ in range(300):
        w -= 1.0 * (x[~held].T @ (softmax(x[~held] @ w) - y[~held]) / (~held).sum() + 1e-4 * w)
    # Calibration: the temperature under which the held-out examples are most likely.
    scale = min(np.geomspace(0.2, 5, 30), key=lambda s: -np.log((softmax(x[held] @ w * s) * y[held]).sum(1) + 1e-12).sum())
    w *= scale
    return Model(families, {g: w[n].tolist() for g, n in vocabulary.items()}, w[-1].tolist())


def _ngrams(paragraph: Column) -> Column:
    """``ngrams`` as a column."""
    words = F.regexp_extract_all(F.lower(paragraph), F.lit("[a-z0-9]+"), F.lit(0))
    pairs = let(words, lambda w: F.concat(w, F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))))
    return F.array_distinct(F.filter(pairs, lambda g: g.isNotNull()))


def classified(paragraph: Column, model: Model) -> Column:
    """``struct<family, probability, other, shared>``: the likeliest family, the probability of ``unknown``, and the share of a template's or the paragraph's n-grams that both have."""
    grams = list(model.weights)
    tables = [F.map_from_arrays(F.lit(grams), F.lit([model.weights[g][f] for g in grams])) for f in range(len(model.families))]
    known = {family: [ngrams(t) for t in texts] for family, texts in TEMPLATES.items()}

    def judge(own: Column) -> Column:
        score = F.array(*[_score(own, table, bias) for table, bias in zip(tables, model.bias, strict=True)])
        return let(score, lambda s: _best(own, s, model.families, known))

    return let(_ngrams(paragraph), judge)


def _score(own: Column, table: Column, bias: float) -> Column:
    return F.aggregate(own, F.lit(bias), lambda total, g: total + F.coalesce(F.try_element_at(table, g), F.lit(0.0)))


def _best(own: Column, score: Column, families: list[str], known: dict[str, list[list[str]]]) -> Column:
    top = F.array_max(score)
    place = F.array_position(score, top).cast("int")
    total = F.aggregate(score, F.lit(0.0), lambda t, s: t + F.exp(s - top))
    shared = F.lit(0.0)
    for family, templates in known.items():
        close = [F.size(F.array_intersect(own, F.lit(t))) / F.least(F.size(own), F.lit(len(t))) for t in templates]
        shared = F.when(place == families.index(family) + 1, F.greatest(F.lit(0.0), *close)).otherwise(shared)
    return F.struct(F.get(F.lit(families), place - 1).alias("family"), (1 / total).alias("probability"), (F.exp(F.get(score, F.lit(0)) - top) / total).alias("other"), shared.alias("shared"))


def notices(docs: DataFrame, model: Model, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per licence notice: the document's id, ``paragraph`` (from 0), ``family``, ``probability`` and ``shared``.

    ``shared`` is 0 for notices of no known family.
    """
    body = whole(F.col(text))
    lines = docs.where(body.rlike(LICENCE_WORDS)).select(F.col(ident), F.posexplode(F.split(body, "\n")).alias("paragraph", "line"))
    judged = lines.where(F.col("line").rlike(LICENCE_WORDS)).select(
        ident, "paragraph", F.col("line").rlike(GRANT).alias("grants"), classified(F.col("line"), model).alias("c")
    )
    named = (F.col("c.family") != UNKNOWN) & (F.col("c.probability") >= LEAST_PROBABILITY) & (F.col("c.shared") >= LEAST_SHARED)
    return judged.where(named | F.col("grants")).select(
        ident,
        "paragraph",
        F.when(named, F.col("c.family")).otherwise(UNKNOWN).alias("family"),
        F.when(named, F.col("c.probability")).otherwise(F.col("c.other")).alias("probability"),
        F.when(named, F.col("c.shared")).otherwise(0.0).alias("shared"),
    )
