"""Language identification with one Bloom filter for all languages.

The filter is bit-sliced: each slot holds one bit per language instead of one bit. Looking
up a letter n-gram reads a few slots and ANDs them, which gives the set of all languages
that contain it at once. Over a text's n-grams the bits are counted per language. Some are
set by chance; how often is known from how full each language's slice is, and is taken off.
The language with the largest corrected count wins, its share of the n-grams is the score.

``fit`` learns from about ``SAMPLE`` labelled texts of each language, drawn by a hash of id and text
over the whole table, and from all texts of languages that have fewer. So the filter has the same
size for any corpus, and a rare language is learnt however many texts the others have. Predicting is a map
over texts without a shuffle. Null texts and texts without a letter are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts to learn each language from.
SAMPLE = 1500
# An n-gram belongs to a language when at least this share of the language's texts has it.
COMMON = 0.01
SLOTS, HASHES, GRAM = 1 << 20, 2, 4
UNKNOWN = "und"
_LETTERS = regex.compile(r"[\p{L}\p{M}]*\p{L}[\p{L}\p{M}]*")


class Filter(NamedTuple):
    languages: list[str]
    planes: np.ndarray  # one row per 64 languages, one column per slot


def grams(text: str | None) -> np.ndarray:
    """Hashes of the distinct letter n-grams of a text, words set off by single spaces."""
    words = _LETTERS.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(f"  {' '.join(words)}  ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    out = np.zeros(len(codes) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        out = (out ^ codes[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(20 * k)) % np.uint64(SLOTS)).astype(np.int64) for k in range(HASHES)]


def fit(docs: DataFrame, ident: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Filter:
    """The filter for the languages of ``docs``; rows without a language or text teach nothing."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.lit(1), F.col(ident), F.length(text)).alias("key")
    )
    totals = labelled.groupBy("lang").agg(F.count("*").alias("total"))  # one row per language
    part = F.pmod("key", F.lit(1 << 40)) < F.lit(float(sample << 40)) / F.col("total")
    chosen = labelled.join(F.broadcast(totals), "lang").where(part).select("lang", "text")

    def distinct_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, t in zip(batch["lang"], batch["text"], strict=True):
                found = grams(t)
                # Entry 0 counts the texts of the language.
                yield pd.DataFrame({"lang": name, "gram": np.append(found.view(np.int64), 0), "text": np.append(np.zeros(len(found), np.int64), 1)})

    counts = chosen.mapInPandas(distinct_grams, "lang string, gram long, text long").groupBy("lang", "gram", "text").count().checkpoint()
    texts = counts.where("text = 1").select("lang", F.col("count").alias("texts"))
    sizes = {r["lang"]: r["texts"] for r in texts.collect()}  # one row per language
    languages = sorted(sizes)
    planes = np.zeros(((len(languages) + 63) // 64, SLOTS), np.uint64)
    common = counts.where("text = 0").join(F.broadcast(texts), "lang").where(F.col("count") >= F.greatest(F.least(F.lit(2), F.col("texts")), F.col("texts") * COMMON))
    # The number of common n-grams per language is bounded by the n-grams of a text over COMMON.
    for name, part in common.select("lang", "gram").toPandas().groupby("lang"):
        word, bit = divmod(languages.index(name), 64)
        for slot in _slots(part["gram"].to_numpy(np.int64).view(np.uint64)):
            planes[word, slot] |= np.uint64(1 << bit)
    return Filter(languages, planes)


def _counts(known: Filter, hashes: np.ndarray) -> np.ndarray:
    """Per language, how many of the n-grams it contains by the filter."""
    first, *rest = _slots(hashes)
    sets = known.planes[:, first]
    for slot in rest:
        sets = sets & known.planes[:, slot]
    return np.array([int(((sets[n // 64] >> np.uint64(n % 64)) & np.uint64(1)).sum()) for n in range(len(known.languages))])


def identify(docs: DataFrame, known: Filter, text: str = "text") -> Column:
    """``struct<lang, score>`` of a text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(known)
    full = [float(((known.planes[n // 64] >> np.uint64(n % 64)) & np.uint64(1)).mean()) ** HASHES for n in range(len(known.languages))]

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out, chance = [], np.array(full)
        for t in texts:
            hashes = grams(t)
            if not len(hashes) or not len(chance):
                out.append((UNKNOWN, 0.0))
                continue
            share = np.clip((_counts(shared.value, hashes) / len(hashes) - chance) / (1 - np.minimum(chance, 0.999)), 0, 1)
            best = int(share.argmax())
            out.append((shared.value.languages[best], float(share[best])))
        return pd.DataFrame(out, columns=["lang", "score"])

    return predict(F.col(text))


def predicted(docs: DataFrame, ident: str = "doc_id", text: str = "text", lang: str = "lang", folds: int = 5) -> DataFrame:
    """Per document its id, ``held_out``, ``lang_pred`` and ``score``.

    One fold in ``folds``, by the CRC-32 of the id, is held out from learning. A null id is neither learnt from nor held out.
    """
    fold = F.crc32(F.col(ident).cast("string")) % folds
    known = fit(docs.where(fold != 0), ident, text, lang)
    return docs.select(
        F.col(ident), F.coalesce(fold == 0, F.lit(False)).alias("held_out"), identify(docs, known, text).alias("p")
    ).select(ident, "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
