"""Tells which languages a text is in, and in what shares.

A text is taken as a mixture: each of its words comes from one language, with
a likelihood given by the word's letter trigrams.  Expectation-maximisation
estimates the shares.  Languages are then dropped one by one, as long as the
likelihood without them, less a penalty for each language, doesn't fall; the
largest share of what is left names the text's language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.llm.columns import add_columns

UNKNOWN = "und"
# Labelled documents of each language that the trigrams are counted in.
SAMPLE = 1500
_BUCKETS = 1 << 16
_SMOOTHING = 0.1
_ROUNDS = 8
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """Whether each code point is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket around each letter, where words begin among them, and each word's text."""
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer(" ".join([""] + lowered + [""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    shown = np.where(letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    mix = shown[at - 1] * _FACTORS[0] + shown[at] * _FACTORS[1] + shown[np.minimum(at + 1, len(codes) - 1)] * _FACTORS[2]
    mix ^= mix >> np.uint64(29)
    grams = ((mix * _FACTORS[0]) >> np.uint64(48)).astype(np.int64)
    begins = np.flatnonzero(~letter[at - 1])
    ends = np.cumsum([len(t) + 1 for t in lowered])
    return grams, begins, np.searchsorted(ends, at[begins], side="left")


class LanguageModel:
    """Trigram likelihoods of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        rates = counts + _SMOOTHING
        self.logs = np.log(rates / rates.sum(axis=0)).astype(np.float32)

    def shares(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Share of each language in each text, and the number of words."""
        n, width = len(texts), len(self.languages)
        grams, begins, owner = _trigrams(texts)
        words = np.bincount(owner, minlength=n)
        shares = np.zeros((n, width))
        full = np.flatnonzero(words)
        if not len(full) or not width:
            return shares, words
        logs = np.add.reduceat(self.logs[grams], begins, axis=0)
        likely = np.exp(logs - logs.max(axis=1, keepdims=True)).astype(np.float64) + 1e-12
        count = words[full]
        place = np.repeat(np.arange(len(full)), count)
        edges = np.cumsum(count) - count

        def fit(start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            for _ in range(_ROUNDS):
                joint = likely * start[place]
                joint /= joint.sum(axis=1, keepdims=True)
                start = np.add.reduceat(joint, edges, axis=0) / count[:, None]
            total = np.log((likely * start[place]).sum(axis=1) + 1e-300)
            return start, np.add.reduceat(total, edges)

        best, score = fit(np.full((len(full), width), 1 / width))
        penalty = 0.5 * np.log(count + 1)
        for _ in range(width - 1):
            shown = np.where(best > 0, best, np.inf)
            tried = best.copy()
            tried[np.arange(len(full)), shown.argmin(axis=1)] = 0
            several = (best > 0).sum(axis=1) > 1
            tried[~several] = best[~several]
            tried /= tried.sum(axis=1, keepdims=True)
            fitted, reached = fit(tried)
            better = several & (reached + penalty >= score)
            if not better.any():
                break
            best[better], score[better] = fitted[better], reached[better]
        shares[full] = best
        return shares, words


def train(labelled: DataFrame, *, id_column: str = "doc_id", text: str = "text", language: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Count trigrams in about ``sample`` documents of each language; rows without a language tell nothing."""
    picked = labelled.where(F.col(language).isNotNull() & F.col(id_column).isNotNull())
    sizes = {r[0]: r[1] for r in picked.groupBy(language).count().collect()}
    chance = F.lit(0.0)
    for name, size in sizes.items():
        chance = F.when(F.col(language) == name, F.lit(sample / size)).otherwise(chance)
    drawn = picked.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < chance * (1 << 20)).select(language, text)

    def count(batches):
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for name in sorted(set(names)):
                grams = _trigrams([t for t, x in zip(texts, names) if x == name])[0]
                found, times = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(times)], names=["language", "gram", "times"])

    rows = drawn.mapInArrow(count, "language string, gram long, times long").groupBy("language", "gram").agg(F.sum("times").alias("times")).collect()
    languages = sorted({r["language"] for r in rows})
    counts = np.zeros((_BUCKETS, len(languages)))
    for r in rows:
        counts[r["gram"], languages.index(r["language"])] = r["times"]
    return LanguageModel(languages, counts)


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its share ``score`` and the set of ``languages``, largest share first.

    Texts that are null or have no letter, and all texts if the model knows no
    language, are ``und`` with score 0.  Columns of these names are replaced.
    """

    def predict(texts: list[str | None]) -> list:
        shares, words = model.shares(texts)
        order = np.argsort(-shares, axis=1, kind="stable")
        sets = [[model.languages[k] for k in row if s[k] > 0] for row, s in zip(order.tolist(), shares)]
        known = [bool(n) and bool(x) for n, x in zip(words.tolist(), sets)]
        best = [min(1.0, float(s.max())) if k else 0.0 for s, k in zip(shares, known)]
        return [[x[0] if k else UNKNOWN for x, k in zip(sets, known)], best, sets]

    fields = [("lang_pred", T.StringType()), ("score", T.DoubleType()), ("languages", T.ArrayType(T.StringType()))]
    return add_columns(docs, text, fields, predict)


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy: one in four, by the CRC of its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))
