"""Judges documents by which of their lines are content.

A linear-chain conditional random field labels each line as content or
boilerplate: the line's own features speak for one of the two, and so does the
label of the line before.  Viterbi decoding finds the likeliest labels of a
whole document.  It is kept if enough of its words lie in content lines, and
if it passes two plain rules on length and repetition.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.llm.chunks import WORD
from tablero.llm.columns import add_columns

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# Percent of words in repeated windows of three words.
MOST_REPEATED = 50
# Least share of words in content lines.
CONTENT_SHARE = 0.5
# Labelled documents that the model is fitted to.
SAMPLE = 4000
# Lines of one of these documents that the model is fitted to; in a longer one,
# they begin at a place that its text decides.
SAMPLE_LINES = 32
_FEATURES = 8
_STEPS = 150


def _line_features(line: str, words: list[str], seen: bool) -> tuple[float, ...]:
    size, n = len(line), len(words)
    return (
        1.0,
        sum(map(line.count, SYMBOLS)) / size,
        sum(map(str.isupper, words)) / n,
        line.count("!") / n,
        1 - len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        float(seen),
        min(n, 40) / 40,
    )


def _lines(text: str | None) -> tuple[list[tuple[float, ...]], list[int], int]:
    """Features and word counts of the lines with a word, and how many equal an earlier one."""
    seen: set[str] = set()
    features, counts, repeated = [], [], 0
    for line in (text or "").split("\n"):
        if words := WORD.findall(line):
            again = line in seen
            repeated += again
            seen.add(line)
            features.append(_line_features(line, words, again))
            counts.append(len(words))
    return features, counts, repeated


def _repeated_words(words: list[str]) -> int:
    """Words in windows of three words that stand in the text twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = np.zeros(len(words) + 2, bool)
    at = np.flatnonzero(np.fromiter((times[w] > 1 for w in windows), bool, len(windows)))
    for k in range(3):
        covered[at + k] = True
    return int(covered.sum())


class LineModel:
    """Weights of a chain of two labels: 0 boilerplate, 1 content."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def label(self, features: list[tuple[float, ...]]) -> list[int]:
        """The likeliest labels of a document's lines."""
        if not features:
            return []
        own = (np.array(features) @ self.weights).tolist()
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        zero, one, back = 0.0, own[0], []
        for score in own[1:]:
            from0, from1 = one + to0 > zero + stay0, one + stay1 >= zero + to1
            back.append((int(from0), int(from1)))
            zero, one = (one + to0 if from0 else zero + stay0), score + (one + stay1 if from1 else zero + to1)
        labels = [int(one >= zero)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit(chains: list[tuple[np.ndarray, np.ndarray]]) -> LineModel:
    """Fit the model to chains of line features, each with the labels of its lines.

    Without examples of both labels, every line is content.
    """
    if len({label for _, labels in chains for label in labels.tolist()}) < 2:
        weights = np.zeros(_FEATURES)
        weights[0] = 1.0
        return LineModel(weights, np.zeros((2, 2)))
    longest = max(len(x) for x, _ in chains)
    x = np.zeros((longest, len(chains), _FEATURES))
    label = np.zeros((longest, len(chains)))
    inside = np.zeros((longest, len(chains)), bool)
    for i, (lines, labels) in enumerate(chains):
        x[: len(lines), i], label[: len(lines), i], inside[: len(lines), i] = lines, labels, True
    # Both labels weigh the same, however many examples they have.
    content_part = label.sum(axis=0) / inside.sum(axis=0)
    weight = 0.5 * content_part / content_part.sum() + 0.5 * (1 - content_part) / (1 - content_part).sum()
    weight = weight / inside.sum(axis=0)
    known = np.stack([1 - label, label], axis=2)
    params = np.zeros(_FEATURES + 4)
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        own = np.stack([np.zeros(x.shape[:2]), x @ params[:_FEATURES]], axis=2)
        moves = params[_FEATURES:].reshape(2, 2)
        # Forward and backward sums give the expected labels and moves.
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[0] = own[0]
        for t in range(1, longest):
            ahead[t] = own[t] + np.logaddexp(ahead[t - 1, :, :1] + moves[0], ahead[t - 1, :, 1:] + moves[1])
        for t in range(longest - 2, -1, -1):
            after = own[t + 1] + behind[t + 1]
            value = np.logaddexp(moves[:, 0] + after[:, :1], moves[:, 1] + after[:, 1:])
            behind[t] = np.where(inside[t + 1][:, None], value, 0)
        total = np.logaddexp.reduce(ahead + behind, axis=2)
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total)
        slope = np.zeros_like(params)
        slope[:_FEATURES] = np.einsum("tn,tnf->f", (label - content) * inside * weight, x)
        both = inside[1:] * weight
        pairs = ahead[:-1, :, :, None] + moves + (own[1:] + behind[1:])[:, :, None, :] - total[1:, :, None, None]
        expected = np.einsum("tnij,tn->ij", np.exp(np.minimum(pairs, 0)), both)
        observed = np.einsum("tni,tnj,tn->ij", known[:-1], known[1:], both)
        slope[_FEATURES:] = (observed - expected).ravel()
        slope -= 1e-3 * params
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        params = params + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineModel(params[:_FEATURES], params[_FEATURES:].reshape(2, 2))


def _some_lines(text: str | None) -> list[tuple[float, ...]]:
    """Features of up to ``SAMPLE_LINES`` lines in a row."""
    features = _lines(text)[0]
    start = zlib.crc32((text or "").encode()) % max(1, len(features) - SAMPLE_LINES + 1)
    return features[start : start + SAMPLE_LINES]


def train(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text: str = "text", quality: str = "quality", sample: int = SAMPLE) -> LineModel:
    """Fit the line model to lines of up to ``sample`` labelled documents.

    ``labels`` has ``quality``: the lines of a document count as content if it is
    1 and as boilerplate if it is 0.  Pages mix both kinds, so each chain joins a
    document of one kind with one of the other.  Rows without an id or a label
    tell nothing.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(quality).isNotNull()).groupBy(id_column).agg(F.min(quality).alias("_label"))
    drawn = known.orderBy(F.xxhash64(id_column), id_column).limit(sample)
    pairs = docs.select(id_column, text).join(F.broadcast(drawn), id_column)  # ``sample`` rows at most
    pairs = pairs.select(text, "_label", F.xxhash64(text, id_column).alias("_order"))
    found = add_columns(pairs, text, [("_lines", T.ArrayType(T.ArrayType(T.DoubleType())))], lambda texts: [[_some_lines(t) for t in texts]])
    rows = sorted(found.where(F.size("_lines") > 0).select("_order", "_label", "_lines").collect())
    alone = [(np.array(r["_lines"]), np.full(len(r["_lines"]), int(r["_label"] > 0))) for r in rows]
    good, bad = ([x for x in alone if x[1][0] == label] for label in (1, 0))
    mixed = []
    for i in range(max(len(good), len(bad)) if good and bad else 0):
        both = (good[i % len(good)], bad[i % len(bad)])[:: 1 if i % 2 else -1]
        mixed.append(tuple(np.concatenate(part) for part in zip(*both)))
    return fit(mixed or alone)


def judge(docs: DataFrame, model: LineModel, *, text: str = "text", content_share: float = CONTENT_SHARE) -> DataFrame:
    """``docs`` with counts, ``base_failed``, ``content_share`` and ``kept``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one) and ``n_repeat_words`` (words in repeated windows of three) come
    from the whole text.  A document fails the plain rules with under 50 words
    or over half of them repeated, as null and empty texts do.  Columns of these
    names are replaced.
    """

    def measure(texts: list[str | None]) -> list:
        rows = []
        for value in texts:
            words = WORD.findall(value) if value else []
            features, counts, repeated = _lines(value)
            again = _repeated_words(words)
            failed = len(words) < MIN_WORDS or 100 * again > MOST_REPEATED * len(words)
            good = sum(n for n, label in zip(counts, model.label(features)) if label)
            share = good / len(words) if words else 0.0
            symbols = sum(map(value.count, SYMBOLS)) if value else 0
            rows.append((len(words), sum(map(len, words)), symbols, repeated, again, failed, share, not failed and share >= content_share))
        return [list(column) for column in zip(*rows)]

    counts = [(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    fields = [*counts, ("base_failed", T.BooleanType()), ("content_share", T.DoubleType()), ("kept", T.BooleanType())]
    return add_columns(docs, text, fields, measure)
