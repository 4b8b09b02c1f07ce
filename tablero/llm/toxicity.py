"""Scores texts by the worst insults in them, however these are spelt.

Words are compared by a string kernel: two words are alike if they share many
subsequences of letters, and gaps within a subsequence only lower its weight.
``id-iot``, ``i d i o t`` and ``idxiot`` are therefore all close to ``idiot``.
A support vector machine separates insults from other words in that kernel's
space, which a few landmarks span (the Nyström method).

It is trained on labelled sentences.  Marks are found first: the few words and
stems that toxic documents have and others hardly do.  Sentences of toxic
documents with a mark are the toxic examples, those of other documents the
clean ones.  A text's score then follows from its three worst words.  Only words
with all letters of a mark, in their order, are compared at all.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.llm.columns import add_columns

# Labelled documents of each kind that the model is fitted to, and the length
# of the longest one that may be drawn.
SAMPLE = 2000
LONGEST_DRAWN = 20_000
# Letters of a compared subsequence, and the weight of each place that it spans.
SUBSEQUENCE = 4
DECAY = 0.6
# Marks at most, letters of a stem, and other words among the landmarks.
MARKS = 48
_STEMS = range(4, 8)
OTHERS = 16
# Different words of each kind that the border is fitted to.
_TRAINED = 3000
# Share of the toxic documents that a further mark must add.
_GAIN = 0.02
# Words whose margins decide about a text.
WORST = 3
_LONGEST_WORD = 48
_SLICE = 1 << 22
_REMEMBERED = 200_000

_BLANK, _NO_LETTER, _OTHER = 254, 255, 26
# Signs for the ends of a word.
_START, _END = b"\x1b", b"\x1c"
_CODES = np.full(256, _NO_LETTER, np.uint8)
_CODES[[32, *range(9, 14)]] = _BLANK
_CODES[128:] = _OTHER
_CODES[65:91] = _CODES[97:123] = np.arange(26)
_SENTENCE = re.compile(rb"[.!?]+[ \t-\r]|\n")


def _words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts, where each word begins (one more entry than words), and each word's text.

    Single letters in a row form one word; digits and signs within a word are passed over.
    """
    data = _CODES[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    at = np.flatnonzero(data < _BLANK)
    gaps = np.cumsum(data == _BLANK, dtype=np.int32)[at]
    starts = np.flatnonzero(np.diff(gaps, prepend=-1))
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), at[starts], side="right")
    single = np.diff(starts, append=len(at)) == 1
    first = ~(single & np.append(False, single[:-1] & (owner[1:] == owner[:-1]))) if len(starts) else single
    return data[at], np.append(starts[first], len(at)), owner[first]


def _kernel(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Weight of the subsequences that words share with others.

    ``words`` has a row of letters for each word, padded with 255; ``others`` has
    rows for each word, or the same for all, padded with 254.
    """
    width = others.shape[2]
    steps = np.arange(width)
    decay = np.where(steps >= steps[:, None], DECAY ** np.maximum(steps - steps[:, None], 0), 0).astype(np.float32)
    shape = (len(words), others.shape[1], width + 1)
    # Weight of the subsequences of each length that end so far, up to each letter of the other word.
    ending = [np.ones(shape, np.float32), *(np.zeros(shape, np.float32) for _ in range(SUBSEQUENCE - 1))]
    total = np.zeros(shape[:2], np.float32)
    for letter in words.T:
        same = (others == letter[:, None, None]) * np.float32(DECAY**2)
        total += (same * ending[-1][..., :-1]).sum(axis=2)
        for k in range(SUBSEQUENCE - 1, 0, -1):
            ending[k][..., 1:] = DECAY * ending[k][..., 1:] + (same * ending[k - 1][..., :-1]) @ decay
    return total


def _padded(words: Sequence[bytes], filler: int) -> np.ndarray:
    width = max(map(len, words))
    return np.frombuffer(b"".join(w.ljust(width, bytes([filler])) for w in words), np.uint8).reshape(len(words), width)


def similarity(words: Sequence[bytes], landmarks: Sequence[bytes]) -> np.ndarray:
    """Share of each landmark's weighted subsequences that each word has; 1 for the landmark itself."""
    others = _padded(landmarks, 254)
    own = np.concatenate([_kernel(_padded([x], 255), _padded([x], 254)[None])[0] for x in landmarks])
    return _kernel(_padded([_START + w + _END for w in words], 255), others[None]) / own


def _in_order(marks: Sequence[bytes]) -> re.Pattern[bytes]:
    """Matches words that have all letters of a mark, in their order."""
    letter = lambda x: b"[^%b]*%b" % (re.escape(x), re.escape(x))
    return re.compile(b"|".join(b"".join(letter(bytes([x])) for x in m.strip(_START + _END)) for m in marks))


def _mask(word: bytes) -> int:
    """The letters of a word, as bits."""
    return sum(1 << letter for letter in set(word) if letter <= _OTHER)


class InsultModel:
    """Margins of words by their similarity to landmarks, and of texts by their worst words."""

    def __init__(self, marks: Sequence[bytes], landmarks: Sequence[bytes], weights: np.ndarray, offset: float):
        self.marks, self.landmarks, self.weights, self.offset = marks, landmarks, weights, offset
        self.of_text = np.array([*([1 / WORST] * WORST), 0.0])
        self._masks = np.array(sorted({_mask(m) for m in marks}), np.uint32)
        self._shape = _in_order(marks)
        self._known: dict[bytes, float] = {}

    def candidates(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Words that have all letters of a mark."""
        if not len(self._masks) or len(starts) < 2:
            return np.zeros(0, np.int64)
        held = np.bitwise_or.reduceat(np.uint32(1) << letters.astype(np.uint32), starts[:-1])
        found = np.zeros(len(held), bool)
        for mask in self._masks:
            found |= held & mask == mask
        return np.flatnonzero(found & (np.diff(starts) <= _LONGEST_WORD))

    def margins(self, words: Sequence[bytes]) -> list[float]:
        """How far each word lies on the side of the insults (over 0) or of others, from -1 to 1."""
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        new = {w for w in words if w not in self._known}
        self._known.update((w, -1.0) for w in new if not self._shape.match(w))
        new = sorted(new.difference(self._known), key=len)
        for k in range(0, len(new), 512):
            part = new[k : k + 512]
            self._known.update(zip(part, np.clip(similarity(part, self.landmarks) @ self.weights + self.offset, -1, 1).tolist()))
        return [self._known[w] for w in words]

    def worst(self, texts: Sequence[str | None]) -> np.ndarray:
        """Margins of the ``WORST`` worst words of each text, worst first; -1 for those it lacks."""
        found = np.full((len(texts), WORST), -1.0)
        pieces, owners = [], []
        for k, text in enumerate(texts):
            data, start = (text or "").encode("utf-8", "surrogatepass"), 0
            while start < len(data):  # very long texts go in slices, cut at a blank where there is one
                end = start + _SLICE
                end = data.rfind(b" ", start, end) + 1 or end if end < len(data) else end
                pieces.append(data[start:end])
                owners.append(k)
                start = end
        first, size = 0, 0
        for last in range(1, len(pieces) + 1):
            size += len(pieces[last - 1])
            if size < _SLICE and last < len(pieces):
                continue
            letters, starts, owner = _words(pieces[first:last])
            at = self.candidates(letters, starts)
            if len(at):
                margins = np.array(self.margins([letters[a:b].tobytes() for a, b in zip(starts[at].tolist(), starts[at + 1].tolist())]))
                text = np.array(owners[first:last])[owner[at]]
                order = np.lexsort((-margins, text))
                text, margins = text[order], margins[order]
                rank = np.arange(len(text)) - np.searchsorted(text, text)
                new = np.full_like(found, -1.0)
                new[text[rank < WORST], rank[rank < WORST]] = margins[rank < WORST]
                found = -np.sort(-np.hstack([found, new]), axis=1)[:, :WORST]
            first, size = last, 0
        return found

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Score of each text from 0 to 1, 0.5 on the border."""
        if not len(self.marks):
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-4 * (self.worst(texts) @ self.of_text[:-1] + self.of_text[-1])))


def _separate(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights and offset of a support vector machine with squared hinge loss.

    It refits to the points within the margin until these stay the same.
    """
    x, label = np.hstack([x, np.ones((len(x), 1))]), np.where(toxic, 1.0, -1.0)
    weight = weight / weight.sum()
    ridge = np.diag([1e-4] * (x.shape[1] - 1) + [1e-9])
    inside, found = np.ones(len(x), bool), np.zeros(x.shape[1])
    for _ in range(50):
        rows, w = x[inside], weight[inside, None]
        found = np.linalg.solve(ridge + rows.T @ (w * rows), rows.T @ (w[:, 0] * label[inside]))
        now = label * (x @ found) < 1
        if (now == inside).all():
            break
        inside = now
    return found


def _stems(word: bytes) -> list[bytes]:
    """What may be the mark of a word: its first letters, or all of it."""
    return [_START + word[:n] for n in _STEMS if n <= len(word)] + [_START + word + _END]


def _find_marks(toxic: dict[bytes, int], clean: dict[bytes, int], documents: int) -> list[bytes]:
    """The stems and words that set toxic documents apart; both mappings give the documents of a word, as bits."""
    least = max(2, _GAIN * documents)
    found: dict[bytes, int] = defaultdict(int)
    for word, docs in toxic.items():
        for group in _stems(word):
            found[group] |= docs
    found = {g: docs for g, docs in found.items() if docs.bit_count() >= least}
    others: dict[bytes, int] = defaultdict(int)
    for word, docs in clean.items():
        for group in _stems(word):
            if group in found:
                others[group] |= docs
    # Each document counts half as much with every mark that it has already.
    cost = {g: others[g].bit_count() / 2 if g in others else 0.0 for g in found}
    open_groups = sorted((g for g in found if found[g].bit_count() - cost[g] >= least), key=lambda g: (cost[g] - found[g].bit_count(), -len(g), g))[:1000]
    has = np.array([[int(b) for b in f"{found[g]:0{documents}b}"] for g in open_groups], np.float32).reshape(len(open_groups), documents)
    costs, size = np.array([cost[g] for g in open_groups]), np.array([len(g) for g in open_groups])
    left, free, marks = np.ones(documents, np.float32), np.ones(len(open_groups), bool), []
    while free.any() and len(marks) < MARKS:
        gain = np.where(free, has @ left - costs, -1)
        # Of those that gain about the same, the longest says most.
        best = int(np.lexsort((-gain, -size * (gain >= 0.9 * gain.max())))[0])
        if gain[best] < least / 2:
            break
        mark = open_groups[best]
        marks.append(mark)
        left[has[best] > 0] /= 2
        parts = {mark[k : k + 4] for k in range(len(mark) - 3)}
        free &= [not any(p in g for p in parts) for g in open_groups]
    return marks


def fit(documents: Sequence[tuple[str, int]]) -> InsultModel:
    """Fit the model to texts with their label, 1 for toxic.

    If nothing sets toxic documents apart, every text scores 0.
    """
    documents = sorted(set(documents))
    known = [defaultdict(int), defaultdict(int)]  # documents of each word, as bits, for clean and toxic ones
    sentences: list[tuple[int, set[bytes]]] = []
    number = [0, 0]
    for text, label in documents:
        label = int(label > 0)
        letters, starts, owner = _words([p for p in _SENTENCE.split(text.encode("utf-8", "surrogatepass")) if p])
        words: dict[int, set[bytes]] = defaultdict(set)
        for a, b, sentence in zip(starts[:-1].tolist(), starts[1:].tolist(), owner.tolist()):
            if SUBSEQUENCE <= b - a <= _LONGEST_WORD:
                words[sentence].add(letters[a:b].tobytes())
        sentences += [(label, found) for found in words.values()]
        for word in set().union(*words.values()):
            known[label][word] |= 1 << number[label]
        number[label] += 1
    marks = _find_marks(known[1], known[0], number[1])
    if not marks:
        return InsultModel([], [], np.zeros(0), 0.0)

    insults = {w for w in known[1] if not {*_stems(w)}.isdisjoint(marks)}
    near = set(filter(_in_order(marks).match, known[0]))
    examples = [Counter(w for label, words in sentences if label == k for w in words & kind) for k, kind in ((1, insults), (0, near))]
    shown, other = ([w for w, _ in sorted(x.items(), key=lambda x: (-x[1], x[0]))[:_TRAINED]] for x in examples)
    landmarks = marks + [_START + w + _END for w in other[:OTHERS]]
    # The landmarks' own kernel gives coordinates in which distances are those of the kernel.
    own = _kernel(_padded(landmarks, 255), _padded(landmarks, 254)[None])
    scale = np.sqrt(np.diag(own)).astype(float)
    values, axes = np.linalg.eigh(own / scale / scale[:, None])
    kept = values > 1e-3 * values[-1]
    project = scale[:, None] * axes[:, kept] / np.sqrt(values[kept])
    x = similarity(shown + other, landmarks) @ project
    x = np.vstack([x, np.zeros(kept.sum())])  # a word like no landmark
    weight = np.array([examples[0][w] for w in shown] + [examples[1][w] for w in other] + [1 + len(other)], float)
    found = _separate(x / scale.mean(), np.arange(len(x)) < len(shown), weight)
    model = InsultModel(marks, landmarks, project @ found[:-1] / scale.mean(), float(found[-1]))
    # Texts: whole documents, and each insult alone, as in a toxic sentence without others.
    alone = np.full((len(shown), WORST), -1.0)
    alone[:, 0] = model.margins(shown)
    toxic = np.array([label > 0 for _, label in documents] + [True] * len(shown))
    if number[0]:
        rows = np.vstack([model.worst([text for text, _ in documents]), alone])
        sides = [np.full(number[0], 1 / number[0]), np.full(number[1], 0.5 / number[1]), 0.5 * weight[: len(shown)] / weight[: len(shown)].sum()]
        weight = np.empty(len(rows))
        weight[~toxic], weight[toxic] = sides[0], np.concatenate(sides[1:])
        model.of_text = _separate(rows, toxic, weight)
    return model


def train(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = SAMPLE) -> InsultModel:
    """Fit the model to up to ``sample`` toxic and ``sample`` other documents.

    ``labels`` has the document's id and ``toxic`` (0 or 1); of several labels the
    greatest counts, and rows without an id or a label tell nothing.  Documents
    of over ``LONGEST_DRAWN`` characters are not drawn, which bounds the sample.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(toxic).isNotNull()).groupBy(id_column).agg((F.max(toxic) > 0).cast("int").alias("_label"))
    short = docs.where(F.length(text).between(1, LONGEST_DRAWN)).select(id_column, text)
    known = known.join(short.select(id_column).distinct(), id_column, "left_semi")
    drawn = [known.where(F.col("_label") == k).orderBy(F.xxhash64(id_column), id_column).limit(sample) for k in (0, 1)]
    pairs = short.join(F.broadcast(drawn[0].unionByName(drawn[1])), id_column)  # twice ``sample`` rows at most
    return fit([(r[0], r[1]) for r in pairs.select(text, "_label").collect()])


def score(docs: DataFrame, model: InsultModel, *, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``predicted``, 1 if the score is 0.5 or more.

    Null and empty texts score as low as texts without any insult.  Columns of
    these names are replaced.
    """

    def measure(texts: list[str | None]) -> list:
        found = model.scores(texts)
        return [found.tolist(), (found >= 0.5).astype(int).tolist()]

    return add_columns(docs, text, [("score", T.DoubleType()), ("predicted", T.IntegerType())], measure)


def held_out(id_column: Column) -> Column:
    """Whether a document's label is kept from training: one in five, by the CRC of its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))
