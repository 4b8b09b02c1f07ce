"""Toxicity of texts.  All texts and insults here are made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablero.llm import toxicity


def letters(word):
    return bytes(ord(c) - 97 for c in word)


def test_kernel_counts_subsequences():
    """The recurrences give the sum over all pairs of equal subsequences, weighted by the places that these span."""

    def slow(a, b):
        n = toxicity.SUBSEQUENCE
        picks = lambda w: [(bytes(w[i] for i in at), at[-1] - at[0] + 1) for at in combinations(range(len(w)), n)]
        return sum(toxicity.DECAY ** (x + y) for u, x in picks(a) for v, y in picks(b) if u == v)

    draw = random.Random(3)
    words = [bytes(draw.choices(range(4), k=draw.randint(1, 8))) for _ in range(12)]
    found = toxicity._kernel(toxicity._padded(words, 255), toxicity._padded(words, 254)[None])
    assert np.allclose(found, [[slow(a, b) for b in words] for a in words], rtol=1e-4)


def test_words_of_texts():
    found, starts, owner = toxicity._words([b"I d-i o t, a", b"b", "Né 4u".encode()])
    words = [found[a:b].tobytes() for a, b in zip(starts, starts[1:])]
    assert words == [letters("i"), letters("di"), letters("ota"), letters("b"), letters("n") + b"\x1a\x1a", letters("u")]
    assert owner.tolist() == [0, 0, 0, 1, 2, 2]


@pytest.fixture(scope="module")
def model():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["ta", "ne", "ro", "li", "su", "mek", "or"]) for _ in range(draw.randint(1, 4)))
    texts = []
    for k in range(300):
        sentences = [[word() for _ in range(8)] for _ in range(6)]
        if k % 3 == 0:
            for s in draw.sample(sentences, 3):
                s[draw.randrange(8)] = draw.choice(["grumble", "wizpot", "blagh" + word()])
        texts.append((". ".join(map(" ".join, sentences)), int(k % 3 == 0)))
    return toxicity.fit(texts)


def test_spellings(model):
    insults = ["you Grumble!", "g r u m b l e", "wiz-pot", "w.i.z.p.o.t", "grumbble", "wizzpot", "blaghlita", "ta " * 5000 + "wizpot"]
    assert (model.scores(insults) > 0.5).all()
    assert (model.scores(["", None, "tanero lisu", "umbrella", "pot", "123 !?", "la bel"]) < 0.5).all()


def test_long_texts_in_slices(model, monkeypatch):
    text = "ta ne wizpot " * 20
    whole = model.scores([text, "ta", text])
    monkeypatch.setattr(toxicity, "_SLICE", 30)
    assert np.allclose(model.scores([text, "ta", text]), whole)


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", F.lit("own").alias("score"))
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.train(docs, labels.where(~held))
    found = toxicity.score(docs.where(held), model).join(labels.select("doc_id", "toxic"), "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    share = {r[0]: r[1] for r in found}
    assert share[1] > 0.9 and share[0] < 0.04


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "wizpot"), (4, "a"), (4, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (4, None), (None, 1), (4, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        found = toxicity.score(docs, toxicity.train(docs, known)).collect()
        assert len(found) == 5 and all(r["score"] == 0 and r["predicted"] == 0 for r in found)
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0
