"""Distances between sources, against a version that compares term by term."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablero.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def term_by_term(rows, least_docs=10, top=10):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = Counter(t.translate(LOWER) for t in TERM.findall(text or ""))
        uses[lang or "", source or ""].update(found)
        docs[lang or ""].update(found.keys())
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {source: counts for (own, source), counts in uses.items() if own == lang}
        groups = {s: {t: c[t] for t in kept} for s, c in groups.items()}
        whole = {t: sum(c[t] for c in groups.values()) for t in kept}

        def shares(counts):
            total = sum(counts.values())
            return {t: 1 + 10**9 * (n + 2) // (total + 2 * len(kept)) for t, n in counts.items()}

        usual, own = shares(whole), {s: shares(c) for s, c in groups.items()}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(-far(p[t], usual[t]), t) for t in kept if groups[source][t] and p[t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, source, part, item, -value, rank + 1) for rank, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, data_root, scale):
    docs = spark.read.parquet(f"{data_root}/{scale}/documents.parquet")
    rows = source_divergence.divergence(docs).collect()
    found = {tuple(r) for r in rows}
    assert len(found) == len(rows) and found == term_by_term(docs.select("lang", "source", "text").collect())


def test_odd_rows(spark):
    """Nulls, ties, one source only and no common term."""
    rows = [(lang, f"s{k % 5}", f"Aa é{k % 7} b-c {'z ' * (k % 3)}") for lang in ("x", None) for k in range(60)]
    rows += [("one", "s", "a a")] * 12 + [("rare", "s", "q"), ("rare", None, None), ("rare", "t", "")]
    table = spark.createDataFrame([(*r, "own", 3) for r in rows], "lang string, source string, text string, item string, n int")
    for least in (1, 10):
        assert {tuple(r) for r in source_divergence.divergence(table, least_docs=least).collect()} == term_by_term(rows, least)
    assert source_divergence.divergence(table.limit(0)).count() == 0


def test_long_texts_in_slices(monkeypatch):
    monkeypatch.setattr(source_divergence, "_SLICE", 7)
    for text in ("abc defgh i", "abcdefghijklmnop qr s", "a" * 30, "", " " * 20 + "É1é", "abcdefg hijklmn opqrstu"):
        found = [t.decode() for part in source_divergence._terms(text.encode()) for t in part]
        assert found == [t.translate(LOWER) for t in TERM.findall(text)]


def test_sources_in_slabs(monkeypatch):
    """The room for cells doesn't change the result."""
    draw = np.random.default_rng(1)
    rows = [("x", w, f"s{s}", int(draw.integers(1, 10**9)), 1 << int(b)) for w in range(3) for s in range(9) for b in draw.choice(60, 5, replace=False)]
    levels = pa.table(dict(zip(("lang", "word", "source", "share", "bits"), zip(*rows))))
    groups = pa.table({"lang": ["x"] * 9, "source": [f"s{k}" for k in range(9)], "share": [7] * 9})
    whole = source_divergence._compare(levels, groups)
    for room in (1, 100, 300):
        monkeypatch.setattr(source_divergence, "_CELLS", room)
        assert source_divergence._compare(levels, groups) == whole
