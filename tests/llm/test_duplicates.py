"""Repeated passages and near duplicates against brute force."""

import random

import pytest

from tablero.llm import near_join, substring_dedup
from tablero.llm.chunks import WORD


def without_repeats(rows, n=13):
    """What each (id, text) keeps, by comparing every window."""
    first = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - n + 1 if i is not None else 0):
            window = tuple(words[k : k + n])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = {k + j for k in range(len(words) - n + 1) if i is not None and first[tuple(words[k : k + n])] < i for j in range(n)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def key(row):
    return tuple((x is None, x or 0) if k == 0 else x for k, x in enumerate(row))


def removed(docs):
    rows = substring_dedup.drop_repeats(docs).collect()
    return sorted(((r["doc_id"], r["n_words"], r["n_removed"], " ".join(WORD.findall(r["text"] or ""))) for r in rows), key=key)


def test_repeats_of_odd_rows(spark):
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choice("abc") + str(draw.randrange(40)) for _ in range(n))
    passage, long = text(30), text(5000)
    rows = [(1, text(20) + "\n" + passage + "  " + text(9)), (2, passage), (2, passage), (5, passage + " " + passage), (3, None), (4, ""), (None, passage)]
    rows += [(7, long), (6, long + " " + text(3)), (9, "a " * 60), (8, "a " * 14), (10, " ".join(passage.split()[:12])), (2**60 + 1, passage), (2**60, passage + " x")]
    docs = spark.createDataFrame([(*r, 5, "kept") for r in rows], "doc_id long, text string, n_words int, hashes string")
    assert removed(docs) == sorted(without_repeats(rows), key=key)
    assert substring_dedup.drop_repeats(docs).columns == ["doc_id", "text", "hashes", "n_words", "n_removed"]
    assert substring_dedup.drop_repeats(docs.limit(0)).count() == 0


def test_repeats_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    assert removed(docs) == sorted(without_repeats([tuple(r) for r in docs.collect()]), key=key)


def grams(text, n=5):
    words = WORD.findall(text or "")
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def classes(rows):
    """Class, links and copies of each row, by comparing all pairs."""
    sets = [grams(t) for _, t in rows]
    near = [[bool(a) and bool(b) and i[0] is not None and j[0] is not None and len(a & b) >= 0.8 * len(a | b) for j, b in zip(rows, sets)] for i, a in zip(rows, sets)]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for k, row in enumerate(near):
            least = min([label[j] for j, x in enumerate(row) if x], default=label[k])
            if least != label[k]:
                label[k], changed = least, True
    return [(i, c, max(0, sum(row) - 1)) for (i, _), c, row in zip(rows, label, near)]


@pytest.mark.parametrize("table", ["odd", "sf0001"])
def test_near_duplicates_of_documents(spark, request, table):
    docs = spark.read.parquet(f"{request.getfixturevalue(table)}/documents.parquet").dropDuplicates(["doc_id"])
    found = [(r["doc_id"], r["class_id"], r["n_links"]) for r in near_join.near_duplicates(docs).collect()]
    assert sorted(found, key=key) == sorted(classes([(r["doc_id"], r["text"]) for r in docs.collect()]), key=key)


def test_large_group_and_odd_rows(spark):
    """More near copies than a tile holds, short texts, and rows without text, words or id."""
    draw = random.Random(9)
    base = [f"w{draw.randrange(900)}" for _ in range(120)]

    def edited():
        words = list(base)
        for _ in range(2):
            words[draw.randrange(120)] = f"e{draw.randrange(999)}"
        return " ".join(words)

    rows = [(i, edited()) for i in range(10, 610)] + [(1, "a b"), (2, " a\nb "), (3, "a b c"), (4, None), (5, ""), (6, " \n"), (None, "a b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, class_id int")
    result = near_join.near_duplicates(docs).collect()
    wanted = {i: (c, n) for i, c, n in classes(rows)}
    assert len(result) == len(rows)
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in result} == wanted
    assert near_join.near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id(spark):
    """Each text of an id has links of its own."""
    draw = random.Random(8)
    one, other = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(80)) for _ in range(2))
    rows = [(5, one), (5, other), (5, other), (6, one + " x"), (7, other + " y"), (3, other + " z"), (8, one + " x")]
    found = near_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == sorted(classes(rows))


def test_shared_template_compares_few_pairs(spark, monkeypatch):
    """Pages of one template agree by chance and hang together, though few are near duplicates."""
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(10**6)}"
    template = [word() for _ in range(36)]
    rows = [(i, " ".join([*template, *(word() for _ in range(28))])) for i in range(3000)]
    rows += [(i, f"{rows[7][1]} {i}") for i in range(3000, 3020)]
    sets, tile_rows = spark.sparkContext.accumulator(0), near_join._tile_rows

    def counted(part, *settings):
        sets.add(len(part))
        return tile_rows(part, *settings)

    monkeypatch.setattr(near_join, "_tile_rows", counted)
    found = near_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    copies = {7, *range(3000, 3020)}
    wanted = {i: (7, 20) if i in copies else (i, 0) for i, _ in rows}
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == wanted
    assert 0 < sets.value < 2 * len(rows), sets.value


def test_bands_reach_the_recall():
    bands, rows = near_join.choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995 and bands * rows <= near_join.MOST_HASHES
