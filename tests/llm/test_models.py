"""Language, quality, nearest vectors, shards and URL verdicts."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablero.llm import hamming_index, language_id, line_quality, sharding, url_reputation


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="module")
def strange(spark):
    rows = [(1, None), (2, ""), (3, "123 !!"), (4, "\n \n"), (None, "the of and"), (5, "x " * 9000), (5, "x " * 9000)]
    return spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, score string")


def test_languages_of_held_out_documents(docs, strange):
    held = language_id.held_out(F.col("doc_id"))
    model = language_id.train(docs.where(~held))
    found = language_id.identify(docs.where(held & (F.length("text") > 40)), model)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = language_id.identify(strange, model).collect()
    assert [r["lang_pred"] for r in odd[:4]] == ["und"] * 4 and all(0 <= r["score"] <= 1 for r in odd)
    assert {r["lang_pred"] for r in language_id.identify(strange, language_id.train(docs.limit(0))).collect()} == {"und"}


def test_shares_of_a_mixed_text(docs):
    model = language_id.train(docs)
    texts = {r["lang"]: r["text"] for r in docs.where("length(text) between 900 and 1100").collect()}
    mixed = docs.limit(1).select(F.lit(texts["de"] + "\n" + texts["es"]).alias("text"))
    row = language_id.identify(mixed, model).first()
    assert {"de", "es"} <= set(row["languages"]) and 0.3 < row["score"] < 0.7


def test_quality_of_labelled_documents(spark, sf001, docs, strange):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = line_quality.train(docs, labels)
    judged = line_quality.judge(docs, model).join(labels, "doc_id").where("n_words >= 50")
    good, bad = judged.where("quality = 1"), judged.where("quality = 0")
    assert good.where("kept").count() >= 0.98 * good.count()
    assert bad.where("not kept").count() >= 0.9 * bad.count()
    rows = line_quality.judge(strange, model).collect()
    assert not any(r["kept"] for r in rows) and len(rows) == 7
    assert rows[5]["n_repeat_words"] == 9000 and rows[0]["n_words"] == 0
    untaught = line_quality.train(docs, labels.limit(0))
    assert line_quality.judge(docs, untaught).where("kept = base_failed").count() == 0


def test_quality_of_unseen_and_mixed_documents(spark, sf001, docs):
    """Made-up pages that join a good document with a bad one have both kinds of lines."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    model = line_quality.train(docs, labels.where(~held))
    judged = line_quality.judge(docs.join(labels.where(held), "doc_id"), model).where("not base_failed").collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in judged]) > 0.97
    good, bad = ([r for r in judged if r["quality"] == x and r["n_words"] < 500] for x in (1, 0))
    pages = [(f"{a['text']}\n{b['text']}", a["n_words"] / (a["n_words"] + b["n_words"])) for b in bad for a in good[:8]]
    found = line_quality.judge(spark.createDataFrame(pages, "text string, share double"), model).collect()
    assert bad and np.mean([abs(r["share"] - r["content_share"]) for r in found]) < 0.2


def test_counts_of_a_small_text(spark):
    text = "a b c d\n\na b c d\n \n \n#x <y> a b"
    row = line_quality.judge(spark.createDataFrame([(text,)], "text string"), line_quality.fit([])).first()
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (12, 15, 3, 1, 8)


def test_likeliest_labels():
    """Viterbi decoding equals the best of all labellings."""
    draw = np.random.default_rng(2)
    for _ in range(50):
        model = line_quality.LineModel(draw.normal(size=3), draw.normal(size=(2, 2)))
        lines = [tuple(x) for x in draw.normal(size=(6, 3))]

        def score(labels):
            own = sum(float(np.dot(x, model.weights)) for x, y in zip(lines, labels) if y)
            return own + sum(model.steps[a, b] for a, b in zip(labels, labels[1:]))

        ways = [[(k >> i) & 1 for i in range(6)] for k in range(64)]
        assert np.isclose(score(model.label(lines)), max(map(score, ways)))


def test_nearest_vectors(spark, sf001):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    rows += [(1000 + i, rows[0][1]) for i in range(30)] + [(2000, None), (2010, [0.0] * 64), (2020, [float("nan")] * 64), (2030, [1.0]), (None, rows[1][1])]
    rows.append((2040, [None, *rows[2][1][1:]]))
    table = spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id long, embedding array<float>, score double")
    found = {}
    for r in hamming_index.nearest(table, 10).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["score"], r["vec_id"])
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows if i is not None and i < 2000}
    assert set(found) == {i for i in usable if i % 10 == 0}
    ids, matrix = np.array(list(usable)), np.array(list(usable.values()))
    hits = 0
    for query, ranks in found.items():
        far = np.sqrt(((matrix - usable[query]) ** 2).sum(axis=1))
        best = [(far[k], ids[k]) for k in np.lexsort((ids, far)) if ids[k] != query][:10]
        assert sorted(ranks) == list(range(1, 11)) and [ranks[k] for k in range(1, 11)] == sorted(ranks.values())
        hits += len({i for _, i in best} & {i for _, i in ranks.values()})
    assert hits >= 0.95 * 10 * len(found)
    few = hamming_index.nearest(table.where("vec_id < 4"), 2).collect()
    assert len(few) == 2 * 3
    assert hamming_index.nearest(table.limit(0), 10).count() == 0


def test_many_cells_find_the_same_vectors(spark, monkeypatch):
    """Made-up clusters: dealing codes to small cells changes no result."""
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(12, 32))
    rows = [(i, (centres[min(i % 20, 11)] + 0.2 * draw.normal(size=32)).tolist()) for i in range(1500)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = sorted(map(tuple, hamming_index.nearest(table, 30).collect()))
    monkeypatch.setattr(hamming_index, "CELL_ROWS", 40)
    assert sorted(map(tuple, hamming_index.nearest(table, 30).collect())) == whole and len(whole) == 500


def test_shards_are_even_and_whole(spark, docs):
    copies = spark.range(3000, 3400).select(F.col("id").alias("doc_id"), F.lit("the same text " * 40).alias("text"))
    odd = spark.createDataFrame([(None, None), (None, None), (1, ""), (1, "é")], "doc_id long, text string")
    table = docs.select("doc_id", "text").unionByName(copies).unionByName(odd).withColumn("size", F.lit("own"))
    rows = sharding.assign_shards(table).collect()
    texts = sorted((r["doc_id"] or -1, len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in table.collect())
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in rows) == texts
    sizes, slots = {}, {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(sizes) == set(range(16))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.assign_shards(table.limit(0)).count() == 0


def test_domains_under_a_suffix_of_two_labels(spark):
    """A host without labels follows its own domain, not all of co.uk."""
    rows = [(f"h{k % 6}.{name}.co.uk", bad) for name, bad in (("bad", 1), ("good", 0)) for k in range(120)]
    rows += [("new.bad.co.uk", None), ("new.good.co.uk", None)]
    found = {r["host"]: r["bad_share"] for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["new.bad.co.uk"] > found["new.good.co.uk"] + 0.1


def test_text_of_a_page(spark):
    html = "<head><title>t</title></head><nav><a href='x'>menu</a></nav><!-- no\n --><h1>One</h1><p>two <b>thr</b>ee<br>four<script>x</script></p>"
    row = spark.createDataFrame([(html,), (None,)], "html string").select(url_reputation.page_text(F.col("html")).alias("text")).collect()
    assert [x.split() for x in row[0]["text"].split("\n") if x.strip()] == [["One"], ["two", "three"], ["four"]] and row[1]["text"] is None


def test_urls(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    urls = {
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "x://com/de/://q": ("com", "/de/://q", "com/de/", "block"),
        "http://É.net?a/b": ("É.net", "", None, "allow"),
    }
    rows = [(i, u) for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://bad.example.net/{i}") for i in range(60)] + [(200 + i, f"http://good.example.net/{i}") for i in range(60)]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, host string")
    labels = spark.createDataFrame([(100 + i, 1) for i in range(50)] + [(200 + i, 0) for i in range(50)] + [(None, 1), (3, None)], "page_id long, bad int")
    found = {r["page_id"]: r for r in url_reputation.filter_urls(pages, labels, rules).collect()}
    assert len(found) == len(rows)
    for i, wanted in enumerate(urls.values()):
        assert tuple(found[i][k] for k in ("host", "path", "rule")) == wanted[:3]
        assert wanted[2] is None or found[i]["verdict"] == wanted[3]
    assert {found[100 + i]["verdict"] for i in range(60)} == {"block"}
    assert {found[200 + i]["verdict"] for i in range(60)} == {"allow"}
    assert url_reputation.filter_urls(pages.limit(0), labels, rules).count() == 0
    assert url_reputation.filter_urls(pages, labels.limit(0), []).where("verdict = 'allow'").count() == len(rows)
