"""Encoding, packing and token files against the tokenizers library."""

import itertools
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablero.llm import bpe, packing, token_files

# Made-up texts with what tokenizers treat specially.
TEXTS = [
    None, "", " ", "  ", "\n\n a", "a\t b", "a \t b\n\t c", "x" * 3000, "ab" * 900 + " c", "<|endoftext|>",
    "a<|endoftext|> b<|endoftext|><|endoftext|>", "it's we'll I'd 'sx", "日本語のテキスト、です。 ñandú x", "a\x1cb \x85 c\r\n",
    "😀😀 👩‍👩‍👧", "a  b   c \n", "12345 1,2.3%%", "é ́ É", "One. Two! Three?\n" * 400, "One. Two! Three?\n" * 400,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id", "kept"), (3, "same id", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


def library(name):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_ids_and_texts_equal_the_library(docs):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    ids = library("byte_bpe_50k.json")
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        assert row["token_ids"] == ids(row["text"])
        assert row["decoded_text"] == (row["text"] or "")


def test_decoding_of_broken_and_missing_ids(spark):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    first = tokenizer.encode("😀").ids[:1]
    rows = spark.createDataFrame([(first,), (None,), ([],), ([*first, 50256],)], "token_ids array<int>").coalesce(1)
    texts = [r["decoded_text"] for r in bpe.decode(rows, path).collect()]
    assert texts == [tokenizer.decode(first), None, "", tokenizer.decode([*first, 50256], skip_special_tokens=False)]


def test_whole_documents_equal_the_library(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    ids = library("byte_bpe_50k.json")
    for row in bpe.encode(docs, bpe.tokenizer_file("byte_bpe_50k.json")).collect():
        assert row["token_ids"] == ids(row["text"])


def test_packed_pieces_make_up_every_document(docs):
    pieces = packing.pack(docs.coalesce(1), bpe.tokenizer_file("byte_bpe_50k.json"), length=64).collect()
    assert all(0 < p["length"] == len(p["token_bytes"]) // 4 for p in pieces)
    ids = library("byte_bpe_50k.json")
    found = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        if p["start"] == 0:
            found.setdefault(p["doc_id"], []).append([])
        assert p["start"] == len(found[p["doc_id"]][-1])
        found[p["doc_id"]][-1] += np.frombuffer(p["token_bytes"], "<u4").tolist()
    wanted = {}
    for row in docs.collect():
        wanted.setdefault(row["doc_id"], []).append([*ids(row["text"]), 1])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in wanted.items()}
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), key=lambda p: p["sequence_id"]):
        end = 0
        for p in own:
            assert p["offset"] == end
            end += p["length"]
        assert end <= 64


def test_little_padding(spark, sf001):
    pieces = packing.pack(spark.read.parquet(f"{sf001}/documents.parquet"), bpe.tokenizer_file("byte_bpe_50k.json"))
    sizes = pieces.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert sizes.max() <= 2048 and sizes.sum() > 0.97 * 2048 * len(sizes)


def test_cuts_are_the_cheapest():
    draw = np.random.default_rng(1)
    for _ in range(60):
        places = np.cumsum(draw.integers(1, 9, size=9))
        penalties = draw.integers(0, 6, size=9)

        def cost(cuts):
            sizes = np.diff([0, *cuts])
            if sizes.max() > 12:
                return np.inf
            return (12 - sizes).sum() + sum(penalties[places.tolist().index(c)] for c in cuts)

        ways = ([*c, int(places[-1])] for k in range(9) for c in itertools.combinations(places[:-1].tolist(), k))
        assert cost(packing.choose_cuts(places, penalties, 12)[1:]) == min(map(cost, ways))


def test_long_stream_is_packed_in_runs(spark):
    docs = spark.createDataFrame([(i, "One two. " * 3000) for i in range(60)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack(docs, bpe.tokenizer_file("byte_bpe_50k.json"))
    sizes = pieces.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert (sizes < 2000).sum() <= 1
    assert pieces.groupBy("doc_id").sum("length").where("`sum(length)` != 9002 and `sum(length)` != 9001").count() == 0


def test_token_files_return_what_was_written(spark, docs, tmp_path):
    token_files.write_tokens(docs, bpe.tokenizer_file("word_bpe_49k.json"), f"{tmp_path}/tokens")
    found = token_files.read_tokens(spark, f"{tmp_path}/tokens").collect()
    ids = library("word_bpe_49k.json")
    start = 0
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""))
    for row, back in zip(rows, sorted(found, key=lambda r: r["start"]), strict=True):
        wanted = [*ids(row["text"]), 2]
        assert (back["doc_id"], back["start"], back["n_tokens"]) == (row["doc_id"], start, len(wanted))
        assert zlib.crc32(back["token_bytes"]) == crc(wanted)
        start += len(wanted)


def test_words_equal_the_library(spark, tmp_path):
    """Every vocabulary entry, alone and beside others, and letters that change with case or composition."""
    path = bpe.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = [tokenizer.id_to_token(i).removesuffix("</w>") for i in range(0, 49_000, 7)]
    odd = ["\u03a3\u039f\u03a3", "e\u0301t\u00e9", "\u0130I", "a\0b", "a\x1cb", "a\u00a0b\tc", "x<|endoftext|>y", "\u4e2d\u6587", "Don't 've's"]
    texts = [" ".join(pieces), "".join(pieces), "\n".join(odd), *odd]
    token_files.write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, f"{tmp_path}/words")
    for row in token_files.read_tokens(spark, f"{tmp_path}/words").collect():
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["token_bytes"], "<u4").tolist() == [*ids, 2]


def test_values_of_every_width():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        control, data = token_files.encode_values(values[:n])
        assert token_files.decode_values(control, data, n).tolist() == values[:n].tolist()


def test_empty_table(spark, docs, tmp_path):
    none = docs.limit(0)
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    assert bpe.encode(none, path).count() == 0
    assert packing.pack(none, path).count() == 0
    token_files.write_tokens(none, path, f"{tmp_path}/none")
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_very_long_white_space(spark, tmp_path):
    """Millions of blanks or line ends in a row are text like any other."""
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000 + "."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2).checkpoint()
    wanted = {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r["doc_id"]: len(r["token_ids"]) for r in bpe.encode(docs, path).drop("text").collect()} == {i: len(ids) for i, ids in wanted.items()}
    pieces = sorted((r["doc_id"], r["start"], r["token_bytes"]) for r in packing.pack(docs, path).collect())
    packed = {i: np.frombuffer(b"".join(p for k, _, p in pieces if k == i), "<u4").tolist() for i in wanted}
    assert packed == {i: [*ids, 1] for i, ids in wanted.items()}
    words = bpe.tokenizer_file("word_bpe_49k.json")
    token_files.write_tokens(docs, words, f"{tmp_path}/tokens")
    counts = {r["doc_id"]: r["n_tokens"] for r in token_files.read_tokens(spark, f"{tmp_path}/tokens").collect()}
    assert counts == {i: 1 + len(Tokenizer.from_file(words).encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
