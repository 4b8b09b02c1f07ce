"""Token ids in compact files: frequent ids take one byte.

A file holds documents in ascending order of their ids, in blocks.  Each
block lists its distinct token ids from the most to the least frequent, and
stores every token as its place in that list, in one to four whole bytes.  The
byte counts stand apart, four to a control byte, so that a numpy table turns
control bytes into lengths and all tokens of a block are read at once.  Blocks
are rows of Parquet files, which any shared store can hold and which Spark
commits whole even if an executor is lost.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from tablero.llm.bpe import byte_letters, read_tokenizer
from tablero.llm.chunks import ChunkMemory

BLOCK_TOKENS = 1 << 20
# Latin, Greek and Cyrillic letters lie below: all Unicode versions agree on them.
_STABLE = "\u0500"
# Words in each of the two generations that a worker remembers: about 100 MB.
REMEMBERED = 500_000
_CHUNKS = re.compile(r"[^ \n]+")
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
#: Bytes of each of the four tokens that a control byte stands for.
LENGTHS = ((np.arange(256)[:, None] >> _SHIFTS) & 3) + 1


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    lengths = 1 + (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = lengths - 1
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << _SHIFTS, axis=1).astype(np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), data[np.arange(4) < lengths[:, None]].tobytes()


def decode_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``encode_values`` stored."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


class _PrintableWords:
    """Encodes printable chunks for lower-casing tokenizers that mark the ends of words.

    A NUL stands for the mark, and each chunk ends with a line feed, so that
    one call encodes many chunks; printable text has neither.
    """

    def __init__(self, spec: dict):
        mark = spec["model"]["end_of_word_suffix"]
        values = {letter: value for value, letter in enumerate(byte_letters())}
        ranks = {}
        for piece, i in spec["model"]["vocab"].items():
            body = piece.removesuffix(mark)
            ranks[bytes(values[c] for c in body) + b"\0" * (body != piece)] = i
        self._end = ranks[b"\n"]
        self._word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._encoding = tiktoken.Encoding("words", pat_str=r"[^\x00\n ]+\x00|\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, chunks: list[str]) -> list[bytes]:
        marked = self._word.sub("\\g<0>\0", "\n".join([*chunks, ""]).lower())
        ids = self._encoding.encode_to_numpy(marked).astype("<u4")
        ends = np.flatnonzero(ids == self._end)
        flat = ids.tobytes()
        return [flat[4 * a : 4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())]


class _Words:
    """A memory of words before their encoders; for tokenizers that never join text across white space."""

    def __init__(self, content: str):
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(content)
        special = [re.escape(x["content"]) for x in spec["added_tokens"]]
        self._special = re.compile("|".join(special) or r"(?!)")
        self._printable = _PrintableWords(spec) if spec["model"].get("end_of_word_suffix") else None
        self._memory = ChunkMemory(self._learn, REMEMBERED)

    def _is_plain(self, chunk: str) -> bool:
        if not chunk.isprintable() or self._special.search(chunk):
            return False
        # A capital sigma becomes one of two small ones, which the library doesn't tell apart.
        return chunk.isascii() or (max(chunk) < _STABLE and "\u03a3" not in chunk and is_normalized("NFC", chunk))

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        plain = [c for c in chunks if self._is_plain(c)] if self._printable else []
        found = dict(zip(plain, self._printable.encode(plain))) if plain else {}
        new = list(chunks - found.keys())
        coded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        found.update((c, np.array(x.ids, "<u4").tobytes()) for c, x in zip(new, coded))
        return found

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for start in range(0, len(texts), 200):
            cut = [_CHUNKS.findall(t) if t else [] for t in texts[start : start + 200]]
            ids = self._memory.recall(cut)
            yield from (b"".join(map(ids.__getitem__, chunks)) for chunks in cut)


_words: dict[int, _Words] = {}


def _words_for(content: str) -> _Words:
    key = hash(content)
    if key not in _words:
        _words.clear()
        _words[key] = _Words(content)
    return _words[key]


def write_tokens(docs: DataFrame, path: str, folder: str, *, end_id: int = 2, id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the ids to a new ``folder``.

    Each document ends with ``end_id``; null and empty texts consist of it
    alone.  Documents lie in ascending order of their ids, null ids first and
    rows with equal ids in the order of their texts.  Other columns are left out.
    """
    content = read_tokenizer(path)
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("start_in_part", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(docs.schema[id_column].dataType)),
            T.StructField("doc_tokens", T.ArrayType(T.LongType())),
            T.StructField("vocabulary", T.BinaryType()),
            T.StructField("control", T.BinaryType()),
            T.StructField("data", T.BinaryType()),
        ]
    )
    arrow = to_arrow_schema(schema)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        keys: list = []
        coded: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4")
            distinct, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order), dtype=np.uint32)
            row = [part, start, keys, [len(x) // 4 for x in coded], distinct[order].astype("<u4").tobytes(), *encode_values(rank[place])]
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, arrow.types)], schema=arrow)

        for batch in batches:
            texts = batch.column(1).to_pylist()
            for key, ids in zip(batch.column(0).to_pylist(), _words_for(content).encode(texts)):
                keys.append(key)
                coded.append(ids + end)
                size += len(coded[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, keys, coded, size = start + size, [], [], 0
        if keys:
            yield block()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(id_column, text).repartitionByRange(n, id_column).sortWithinPartitions(id_column, text)
    ordered.mapInArrow(run, schema).write.mode("errorifexists").parquet(folder)


def read_tokens(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Documents of a token folder: id, ``start`` (tokens of all documents before), ``n_tokens`` and ``token_bytes``."""
    blocks = spark.read.parquet(folder)
    schema = T.StructType(
        [
            T.StructField(id_column, blocks.schema["doc_ids"].dataType.elementType),
            T.StructField("part", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("token_bytes", T.BinaryType()),
        ]
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                ranks = decode_values(row["control"], row["data"], int(ends[-1]))
                ids = np.frombuffer(row["vocabulary"], "<u4")[ranks].tobytes()
                texts = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), counts.tolist())]
                columns = [row["doc_ids"], [row["part"]] * len(counts), row["start_in_part"] + ends - counts, counts, texts]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, arrow.types)], schema=arrow)

    # One row per written part: their number is that of the shuffle partitions.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).collect()
    before, offsets = 0, []
    for part, n in sorted((r["part"], r["n"]) for r in sizes):
        offsets.append((part, before))
        before += n
    starts = spark.createDataFrame(offsets, "part int, part_start long")
    docs = blocks.mapInArrow(run, schema).join(F.broadcast(starts), "part")
    return docs.select(id_column, (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "token_bytes")
