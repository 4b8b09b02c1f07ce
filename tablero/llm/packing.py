"""Packs tokenised documents into training sequences of a fixed length.

Documents stay in the order of their rows.  Their tokens form one stream per
partition, and dynamic programming chooses where to cut it: at document ends
(free), at sentence ends (a penalty for the cut document), or, where neither
comes within a sequence's length, at that length (a larger penalty).  The
cost of a set of cuts is the padding plus the penalties.  A sequence that ends
at ``p`` costs the smallest of ``best[q] + q`` over the cuts ``q`` of the last
``length`` tokens plus a term of ``p`` alone, so a monotone queue gives each
transition in constant time.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tablero.llm.bpe import byte_letters, coder_for, read_tokenizer

SENTENCE_PENALTY = 8
FORCED_PENALTY = 64
# Tokens whose cuts are chosen together; what its last sequence holds moves on
# to the next run, so that only the end of a partition is padded.
RUN_TOKENS = 1 << 20
# White space that tiktoken isn't given: its pattern engine gives up on far longer runs.
_LONG_RUN = re.compile(r"\s{10000}")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class _Tokens:
    """Encoder of a byte-level tokenizer file and the ids that end a sentence."""

    def __init__(self, content: str):
        self._content = content
        spec = json.loads(content)
        values = {letter: value for value, letter in enumerate(byte_letters())}
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        ranks = {bytes(values[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self._encoding = tiktoken.Encoding("packing", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.ends = np.zeros(1 + max([*ranks.values(), *special.values()]), bool)
        for piece, i in ranks.items():
            self.ends[i] = piece.rstrip()[-1:] in (b".", b"!", b"?") or b"\n" in piece

    def ids(self, text: str | None, end_id: int) -> np.ndarray:
        """Ids of a text and the one that ends it.

        tiktoken fails on very long runs of white space, so texts with such a
        run go to the slower coder.
        """
        if text and _LONG_RUN.search(text):
            coded = np.frombuffer(coder_for(self._content).encode([text])[0], "<u4")
        else:
            coded = self._encoding.encode_to_numpy(text, allowed_special="all") if text else ()
        return np.append(np.asarray(coded, np.uint32), np.uint32(end_id))


_tokens: dict[int, _Tokens] = {}


def _tokens_for(content: str) -> _Tokens:
    key = hash(content)
    if key not in _tokens:
        _tokens.clear()
        _tokens[key] = _Tokens(content)
    return _tokens[key]


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Cheapest cuts of a stream, from its start to ``places[-1]``.

    ``places`` are the positions, ascending and over 0, where a cut may fall;
    no gap between them is over ``length``.
    """
    at, extra = [0, *places.tolist()], [0, *penalties.tolist()]
    best, back = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0, 0)])  # cost plus position, position, index; costs ascend
    for i in range(1, len(at)):
        here = at[i]
        while queue[0][1] < here - length:
            queue.popleft()
        cost, _, back[i] = queue[0]
        best[i] = cost + length - here + extra[i]
        value = best[i] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, i))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(at[i])
        i = back[i]
    return [0, *cuts[::-1]]


def _places(ids: np.ndarray, bounds: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, with the penalty of each cut."""
    sentence = np.flatnonzero(ends[np.minimum(ids, len(ends) - 1)]) + 1
    places = np.union1d(sentence, bounds[1:])
    gaps = np.diff(places, prepend=0)
    forced = [np.arange(p - g + length, p, length) for p, g in zip(places[gaps > length], gaps[gaps > length])]
    inside = np.concatenate(forced) if forced else np.empty(0, np.int64)
    every = np.union1d(places, inside)
    penalties = np.full(len(every), SENTENCE_PENALTY)
    penalties[np.isin(every, inside)] = FORCED_PENALTY
    penalties[np.isin(every, bounds)] = 0
    return every, penalties


def pack(docs: DataFrame, path: str, *, length: int = 2048, end_id: int = 1, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents, each with its place in a packed sequence.

    A row holds the document's id, ``start`` (its tokens before the piece),
    ``length``, ``token_bytes`` (the piece's ids as little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence.  Each document ends with ``end_id``; null and empty texts consist
    of it alone.  Rows with equal or null ids are packed like any others, and
    other columns are left out.
    """
    content = read_tokenizer(path)
    base = docs.select(id_column, text)
    schema = T.StructType(
        [
            base.schema[0],
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("token_bytes", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens_for(content)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[object, np.ndarray, int, int]] = []  # id, tokens still to pack, tokens before them, tokens of the document
        size = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal sequence, held, size
            ids = np.concatenate([x[1] for x in held])
            bounds = np.cumsum([0, *(len(x[1]) for x in held)])
            cuts = choose_cuts(*_places(ids, bounds, tokens.ends, length), length)
            until = cuts[-1] if last or len(cuts) < 3 else cuts[-2]
            edges = np.union1d(cuts, bounds)
            edges = edges[edges <= until]
            starts, stops = edges[:-1], edges[1:]
            doc = np.searchsorted(bounds, starts, side="right") - 1
            window = np.searchsorted(cuts, starts, side="right") - 1
            before = np.array([x[2] for x in held])
            rows = [
                pa.array([held[d][0] for d in doc.tolist()], arrow.types[0]),
                starts - bounds[doc] + before[doc],
                stops - starts,
                pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts.tolist(), stops.tolist())], arrow.types[3]),
                np.array([x[3] for x in held])[doc],
                sequence + window,
                starts - np.array(cuts)[window],
            ]
            sequence += int(window[-1]) + 1
            rest = []
            for k in range(int(np.searchsorted(bounds, until, side="right")) - 1, len(held)):
                key, left, past, total = held[k]
                skip = max(0, until - int(bounds[k]))
                rest.append((key, left[skip:], past + skip, total))
            held, size = rest, len(ids) - until
            return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x.astype(np.int64)) for x in rows], schema=arrow)

        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.ids(value.as_py(), end_id)
                held.append((key, ids, 0, len(ids)))
                size += len(ids)
                if size >= RUN_TOKENS:
                    yield flush(False)
        if held:
            yield flush(True)

    return base.mapInArrow(run, schema)
