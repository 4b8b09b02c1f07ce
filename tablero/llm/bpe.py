"""Byte-pair encoding and decoding with a public tokenizer file.

A text is cut at its spaces and line ends into chunks, and each distinct
chunk is encoded once per worker.  A word is encoded over a contiguous rank
array: the array holds the word's parts and, beside each, the merge rank of
the part with its right neighbour.  The smallest rank is merged, its right
boundary deleted, and the two neighbouring ranks are looked up again, until
no pair can merge.  numpy does one such step for all new words of a batch
together.  Words beyond ``SHORT`` bytes, where repeated scans would cost the
square of the length, keep their pairs in a heap instead.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablero.llm.chunks import ChunkMemory
from tablero.llm.columns import add_columns

SHORT = 48
_NONE = np.int64(1) << 30
_ID_BITS = np.int64(30)
_ID_MASK = (np.int64(1) << _ID_BITS) - 1

# Word boundaries of the byte-level tokenizer files.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Every boundary between these chunks is also a word boundary as long as
# space and line feed are the only white space of the text.
_CHUNKS = re.compile(r" ?[^ \n]+|[ \n]+(?![^ \n])|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or, without one, in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Content of a tokenizer file; it is read once and sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class BytePairCoder:
    """Encoder and decoder for one byte-level vocabulary."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        values = {letter: value for value, letter in enumerate(letters)}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self._cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.pieces = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for piece, i in vocab.items():
            if piece not in self.special:
                self.pieces[i] = bytes(values[c] for c in piece)
        for piece, i in self.special.items():
            self.pieces[i] = piece.encode()
        self._sizes = np.array([len(p) for p in self.pieces], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self._letter = np.array([vocab[x] for x in letters], np.int64)
        self._size = len(self.pieces)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * self._size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self._pairs, self._ranks = pairs[order], order.astype(np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._letter_ranks = self._rank(self._letter[:, None], self._letter[None, :])
        self._known_pairs = dict(zip(self._pairs.tolist(), self._ranks.tolist()))
        self._memory = ChunkMemory(self._learn)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; ``_NONE`` where the pair can't merge."""
        pair = left * self._size + right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pair) & (right < self._size), self._ranks[at], _NONE)

    def _scan(self, words: list[bytes]) -> list[bytes]:
        """Ids of short words of similar length, all words one merge at a time.

        Each cell holds the rank of a part with its right neighbour above the
        part's id, so that the smallest cell of a row is its next merge.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        letters = np.zeros((len(words), width), np.uint8)
        letters[inside] = np.frombuffer(b"".join(words), np.uint8)
        cells = np.full((len(words), width), _NONE << _ID_BITS)
        cells[:, :-1] = self._letter_ranks[letters[:, :-1], letters[:, 1:]] << _ID_BITS
        cells[:, :-1][~inside[:, 1:]] = _NONE << _ID_BITS
        cells |= np.where(inside, self._letter[letters], _ID_MASK)
        done = np.full((len(words), width), _ID_MASK)
        alive = np.arange(len(words))
        while len(alive):
            least = cells.argmin(axis=1)
            rows = np.arange(len(alive))
            rank = cells[rows, least] >> _ID_BITS
            if (ended := rank == _NONE).any():
                done[alive[ended], : cells.shape[1]] = cells[ended] & _ID_MASK
                going = ~ended
                alive, cells, least, rank = alive[going], cells[going], least[going], rank[going]
                rows = rows[: len(alive)]
                if not len(alive):
                    break
            # Merge at the smallest rank and close the gap of the deleted boundary.
            width = cells.shape[1]
            kept = np.arange(width) != (least + 1)[:, None]
            cells = cells[kept].reshape(-1, width - 1)
            here = self._merged[rank]
            after = np.where(least + 1 < width - 1, cells[rows, np.minimum(least + 1, width - 2)] & _ID_MASK, _ID_MASK)
            cells[rows, least] = (self._rank(here, after) << _ID_BITS) | here
            led = np.flatnonzero(least > 0)
            before = cells[led, least[led] - 1] & _ID_MASK
            cells[led, least[led] - 1] = (self._rank(before, here[led]) << _ID_BITS) | before
        ids = done != _ID_MASK
        flat = done[ids].astype("<u4").tobytes()
        counts = ids.sum(axis=1)
        ends = np.cumsum(counts) * 4
        return [flat[e - 4 * n : e] for e, n in zip(ends.tolist(), counts.tolist())]

    def _heap(self, word: bytes) -> bytes:
        """Ids of one long word."""
        parts = self._letter[np.frombuffer(word, np.uint8)]
        first = self._rank(parts[:-1], parts[1:])
        ids: list[int] = parts.tolist()
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first.tolist()) if r != _NONE]
        heapq.heapify(heap)
        left, right = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        known = self._known_pairs

        def push(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (r := known.get(ids[i] * self._size + ids[j])) is not None:
                heapq.heappush(heap, (r, i, ids[i], ids[j]))

        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = right[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], right[i] = int(self._merged[rank]), -1, right[j]
            if right[j] >= 0:
                left[right[j]] = i
            push(left[i], i)
            push(i, right[i])
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()

    def _words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words."""
        found = {w: self._heap(w) for w in words if len(w) > SHORT}
        short = sorted((w for w in words if len(w) <= SHORT), key=len)
        at = 0
        while at < len(short):
            longest = len(short[at]) + 3
            end = at + 1
            while end < len(short) and end - at < 20_000 and len(short[end]) <= longest:
                end += 1
            found.update(zip(short[at:end], self._scan(short[at:end])))
            at = end
        return found

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        """Ids of chunks not met before."""
        cut = {c: [c.encode()] if c[1:].isalpha() and (c[0] == " " or c[0].isalpha()) else [w.encode() for w in _WORDS.findall(c)] for c in chunks}
        ids = self._words(list(set(chain.from_iterable(cut.values()))))
        return {c: ids[words[0]] if len(words) == 1 else b"".join(map(ids.__getitem__, words)) for c, words in cut.items()}

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens."""
        out = []
        for start in range(0, len(texts), 200):
            cut = [[t] if _OTHER_SPACE.search(t) else _CHUNKS.findall(t) for t in texts[start : start + 200]]
            ids = self._memory.recall(cut)
            out += [b"".join(map(ids.__getitem__, chunks)) for chunks in cut]
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        if self._cut is None:
            return self._plain([t or "" for t in texts])
        spans: list[str] = []
        plans: list[tuple[int, list[int]]] = []
        for text in texts:
            marks = [self.special[m] for m in self._cut.findall(text)] if text and "<" in text else []
            plans.append((len(spans), marks))
            spans += self._cut.split(text) if marks else [text or ""]
        coded = self._plain(spans)
        return [b"".join([coded[at], *(x for k, mark in enumerate(marks) for x in (np.uint32(mark).tobytes(), coded[at + 1 + k]))]) if marks else coded[at] for at, marks in plans]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ids; bytes that aren't UTF-8 become replacement characters."""
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        place = np.arange(int(sizes.sum())) + np.repeat(self._starts[ids] - (ends - sizes), sizes)
        data = self._bytes[place].tobytes()
        edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:])]


_coders: dict[int, BytePairCoder] = {}


def coder_for(content: str) -> BytePairCoder:
    """This worker's coder for a tokenizer file."""
    key = hash(content)
    if key not in _coders:
        _coders.clear()
        _coders[key] = BytePairCoder(content)
    return _coders[key]


def id_lists(coded: list[bytes]) -> pa.Array:
    """Arrow lists of 32-bit integers from packed ids."""
    ends = np.cumsum([0, *(len(x) // 4 for x in coded)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(coded), "<i4")))


def encode(df: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each whole text in column ``ids``.

    Null and empty texts have no ids.  Special tokens that stand in a text
    become their own id, as the tokenizers library has it.
    """
    content = read_tokenizer(path)
    return add_columns(df, text, [(ids, T.ArrayType(T.IntegerType(), False))], lambda texts: [id_lists(coder_for(content).encode(texts))])


def decode(df: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """``df`` with the text of each list of ids in column ``text``; null for a null list."""
    content = read_tokenizer(path)

    def texts(rows: pa.ListArray) -> list:
        counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        found = coder_for(content).decode(rows.flatten().to_numpy(), counts.astype(np.int64))
        return [[t if known else None for t, known in zip(found, rows.is_valid().to_pylist())]]

    return add_columns(df, ids, [(text, T.StringType())], texts, arrow=True)
