"""Pieces of text that come again and again: remembered values and word hashes."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import xxhash

# Chunks in each of the two generations that a worker remembers.
REMEMBERED = 250_000

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_WEIGHTS = np.random.default_rng(20).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ChunkMemory:
    """Remembers the value of each chunk of text, within a bounded size.

    When the current generation is full it becomes the previous one, from
    which chunks that come again are taken over; rare chunks fade out.
    """

    def __init__(self, learn: Callable[[set[str]], dict[str, bytes]], size: int = REMEMBERED):
        self._learn, self._size = learn, size
        self._now: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def recall(self, rows: list[list[str]]) -> dict[str, bytes]:
        """A mapping that holds the value of every chunk of ``rows``."""
        wanted = set(chain.from_iterable(rows))
        new = wanted.difference(self._now)  # a look at the wanted chunks only, not at all of the memory
        if new and len(self._now) + len(new) > self._size:
            self._before, self._now, new = self._now, {}, wanted
        if new:
            kept = {c: self._before[c] for c in new if c in self._before}
            self._now.update(kept)
            if unseen := new - kept.keys():
                self._now.update(self._learn(unseen))
        return self._now


class _WordHashes(dict):
    """64-bit hash of each word, computed when a word is first asked for."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_hashes = _WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin (one more entry than texts)."""
    words = [WORD.findall(t) if t else [] for t in texts]
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)), out=starts[1:])
    flat = np.fromiter(map(_hashes.__getitem__, chain.from_iterable(words)), np.uint64, int(starts[-1]))
    return flat, starts


def window_hashes(flat: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each position on."""
    size = max(0, len(flat) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total += flat[k : k + size] * _WEIGHTS[k]
    return mixed(total)
