"""Removes passages that an earlier document already has.

Every window of words is hashed, and windows with equal hashes are repeats: all
but the first document lose them.  Windows are dealt into groups by their first
words: rare first words share groups, and common ones are split by their second,
third and further words, so that each group fits one task.

Documents are dealt into blocks, by ranges of their ids.  A block sends each of
its windows once, however often the passage stands in it, and gets back the
windows that an earlier block has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tablero.llm.chunks import mixed, window_hashes, word_hashes
from tablero.llm.sharding import range_of

WINDOW = 13
# Documents whose prefixes are counted to balance the groups; it only affects
# how the work is dealt out.
BALANCE_SAMPLE = 4000
# Longest prefix, in words, that decides a suffix's group.
PREFIX_WORDS = 6
_PARTS = re.compile(r"([^\x20\x09-\x0D]+)")


def _windows(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each text's first word, where whole windows begin, and the text of each window."""
    flat, starts = word_hashes(texts)
    counts = np.maximum(np.diff(starts) - n + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
    return flat, starts, at, owner


def _common_prefixes(docs: DataFrame, text: str, groups: int, n: int) -> list[np.ndarray]:
    """For each prefix length, hashes of the prefixes too common for one group."""
    rows = docs.count()
    sample = docs.where(F.pmod(F.xxhash64(docs.columns[0]), F.lit(max(1, rows // BALANCE_SAMPLE))) == 0).select(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, _, at, _ = _windows(batch.column(0).to_pylist(), n)
            for words in range(1, PREFIX_WORDS):
                found, times = np.unique(window_hashes(flat, words)[at], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), words, np.int32)), pa.array(found.view(np.int64)), pa.array(times)],
                    names=["words", "prefix", "times"],
                )

    counted = sample.mapInArrow(count, "words int, prefix long, times long").groupBy("words", "prefix").agg(F.sum("times").alias("times")).where("times > 1")
    total = F.sum(F.when(F.col("words") == 1, F.col("times")))
    most = (counted.agg(total).first()[0] or 0) / (4 * groups)
    common = counted.where(F.col("times") > most).collect()
    return [np.sort(np.array([r["prefix"] for r in common if r["words"] == k], np.int64).view(np.uint64)) for k in range(1, PREFIX_WORDS)]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _groups(flat: np.ndarray, at: np.ndarray, common: list[np.ndarray], groups: int) -> np.ndarray:
    """The group of each suffix, by the shortest prefix that isn't too common."""
    prefix = window_hashes(flat, 1)[at]
    longer = np.arange(len(at))
    for words, known in enumerate(common, start=1):
        longer = longer[_among(prefix[longer], known)]
        if not len(longer):
            break
        prefix[longer] = window_hashes(flat, words + 1)[at[longer]]
    return (mixed(prefix) % np.uint64(groups)).astype(np.int64)


def _edges(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, np.int64)


def _split_by(values: np.ndarray) -> list[np.ndarray]:
    """The positions of each distinct value."""
    order = np.argsort(values, kind="stable")
    return np.split(order, _edges(values[order])[1:]) if len(order) else []


def _packed(ascending: np.ndarray) -> bytes:
    """Steps between ascending 64-bit values, all first bytes first; the high bytes are mostly 0 and compress well."""
    steps = np.diff(ascending, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)


def drop_repeats(docs: DataFrame, *, window: int = WINDOW, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the passages that a document with a smaller id has.

    A word goes if it lies in a window of ``window`` words that also begins in
    a document with a smaller id.  The text keeps the white space before each
    word that stays.  Adds ``n_words`` and ``n_removed``, which replace columns
    of these names.  Null texts stay null and have no words.  Rows that share an
    id don't lose words to each other; rows without an id stay whole and take
    nothing from others.  Windows are compared by 64-bit hashes of their words.
    """
    n = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = docs.drop("n_words", "n_removed")
    common = _common_prefixes(base.select(id_column, text), text, n, window)
    steps = [k / n for k in range(1, n)]
    bounds = base.agg(F.percentile_approx(F.col(id_column).cast("long"), steps, 20 * n)).first()[0] or []
    # Rows without an id have nothing to lose and are dealt out by their text.
    spread = F.pmod(F.xxhash64(text), F.lit(n))
    block = F.when(F.col(id_column).isNull(), spread).otherwise(range_of(F.col(id_column), sorted(set(bounds))))
    blocks = base.withColumn("_block", block.cast("int")).repartition(n // 2, "_block")
    schema = T.StructType([*base.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    arrow = to_arrow_schema(schema)

    def nodes(block: pa.Table) -> pa.Table:
        """The block's distinct windows, by group."""
        key = block["_block"][0].as_py()
        block = block.select([id_column, text]).filter(pc.is_valid(block[id_column]))
        flat, _, at, _ = _windows(block[text].to_pylist(), window)
        hashes, first = np.unique(window_hashes(flat, window)[at], return_index=True)
        group = _groups(flat, at[first], common, n)
        parts = _split_by(group)
        columns = {
            "group": pa.array([int(group[p[0]]) for p in parts], pa.int64()),
            "block": pa.array([key] * len(parts), pa.int32()),
            "hashes": pa.array([_packed(hashes[p]) for p in parts], pa.binary()),
        }
        return pa.table(columns)

    def repeats(rows: pa.Table) -> pa.Table:
        """For each block, the windows of the group that an earlier block has."""
        packed = rows["hashes"].to_pylist()
        hashes = np.concatenate([_unpacked(x) for x in packed])
        block = np.repeat(rows["block"].to_numpy(), [len(x) // 8 for x in packed])
        order = np.argsort(hashes, kind="stable")
        edges = _edges(hashes[order])
        first = np.minimum.reduceat(block[order], edges)
        later = order[block[order] > np.repeat(first, np.diff(np.append(edges, len(order))))]
        parts = [later[p] for p in _split_by(block[later])]
        columns = {
            "_block": pa.array([int(block[p[0]]) for p in parts], pa.int32()),
            "hashes": pa.array([hashes[p].tobytes() for p in parts], pa.binary()),
        }
        return pa.table(columns)

    def cut(block: pa.Table, found: pa.Table) -> pa.Table:
        """The block's documents without their repeats."""
        block = block.drop_columns("_block").sort_by(id_column)  # null ids come last
        texts = block[text].to_pylist()
        flat, starts, at, owner = _windows(texts, window)
        named = int(np.searchsorted(owner, len(texts) - block[id_column].null_count))
        hashes = window_hashes(flat, window)[at[:named]]
        ids = block[id_column].fill_null(0).to_numpy()[owner[:named]]
        repeated = _among(hashes, np.sort(np.frombuffer(b"".join(found["hashes"].to_pylist()), np.uint64)))
        # Documents of this block may repeat each other too.
        order = np.argsort(hashes, kind="stable")
        edges = _edges(hashes[order])
        repeated[order] |= ids[order] > np.repeat(ids[order][edges], np.diff(np.append(edges, len(order))))
        change = np.zeros(len(flat) + 1, np.int64)
        change[at[:named][repeated]] += 1
        change[at[:named][repeated] + window] -= 1
        gone = np.cumsum(change[:-1]) > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[starts])
        for i in np.flatnonzero(removed).tolist():
            pieces = _PARTS.split(texts[i])
            kept = np.flatnonzero(~gone[starts[i] : starts[i + 1]]).tolist()
            texts[i] = "".join(pieces[2 * k] + pieces[2 * k + 1] for k in kept) + pieces[-1]
        made = {text.lower(): texts, "n_words": np.diff(starts), "n_removed": removed}
        columns = [pa.array(made[f.name.lower()], f.type) if f.name.lower() in made else block[f.name] for f in arrow]
        return pa.Table.from_arrays(columns, schema=arrow)

    shared = (
        blocks.groupBy("_block").applyInArrow(nodes, "group long, block int, hashes binary")
        .groupBy("group").applyInArrow(repeats, "_block int, hashes binary")
    )
    return blocks.groupBy("_block").cogroup(shared.groupBy("_block")).applyInArrow(cut, schema)
