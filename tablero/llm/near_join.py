"""Joins documents whose sets of word n-grams are similar.

MinHash signatures are cut into bands, in a number and width that find a pair
at the threshold with the wanted recall.  Texts that agree in a band are
candidates: each band's bucket links its members to its smallest one, and the
linked components gather everything that may be similar.  Candidates are then
verified on their full n-gram sets: all pairs of a component, or only the pairs
that share a bucket where that moves fewer sets, as in a large component that
hangs together by chance agreements.  Large groups are dealt into square tiles,
so that no task gets one whole, and a tile returns counts and a spanning forest
instead of pairs.  Texts with the same words are joined once, as one text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.llm.chunks import mixed, window_hashes, word_hashes
from tablero.llm.columns import add_columns
from tablero.llm.components import components
from tablero.session import ensure_checkpoint_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
MOST_HASHES = 128
# Texts on one side of a tile.
TILE = 256
# N-gram sets that a task loads at once, on average.
TASK_SETS = 1024


def choose_bands(similarity: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective choice with the wanted recall at ``similarity``."""
    found = (most, 1)
    for rows in range(1, most + 1):
        missed = 1 - similarity**rows
        bands = int(np.ceil(np.log(1 - recall) / np.log(missed))) if missed > 0 else 1
        if bands * rows <= most:
            found = (bands, rows)
    return found


def _sets(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes of all texts and where each text's begin; a shorter text is one n-gram."""
    flat, starts = word_hashes(texts)
    words = np.diff(starts)
    counts = np.where(words >= n, words - n + 1, np.minimum(words, 1))
    edges = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) - edges[owner] + starts[owner]
    padded = np.append(flat, np.zeros(n, np.uint64))
    grams = window_hashes(padded, n)[at]
    for i in np.flatnonzero((words > 0) & (words < n)).tolist():
        own = np.append(flat[starts[i] : starts[i + 1]], np.zeros(n - words[i], np.uint64))
        grams[edges[i]] = window_hashes(own, n)[0]
    return grams, edges


def _signatures(texts: list[str | None], n: int, bands: int, rows: int) -> list:
    """Key of each text's words, and a hash of each band of its signature."""
    grams, edges = _sets(texts, n)
    full = np.flatnonzero(np.diff(edges))
    seeds = np.random.default_rng(5).integers(1 << 62, size=(2, bands * rows), dtype=np.uint64)
    weights = np.random.default_rng(6).integers(1 << 62, size=rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    banded = np.zeros((len(texts), bands), np.uint64)
    if len(full):
        for k in range(bands * rows):
            least = np.minimum.reduceat((grams ^ seeds[0, k]) * (seeds[1, k] | np.uint64(1)), edges[full])
            banded[full, k // rows] += mixed(least) * weights[k % rows]
        banded = mixed(banded + np.arange(bands, dtype=np.uint64))
    flat, starts = word_hashes(texts)
    places = mixed(np.arange(len(flat), dtype=np.uint64) - np.repeat(starts[:-1], np.diff(starts)).astype(np.uint64)) | np.uint64(1)
    sums = np.concatenate([[0], np.cumsum(flat * places)]).astype(np.uint64)
    keys = mixed(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64))
    has = np.diff(edges) > 0
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.where(has, bands, 0))]).astype(np.int32))
    return [pa.array(keys.view(np.int64), mask=~has), pa.ListArray.from_arrays(offsets, pa.array(banded[has].ravel().view(np.int64)))]


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of n-gram sets reach the similarity."""
    sizes = np.array([len(x) for x in sets])
    grams, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    for low in range(0, len(grams), 4096):
        a, b = np.searchsorted(place, (low, low + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], place[a:b] - low] = 1
        shared += has @ has.T
    union = sizes[:, None] + sizes[None, :] - shared
    return shared >= similarity * union - 1e-6


def _tile_rows(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of the texts in one task: counts per text, and a forest that joins what is linked."""
    out = []
    for (_, band, one, other), tile in rows.groupby(["team", "band", "one", "other"], sort=False):
        tile = tile.drop_duplicates("key")  # rows repeated with the same id and text
        ids, weights, side = tile["key"].to_numpy(), tile["copies"].to_numpy(), tile["side"].to_numpy()
        linked = _similar([np.frombuffer(x, np.uint64) for x in tile["grams"]], similarity)
        np.fill_diagonal(linked, False)
        if band > 0:  # a pair counts in the first bucket that it shares
            earlier = np.stack(tile["bands"].to_numpy())[:, :band]
            for values in earlier.T:
                linked &= values[:, None] != values[None, :]
        left = np.arange(len(ids))
        for i in range(len(ids)):  # union of what is linked, over the whole tile
            near = np.flatnonzero(linked[i] & (side != side[i] if one != other else True))
            if len(near):
                least = left[[i, *near]].min()
                left[np.isin(left, left[[i, *near]])] = least
        if one != other:
            linked &= side[:, None] != side[None, :]
        out.append(pd.DataFrame({"key": ids, "texts": linked.sum(axis=1), "docs": linked @ weights, "root": ids[left]}))
    return pd.concat(out)


def _teams(candidates: DataFrame, buckets: DataFrame, shared: DataFrame) -> DataFrame:
    """The groups in which each text is compared with all others, and in how many ``sides`` each group is dealt.

    A component is one group, with ``band`` -1, unless its buckets move fewer
    sets.  A group of n texts moves each of them once per side.
    """
    sides = lambda size: F.ceil(size / TILE).cast("int")
    sizes = candidates.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    large = sizes.where(F.col("size") > TILE)
    homes = buckets.join(candidates, F.col("hub") == F.col("node")).join(large, "root")
    moved = homes.groupBy("root", "size").agg(F.sum(F.col("n") * sides(F.col("n"))).alias("moved"))
    split = moved.where(F.col("moved") < F.col("size") * sides(F.col("size"))).select("root")
    whole = candidates.join(sizes.join(split, "root", "left_anti"), "root").select(
        F.col("node").alias("key"), F.col("root").alias("team"), F.lit(-1).alias("band"), sides(F.col("size")).alias("sides")
    )
    apart = shared.join(candidates.join(split, "root").select(F.col("node").alias("key")), "key")
    return whole.unionByName(apart.select("key", F.col("bucket").alias("team"), "band", sides(F.col("n")).alias("sides")))


def _linked(docs: DataFrame, words: int, similarity: float, recall: float, id_column: str, text: str) -> DataFrame:
    """Each row's id, hash of the text, and links; ``first`` is the id and hash that stand for its class."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bands, rows = choose_bands(similarity, recall)
    # The hash tells the texts of rows that share an id apart.
    base = docs.select(F.col(id_column).alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    fields = [("key", T.LongType()), ("bands", T.ArrayType(T.LongType()))]
    signed = add_columns(base, "text", fields, lambda x: _signatures(x, words, bands, rows)).drop("text").checkpoint()

    # One text for all documents with the same words.
    whole = signed.where("doc is not null and key is not null")
    texts = whole.groupBy("key").agg(F.min(F.struct("doc", "hash")).alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    texts = texts.checkpoint()
    members = texts.select("key", F.posexplode("bands").alias("band", "bucket"))
    # Buckets with the same members are one; the first band's stands for them.
    buckets = members.groupBy("band", "bucket").agg(
        F.min("key").alias("hub"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("key")).alias("all")
    ).where("n > 1").groupBy("hub", "n", "all").agg(F.min(F.struct("band", "bucket")).alias("first"))
    buckets = buckets.select("hub", "n", "first.*").checkpoint()
    shared = members.join(buckets, ["band", "bucket"])
    candidates = components(shared.select(F.col("key").alias("a"), F.col("hub").alias("b"))).checkpoint()
    teams = _teams(candidates, buckets, shared).checkpoint()
    sets_moved = teams.agg(F.sum("sides")).first()[0] or 0
    spots = teams.groupBy("key").agg(F.collect_list(F.struct("team", "band", "sides")).alias("teams")).join(texts, "key")

    def grams(values: list) -> list:
        hashes, edges = _sets(values, words)
        return [[np.unique(hashes[a:b]).tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]]

    spots = spots.select("key", "copies", "bands", "teams", "rep.*")
    named = base.where("doc is not null").join(spots, ["doc", "hash"])
    sets = add_columns(named.drop("doc", "hash"), "text", [("grams", T.BinaryType())], grams).drop("text")
    sets = sets.withColumn("of", F.explode("teams")).select("key", "copies", "grams", "bands", "of.*")
    sets = sets.withColumn("bands", F.when(F.col("band") > 0, F.col("bands")))
    sets = sets.withColumn("side", F.pmod(F.xxhash64("key"), F.col("sides")).cast("int"))
    paired = sets.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("sides") - 1))).drop("sides")
    tiles = paired.withColumns({"one": F.least("side", "with"), "other": F.greatest("side", "with")}).drop("with")
    task = F.pmod(F.xxhash64("team", "band", "one", "other"), F.lit(max(16 * n, sets_moved // TASK_SETS)))
    done = tiles.groupBy(task.alias("task")).applyInPandas(
        lambda key, part: _tile_rows(part, similarity), "key long, texts long, docs long, root long"
    ).checkpoint()

    counts = done.groupBy("key").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    classes = components(done.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "key")
    first = classes.join(texts.select("key", "rep"), "key").groupBy("root").agg(F.min("rep").alias("first"))
    linked = counts.join(classes.join(first, "root").drop("root"), "key", "left")
    found = texts.select("key", "rep", "copies").join(linked, "key", "left").withColumn("first", F.coalesce("first", "rep"))
    return signed.select("doc", "hash", "key").join(found, "key", "left")


def near_duplicates(
    docs: DataFrame,
    *,
    words: int = WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: id, ``class_id``, ``n_links``, ``n_similar_texts`` and ``n_copies``.

    Documents are linked if the Jaccard similarity of their n-gram sets is at
    least ``similarity``.  ``class_id`` is the smallest id that a document is
    linked with directly or through others, or its own.  ``n_links`` counts the
    other documents linked directly, ``n_similar_texts`` the different texts
    among them, ``n_copies`` the documents with the same words, itself included.
    A text of fewer words than an n-gram is one n-gram.  Texts without words and
    documents without an id are linked with none; the class of the latter is null.
    Rows that share an id are documents of their own, each linked by its own text.
    """
    joined = _linked(docs, words, similarity, recall, id_column, text)
    alone = F.col("doc").isNull() | F.col("key").isNull()
    return joined.select(
        F.col("doc").alias(id_column),
        F.when(alone, F.col("doc")).otherwise(F.col("first.doc")).alias("class_id"),
        F.when(alone, 0).otherwise(F.coalesce("docs", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(alone, 0).otherwise(F.coalesce("texts", F.lit(0))).alias("n_similar_texts"),
        F.when(alone, 1).otherwise(F.col("copies")).alias("n_copies"),
    )


def keep_first(
    docs: DataFrame,
    *,
    words: int = WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` with one row of each class of near duplicates: one with the smallest id.

    Of rows repeated with the same id and text, one stays, also if they have no
    words.  Rows without an id all stay.
    """
    rows = _linked(docs.select(id_column, text), words, similarity, recall, id_column, text).where("doc is not null")
    other = F.coalesce((F.col("doc") != F.col("first.doc")) | (F.col("hash") != F.col("first.hash")), F.lit(False))
    found = rows.groupBy("doc", "hash").agg(F.max(other).alias("_other"), F.count(F.lit(1)).alias("_rows"))
    found = found.where("_other or _rows > 1").select(F.col("doc").alias("_doc"), F.col("hash").alias("_hash"), "_other").checkpoint()
    same = (docs[id_column] == F.col("_doc")) & (F.xxhash64(docs[text]) == F.col("_hash"))
    kept = docs.join(found, same, "left_anti")
    repeated = found.where("not _other")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([id_column, text]))
