"""Finds nearest vectors through binary codes.

Vectors are centred, rotated and cut to one bit per dimension; the rotation is
learned so that the bits lose little.  Codes are split into substrings, and
each substring is an index of its own: if two codes differ in at most ``radius``
bits, some substring differs in at most ``radius`` divided by the number of
substrings.  Each index is dealt into cells by the first bits of its substring.
A query goes only to the cells whose bits lie within that smaller radius of its
own, finds every code within the full one, and ranks those by exact distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.llm.columns import add_columns

# Vectors that the rotation and the radius are fitted to.
SAMPLE = 10_000
SUBSTRINGS = 4
# Vectors in a cell on average; a cell with over twice as many is split.
CELL_ROWS = 4096
# Share of true neighbours that the fitted radius must cover in the sample.
COVER = 0.98


class BinaryCodes:
    """A learned rotation to binary codes, and the radius that covers nearest neighbours."""

    def __init__(self, vectors: np.ndarray, neighbours: int, cover: float = COVER):
        self.centre = vectors.mean(axis=0)
        shifted = vectors - self.centre
        axes = np.linalg.eigh(shifted.T @ shifted)[1]
        turned = shifted @ axes
        rotation = np.linalg.qr(np.random.default_rng(3).normal(size=axes.shape))[0]
        for _ in range(30):  # nearest corners of the cube, then the best rotation to them
            corners = np.where(turned @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(turned.T @ corners)
            rotation = left @ right
        self.rotation = axes @ rotation
        self.bits = vectors.shape[1]
        bits = self.encode(vectors)
        found = []
        for i in range(0, len(vectors), max(1, len(vectors) // 500)):
            far = ((vectors - vectors[i]) ** 2).sum(axis=1)
            far[i] = np.inf
            near = np.argsort(far, kind="stable")[: min(neighbours, len(vectors) - 1)]
            found.append((bits[near] != bits[i]).sum(axis=1))
        distances = np.concatenate(found)
        self.radius = int(np.quantile(distances, cover, method="higher")) if len(distances) else self.bits

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One boolean per bit of each vector."""
        return (vectors - self.centre) @ self.rotation > 0


def _usable(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Rows with an id and a vector that is finite throughout and not zero."""
    values = F.col(vector).cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), values.alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))


def _search(rows: DataFrame, queries: DataFrame, codes: BinaryCodes, k: int, radius: int) -> DataFrame:
    """The ``k`` nearest rows of each query among all codes within ``radius``."""
    parts = np.array_split(np.arange(codes.bits), SUBSTRINGS)
    small = radius // SUBSTRINGS
    first_bits = min(int(rows.count() // CELL_ROWS).bit_length(), codes.bits // SUBSTRINGS, 30)

    def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return np.array(column.flatten(), np.float64).reshape(len(column), -1)

    def starts(vectors: pa.Array) -> list:
        """The first bits of each substring, as a number."""
        bits = codes.encode(matrix(vectors))
        values = np.stack([bits[:, part[:first_bits]] @ (1 << np.arange(first_bits)) for part in parts], axis=1)
        return [pa.array(list(values.astype(np.int32)), pa.list_(pa.int32()))]

    field = [("starts", T.ArrayType(T.IntegerType()))]
    split = lambda df: add_columns(df, "vector", field, starts, arrow=True).select("id", "vector", F.posexplode("starts").alias("which", "start"))
    indexed = split(rows)
    cells = indexed.groupBy("which", "start").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL_ROWS)).cast("int").alias("pieces"))
    indexed = indexed.join(cells, ["which", "start"]).withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int"))
    # Flipping up to ``small`` bits leads to every cell that may hold a wanted substring.
    flips = F.filter(F.sequence(F.lit(0), F.lit((1 << first_bits) - 1)), lambda x: F.bit_count(x) <= small)
    asked = split(queries).withColumn("flip", F.explode(flips)).withColumn("start", F.col("start").bitwiseXOR(F.col("flip")))
    probing = asked.join(cells, ["which", "start"]).select(
        F.col("id").alias("query_id"), F.col("vector").alias("wanted"), "which", "start", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")
    )

    def probe(index: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if index.num_rows and asked.num_rows:
            which = asked["which"][0].as_py()
            ids, vectors, wanted = index["id"].to_numpy(), matrix(index["vector"]), matrix(asked["wanted"])
            bits, probes = codes.encode(vectors), codes.encode(wanted)
            # Codes with the same substring are one entry of the index.
            entries, entry = np.unique(bits[:, parts[which]], axis=0, return_inverse=True)
            for i, query in enumerate(asked["query_id"].to_pylist()):
                near = (entries != probes[i, parts[which]]).sum(axis=1) <= small
                at = np.flatnonzero(near[entry.ravel()] & (ids != query))
                differ = bits[at] != probes[i]
                # A code that an earlier index finds is left to it.
                earlier = np.zeros(len(at), bool)
                for part in parts[:which]:
                    earlier |= differ[:, part].sum(axis=1) <= small
                at = at[(differ.sum(axis=1) <= radius) & ~earlier]
                far = np.sqrt(((vectors[at] - wanted[i]) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], far))[:k]
                out += zip([query] * len(best), ids[at][best].tolist(), far[best].tolist())
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    cell = ["which", "start", "piece"]
    found = indexed.groupBy(*cell).cogroup(probing.groupBy(*cell)).applyInArrow(probe, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, every: int, *, k: int = 10, id_column: str = "vec_id", vector: str = "embedding", sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest other rows of each row whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the Euclidean distance
    ``score``; equal distances go by the smaller id.  Queries with fewer than
    ``k`` codes within the radius are asked again without one, so that they get
    as many rows as there are.  Rows without an id, and vectors that are null,
    zero, not finite throughout or of another length than most, take no part.
    Of rows that share an id, one counts.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, id_column, vector)
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == widths["width"]).groupBy("id").agg(F.min("vector").alias("vector")).checkpoint()
    # Of equal vectors, only the k + 1 smallest ids can be among anyone's nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    fitted = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id")).limit(sample).collect()])
    codes = BinaryCodes(fitted, k)
    queries = rows.where(F.col("id") % every == 0)
    first = _search(distinct, queries, codes, k, codes.radius).checkpoint()
    served = first.groupBy("query_id").count().where(F.col("count") >= k)
    rest = queries.join(served, F.col("id") == F.col("query_id"), "left_anti")
    again = _search(distinct, rest, codes, k, SUBSTRINGS * codes.bits)
    kept = first.join(served.select("query_id"), "query_id", "left_semi")
    return kept.unionByName(again).select("query_id", "rank", "vec_id", "score")
