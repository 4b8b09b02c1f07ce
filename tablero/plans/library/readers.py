"""Further reading: the other books that a book's readers borrowed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.session import ensure_checkpoint_dir
from tablero.sources.tables import read_table

# Readers of more books than this are counted by tiles of books.
FEW_BOOKS = 64
# Books of such readers on one side of a tile.
TILE_BOOKS = 1024
# Counted pairs of books in a tile, on average.
TILE_PAIRS = 500_000
# Readers that a tile handles at once.
_STEP = 4096

_ORDER = {"libroid": True, "lectores_comunes": False, "otro_libroid": True}


def _best(counted: pd.DataFrame, readings: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each book of one tile, the ``k`` books of its other side that share most readers with it."""
    one, other = readings[readings["asked"]], readings[~readings["asked"]]
    books, row = np.unique(one["libroid"], return_inverse=True)
    others, column = np.unique(other["libroid"], return_inverse=True)
    readers, reader = np.unique(np.concatenate([one["alumnoid"], other["alumnoid"]]), return_inverse=True)
    of_one, of_other = reader[: len(one)], reader[len(one) :]
    shared = np.zeros((len(books), len(others)), np.int64)
    for low in range(0, len(readers), _STEP):
        sides = []
        for size, book, who in ((len(books), row, of_one), (len(others), column, of_other)):
            now = (who >= low) & (who < low + _STEP)
            side = np.zeros((size, _STEP), np.float32)
            side[book[now], who[now] - low] = 1
            sides.append(side)
        shared += (sides[0] @ sides[1].T).astype(np.int64)
    shared[books[:, None] == others[None, :]] = 0
    i, j = np.nonzero(shared)
    tiled = pd.DataFrame({"libroid": books[i], "otro_libroid": others[j], "lectores_comunes": shared[i, j]})
    pairs = pd.concat([counted[tiled.columns], tiled]).groupby(["libroid", "otro_libroid"], as_index=False).sum()
    return pairs.sort_values(list(_ORDER), ascending=list(_ORDER.values())).groupby("libroid").head(k).astype("int64")


def books_borrowed_together_from(prestamo: DataFrame, k: int = 5, few_books: int = FEW_BOOKS, tile_books: int = TILE_BOOKS) -> DataFrame:
    """Per book, the ``k`` other books that share most readers with it.

    A reader counts once per book, whatever the copy or the number of loans;
    loans without a book or a reader say nothing.  Readers of up to
    ``few_books`` books give their pairs of books, which are summed before the
    shuffle.  The books of busier readers are dealt into square tiles that
    count shared readers as a matrix product, so their pairs are never written
    out; each tile returns its best ``k`` per book.
    """
    ensure_checkpoint_dir(prestamo.sparkSession)
    readings = prestamo.select("libroid", "alumnoid").dropna().distinct()
    per_reader = readings.groupBy("alumnoid").agg(F.count(F.lit(1)).alias("_books"))
    readings = readings.join(per_reader, "alumnoid").checkpoint()
    busy = F.col("_books") > few_books
    found = readings.agg(F.sum(F.when(~busy, F.col("_books") - 1)).alias("pairs"), F.count_distinct(F.when(busy, F.col("libroid"))).alias("books")).first()
    sides = max(1, math.ceil(found["books"] / tile_books), math.ceil(math.sqrt((found["pairs"] or 0) / TILE_PAIRS)))
    side = lambda book: F.pmod(F.xxhash64(book), F.lit(sides))

    lists = readings.where(~busy).groupBy("alumnoid").agg(F.collect_list("libroid").alias("_all"))
    pairs = lists.select(F.explode("_all").alias("libroid"), "_all").select("libroid", F.explode("_all").alias("otro_libroid"))
    counted = pairs.where("libroid != otro_libroid").groupBy("libroid", "otro_libroid").agg(F.count(F.lit(1)).alias("lectores_comunes"))
    counted = counted.withColumn("_tile", side("libroid") * sides + side("otro_libroid"))

    every = F.explode(F.sequence(F.lit(0), F.lit(sides - 1)))
    dealt = readings.where(busy).select("libroid", "alumnoid", every.alias("_with"), F.explode(F.array(F.lit(True), F.lit(False))).alias("asked"))
    tile = F.when(F.col("asked"), side("libroid") * sides + F.col("_with")).otherwise(F.col("_with") * sides + side("libroid"))
    dealt = dealt.select("libroid", "alumnoid", "asked", tile.alias("_tile"))
    best = counted.groupBy("_tile").cogroup(dealt.groupBy("_tile")).applyInPandas(
        lambda one, other: _best(one, other, k), "libroid long, otro_libroid long, lectores_comunes long"
    )

    order = Window.partitionBy("libroid").orderBy(F.desc("lectores_comunes"), "otro_libroid")
    ranked = best.withColumn("posicion", F.row_number().over(order)).where(F.col("posicion") <= k)
    readers = readings.groupBy("libroid").agg(F.count(F.lit(1)).alias("_readers"))
    return ranked.join(readers, "libroid").select(
        "libroid", "posicion", "otro_libroid", "lectores_comunes", (F.col("lectores_comunes") / F.col("_readers")).alias("proporcion")
    )


def books_borrowed_together(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Recommend further reading for each book."""
    return books_borrowed_together_from(read_table(spark, source, "prestamo"), k)
