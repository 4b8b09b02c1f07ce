"""Deals records into shards of near-equal bytes.

Records are ordered by a hash of their text.  A sample drawn in proportion to
record sizes gives quantile boundaries, which cut the order into many more
ranges than there are shards.  Every range is then measured exactly, and
ranges that came out overfull, such as those of a text with many copies, are
subdivided.  A record's shard follows from the bytes before it, so shards
differ by about one record.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.session import ensure_checkpoint_dir

# Ranges per shard, and sampled records per range; their product with the
# number of shards bounds what the driver reads.
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 30


def _boundaries(sampled: list[tuple[int, float]], ranges: int) -> list[int]:
    """Keys that cut the sampled weight into equal parts."""
    total = sum(weight for _, weight in sampled)
    found, wanted = [], 1
    for (key, _), reached in zip(sampled, accumulate(weight for _, weight in sampled)):
        if reached >= wanted * total / ranges and wanted < ranges:
            found.append(key)
            wanted = int(reached * ranges / total) + 1
    return sorted(set(found))


def range_of(key: Column, boundaries: list[int]) -> Column:
    """How many of the ascending ``boundaries`` lie at or below ``key``, by binary search."""
    if not boundaries:
        return F.lit(0)
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(boundaries).bit_length()))))
    edges = F.lit(boundaries).cast("array<bigint>")
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(edges, low + step - 1) <= key, low + step).otherwise(low))


def assign_shards(docs: DataFrame, shards: int = 16, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` the place in the
    shard, from 0 without gaps.  Null texts count as empty.  Rows with equal or
    null ids each get a place of their own, and other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    value = F.coalesce(F.col(text), F.lit(""))
    records = docs.select(
        id_column,
        (F.octet_length(value) + 1).cast("bigint").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
        F.xxhash64(value).alias("_key"),
        F.xxhash64(F.col(id_column), F.lit(7)).alias("_draw"),
    ).checkpoint()
    total = records.agg(F.sum("size")).first()[0]
    if not total:
        return records.select(id_column, "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))

    ranges = shards * RANGES_PER_SHARD
    share = total / (ranges * SAMPLES_PER_RANGE)
    drawn = records.where(F.pmod("_draw", F.lit(1 << 30)) / float(1 << 30) < F.col("size") / share)
    sampled = drawn.groupBy("_key").agg(F.sum(F.greatest("size", F.lit(share))).alias("weight")).collect()
    boundaries = _boundaries(sorted((r["_key"], r["weight"]) for r in sampled), ranges)

    # Subdivide the ranges that hold more than twice their share.
    ranged = records.withColumn("_range", range_of(F.col("_key"), boundaries))
    fair = total / ranges
    full = ranged.groupBy("_range").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * fair).collect()
    parts = [1] * (len(boundaries) + 1)
    for row in full:
        parts[row["_range"]] = int(row["bytes"] / fair) + 1
    divided = ranged.withColumn("_part", F.pmod("_draw", F.get(F.lit(parts).cast("array<int>"), F.col("_range"))))

    cells = divided.groupBy("_range", "_part").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select(
        "_range",
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
    )
    inside = Window.partitionBy("_range", "_part").orderBy("_key", id_column, "size")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        divided.withColumn("_to", F.sum("size").over(running))
        .withColumn("_nth", F.row_number().over(inside))
        .join(F.broadcast(offsets), ["_range", "_part"])  # a few rows per range
        .select(
            id_column,
            "size",
            "text_crc32",
            F.expr(f"cast(((_bytes_before + _to - size) * {shards}) div {total} as int)").alias("shard"),
            (F.col("_rows_before") + F.col("_nth") - 1).alias("_place"),
        )
        .checkpoint()
    )
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    slots = placed.join(F.broadcast(firsts), "shard")
    return slots.select(id_column, "size", "text_crc32", "shard", (F.col("_place") - F.col("_first")).alias("slot"))
