"""Gap-free row numbering in a total order, without one-partition windows.

A global ``row_number()`` moves every row into a single task.  Instead the
rows are range-partitioned on the order, sorted inside each partition and
tagged with ``monotonically_increasing_id`` (partition index in the high
bits, position in the low 33 bits).  The tagged rows are checkpointed to the
cluster's checkpoint folder so a lost executor cannot re-tag them
differently; per-partition counts (one row per partition) then give each
partition's offset, joined back as a broadcast of that bounded table.  The
numbers depend only on the data and the order, never on how the input was
split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.session import ensure_checkpoint_dir

_POS_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    *,
    start: int = 1,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + step * (position - 1) in the given total order.

    ``order`` must be a total order (end it with a unique key) for the
    numbers to be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    value = F.lit(start) + F.lit(step) * (F.col("_off") + F.col("_pos"))
    return numbered.withColumn(name, value.cast("bigint")).drop("_mid", "_part", "_pos", "_off")
