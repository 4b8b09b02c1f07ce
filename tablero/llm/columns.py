"""Adds computed columns to a table of texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Bytes of a batch that are handled at once: bounds the memory that a function
# needs besides the batch itself.
SLICE_BYTES = 1 << 20


def add_columns(
    df: DataFrame,
    column: str,
    fields: list[tuple[str, T.DataType]],
    compute: Callable[[list], list],
    *,
    arrow: bool = False,
) -> DataFrame:
    """``df`` with new columns computed from the values of ``column``.

    ``compute`` takes a list of values (None for null) and returns one list or
    Arrow array per new column; with ``arrow`` it takes an Arrow array.  Input columns that bear the name of a new
    column are replaced.
    """
    base = df.drop(*(name for name, _ in fields))
    added = T.StructType([T.StructField(name, kind, True) for name, kind in fields])
    position = [name.lower() for name in base.columns].index(column.lower())
    types = to_arrow_schema(added).types
    names = [*base.columns, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                values = part.column(position)
                made = compute(values if arrow else values.to_pylist())
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=names)

    return base.mapInArrow(run, T.StructType([*base.schema.fields, *added.fields]))
