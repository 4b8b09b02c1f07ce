"""Exactly-once micro-batch sink on top of the versioned table store."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablero.operators.writes import TableStore


def batch_appender(store: TableStore, checkpoints: str, tables: dict[str, Callable[[DataFrame], DataFrame]]):
    """``foreachBatch`` function that appends what each batch gives to each table, once.

    Batches are named by the stream's checkpoint folder and their number, so a
    replayed batch is skipped and another stream over the same store isn't.
    """
    stream = hashlib.sha1(checkpoints.rstrip("/").encode()).hexdigest()[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        for table, prepare in tables.items():
            label = f"batch-{stream}-{batch_id}"
            if store.committed_path(table, label) is None:
                store.append(prepare(batch), table, label=label)

    return write
