"""Per-seller monthly ticket sales from ticket rows arriving as a stream.

Each micro-batch appends its distinct tickets to a table, and those with an
unreadable date to a quarantine table.  The totals are taken over all stored
tickets, each counted once, so a ticket that arrives late, twice or through a
restarted stream ends up in its own month once.  No state is kept between
batches and nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablero.functions.dates import month_start, parse_day_first
from tablero.operators.writes import TableStore
from tablero.sources.tables import SCHEMAS
from tablero.streaming.sinks import batch_appender

TICKETS_TABLE = "tickets_stream"
QUARANTINE_TABLE = "tickets_cuarentena_stream"


def _readable(batch: DataFrame) -> DataFrame:
    return batch.withColumn("fecha", parse_day_first("fecha_ticket")).filter(F.col("fecha").isNotNull()).dropDuplicates()


def _unreadable(batch: DataFrame) -> DataFrame:
    return batch.filter(parse_day_first("fecha_ticket").isNull()).dropDuplicates()


def start_ticket_sales(spark: SparkSession, arrivals: str, store: TableStore, checkpoints: str,
                       files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start storing tickets from Parquet files arriving in ``arrivals``."""
    raw = spark.readStream.schema(SCHEMAS["tickets_concierto"]).option("maxFilesPerTrigger", files_per_trigger).parquet(arrivals)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        raw.writeStream.foreachBatch(batch_appender(store, checkpoints, {TICKETS_TABLE: _readable, QUARANTINE_TABLE: _unreadable}))
        .option("checkpointLocation", f"{checkpoints}/ventas")
        .trigger(**trigger)
        .start()
    )


def ticket_sales_result(store: TableStore) -> DataFrame:
    """Tickets, sales and commission per seller and month over all stored tickets."""
    tickets = store.read(TICKETS_TABLE).dropDuplicates()
    return tickets.groupBy("numrut_t", month_start("fecha").alias("mes")).agg(
        F.count(F.lit(1)).alias("nro_tickets"),
        F.sum("monto_ticket").alias("ventas"),
        F.sum(F.coalesce("valor_comision", F.lit(0))).cast("bigint").alias("comision"),
    )
