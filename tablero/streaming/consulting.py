"""Per company and month consulting fees maintained from a stream of job rows.

A restatement (same job key, later load time) replaces the earlier row, and
may move the job to another month.  Each micro-batch appends the latest row of
every job it holds; fees are taken from the latest of all stored rows of a job.
The latest row is a maximum, so late, repeated and replayed rows change
nothing, and no state is kept between batches.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablero.functions.dates import month_start
from tablero.operators.dedup import latest_jobs
from tablero.operators.writes import TableStore
from tablero.sources.tables import SCHEMAS
from tablero.streaming.sinks import batch_appender

JOBS_TABLE = "asesoria_vigente_stream"


def start_consulting_fees(spark: SparkSession, arrivals: str, store: TableStore, checkpoints: str,
                          files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start storing jobs from Parquet files arriving in ``arrivals``."""
    raw = spark.readStream.schema(SCHEMAS["asesoria"]).option("maxFilesPerTrigger", files_per_trigger).parquet(arrivals)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        raw.writeStream.foreachBatch(batch_appender(store, checkpoints, {JOBS_TABLE: latest_jobs}))
        .option("checkpointLocation", f"{checkpoints}/honorarios")
        .trigger(**trigger)
        .start()
    )


def consulting_fees_result(store: TableStore) -> DataFrame:
    """Current jobs and fees per company and month of their end."""
    jobs = latest_jobs(store.read(JOBS_TABLE)).filter(F.col("fin_asesoria").isNotNull())
    return jobs.groupBy("cod_empresa", month_start("fin_asesoria").alias("mes")).agg(
        F.count(F.lit(1)).alias("nro_asesorias"),
        F.coalesce(F.sum("honorario"), F.lit(Decimal(0))).cast("decimal(38,2)").alias("monto"),
    )
