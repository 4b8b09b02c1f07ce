"""Incremental maintenance of the per-consultant monthly fee table.

Each load reads only job rows loaded after the last committed load time (a
plain timestamp filter that reaches the Parquet scan) and looks up the versions
of these jobs that it replaces.  A new version adds its fee to its month and
takes the replaced one's away from the month where that stood.  Only these
differences are stored; the table is their sum, so a load never groups the job
history again.  The load time reached is committed last, after both tables are
written, so a restart simply reruns the load: only what finished loads wrote is
read, whatever a stopped one left behind.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import month_start
from tablero.operators.dedup import JOB_KEY
from tablero.operators.writes import TableStore
from tablero.sources.tables import read_table

JOBS_TABLE = "asesoria_vigente"
RESULT_TABLE = "honorarios_consultor_mes"
LOADS_TABLE = "cargas_honorarios"
_WIN = ("registrado_en", "honorario", "fin_asesoria")


def _latest(df: DataFrame) -> DataFrame:
    best = F.max(F.struct(*_WIN)).alias("_w")
    return df.groupBy(*JOB_KEY).agg(best).select(*JOB_KEY, *[F.col(f"_w.{c}").alias(c) for c in _WIN])


def committed_loads(store: TableStore) -> set[str]:
    """Labels of the loads that were finished."""
    return {label for label, _ in store.labelled_versions(LOADS_TABLE)}


def last_load_time(store: TableStore) -> dt.datetime | None:
    """Load time reached by the last committed load, or None before the first."""
    labels = committed_loads(store)
    if not labels:
        return None
    return max(dt.datetime.strptime(x, "hasta-%Y%m%dT%H%M%S%f") for x in labels)


def _differences(versions: DataFrame, sign: int) -> DataFrame:
    """What versions of jobs add to (1) or take away from (-1) the months in which they end."""
    fee = F.coalesce("honorario", F.lit(Decimal(0))) * sign
    return versions.where("fin_asesoria is not null").select(
        "id_profesional", month_start("fin_asesoria").alias("mes"), F.lit(sign).cast("bigint").alias("n"), fee.cast("decimal(38,10)").alias("fees")
    )


def monthly_fees_incremental(spark: SparkSession, source: str, until: dt.datetime | None = None,
                             store: TableStore | None = None) -> DataFrame:
    """Apply the job rows loaded since the last load (up to ``until``) and return the current table."""
    store = store or TableStore.for_source(spark, source)
    since = last_load_time(store)
    rows = read_table(spark, source, "asesoria")
    if since is not None:
        rows = rows.filter(F.col("registrado_en") > F.lit(since))
    if until is not None:
        rows = rows.filter(F.col("registrado_en") <= F.lit(until))
    reached = rows.agg(F.max("registrado_en")).first()[0]
    if reached is not None:
        _apply_load(store, rows, reached)
    return current_monthly_fees(store)


def _apply_load(store: TableStore, rows: DataFrame, reached: dt.datetime) -> None:
    label = reached.strftime("hasta-%Y%m%dT%H%M%S%f")
    new = _latest(rows)
    # What a stopped load left behind is compared with nothing and counts for nothing.
    stored = store.read_labelled(JOBS_TABLE, committed_loads(store))
    replaced = None if stored is None else _latest(stored.join(new.select(*JOB_KEY), list(JOB_KEY), "left_semi"))
    path = store.append(new, JOBS_TABLE, label=label)
    changes = _differences(store.read(JOBS_TABLE, path), 1)
    if replaced is not None:
        changes = changes.unionByName(_differences(replaced, -1))
    changes = changes.groupBy("id_profesional", "mes").agg(F.sum("n").alias("n"), F.sum("fees").alias("fees"))
    store.append(changes.where("n != 0 or fees != 0"), RESULT_TABLE, label=label)
    store.publish(rows.sparkSession.range(1).select(F.lit(reached).alias("hasta")), LOADS_TABLE, label=label)


def current_monthly_fees(store: TableStore) -> DataFrame:
    """Jobs and fees per consultant and month after all finished loads."""
    parts = store.read_labelled(RESULT_TABLE, committed_loads(store))
    if parts is None:
        return store.spark.createDataFrame([], "id_profesional bigint, mes date, nro_asesorias bigint, monto decimal(38,2)")
    sums = parts.groupBy("id_profesional", "mes").agg(F.sum("n").alias("nro_asesorias"), F.sum("fees").cast("decimal(38,2)").alias("monto"))
    return sums.where("nro_asesorias > 0")
