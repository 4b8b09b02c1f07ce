"""Collapsing repeated loads of the same row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.functions.dates import in_range

# Natural key of a consulting job.
JOB_KEY = ("id_profesional", "cod_empresa", "inicio_asesoria")


def loads_by_job(asesoria: DataFrame) -> DataFrame:
    """All job rows, with those of one job side by side in the order of their loads.

    Rows are dealt by consultant and company, who have one job a day at most, so
    no such pair can be hot.  What is then grouped by the job, or by the pair and
    more, needs no further shuffle.
    """
    return asesoria.repartition("id_profesional", "cod_empresa").sortWithinPartitions(*JOB_KEY, "registrado_en")


def latest_jobs(asesoria: DataFrame) -> DataFrame:
    """One row per job key: the latest ``registrado_en`` wins.

    Ties on the load time go to the larger fee.  Exact repeats collapse.
    """
    winner = F.max(F.struct("registrado_en", "honorario", "fin_asesoria")).alias("_w")
    return loads_by_job(asesoria).groupBy(*JOB_KEY).agg(winner).select(
        *JOB_KEY,
        F.col("_w.honorario").alias("honorario"),
        F.col("_w.fin_asesoria").alias("fin_asesoria"),
        F.col("_w.registrado_en").alias("registrado_en"),
    )


def latest_jobs_ending_in(asesoria: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The latest version of each job that ends in [start, end).

    Only jobs with some row in the period can end there, so their pairs are read
    first, with a filter that skips most of the table.  All rows of these jobs
    are then compared: a job that was restated into another period is left out,
    and one restated into this period counts.  Both steps are dealt by consultant
    and company, so the rows are shuffled once at most, and those of other pairs
    can be dropped before.  Where the session keeps ``loads_by_job``, they are
    read from there and not shuffled at all.  Jobs without a full key are left out.
    """
    ended = in_range("fin_asesoria", start, end)
    if not loads_by_job(asesoria).storageLevel.useDisk:
        touched = asesoria.where(ended).select("id_profesional", "cod_empresa")
        asesoria = asesoria.join(touched, ["id_profesional", "cod_empresa"], "left_semi")
    return latest_jobs(asesoria).where(ended).dropna(subset=list(JOB_KEY))
