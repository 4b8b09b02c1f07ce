"""Loading and maintaining the consulting job table.

``ingest_consulting_jobs`` turns raw job loads into one clean row per job key
and quarantines bad winners; ``surrogate_key_jobs`` numbers the clean rows
gap-free and appends them to the keyed job table; ``company_period_lookup``
reads a copy clustered by company and end date so date-range filters skip
row groups; ``supervision_chain`` walks the consultants' supervisor links.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import DEFAULT_AS_OF, as_date
from tablero.operators.dedup import JOB_KEY, latest_jobs
from tablero.operators.numbering import number_rows
from tablero.operators.writes import TableStore
from tablero.session import ensure_checkpoint_dir
from tablero.sources.tables import read_table, source_version

JOB_COLUMNS = ("id_profesional", "cod_empresa", "honorario", "inicio_asesoria", "fin_asesoria", "registrado_en")


def job_problems(asesoria: DataFrame, profesional: DataFrame, empresa: DataFrame) -> DataFrame:
    """Winning row per job key with ``motivo``: the first reason it is bad, or null."""
    winners = latest_jobs(asesoria)
    people = profesional.select("id_profesional", F.lit(True).alias("_p")).dropDuplicates(["id_profesional"])
    companies = empresa.select("cod_empresa", F.lit(True).alias("_e")).dropDuplicates(["cod_empresa"])
    tagged = winners.join(people, "id_profesional", "left").join(companies, "cod_empresa", "left")
    fee = F.col("honorario")
    reason = (
        F.when(fee.isNull(), F.lit("honorario nulo"))
        .when(fee < 0, F.lit("honorario negativo"))
        .when(F.col("fin_asesoria") < F.col("inicio_asesoria"), F.lit("fin antes de inicio"))
        .when(F.col("_p").isNull(), F.lit("profesional desconocido"))
        .when(F.col("_e").isNull(), F.lit("empresa desconocida"))
    )
    return tagged.select(*JOB_COLUMNS, reason.alias("motivo"))


CLEAN_JOBS = "asesoria_limpia"


def ingest_consulting_jobs(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Load raw jobs into the clean job table, quarantining bad winners.

    The tagged winners are written once as a staging version; the quarantine
    table and then the clean table are published from it.  Each publication
    becomes visible only when its commit marker is created, so a stop at any
    point leaves the previous clean table current, and a rerun rebuilds the
    same table from the same input.
    """
    store = store or TableStore.for_source(spark, source)
    tagged = job_problems(
        read_table(spark, source, "asesoria"), read_table(spark, source, "profesional"), read_table(spark, source, "empresa")
    )
    staged = store.read("asesoria_staging", store.publish(tagged, "asesoria_staging", label="stage"))
    store.publish(staged.filter(F.col("motivo").isNotNull()), "asesoria_cuarentena")
    clean = staged.filter(F.col("motivo").isNull()).select(*JOB_COLUMNS)
    return store.read(CLEAN_JOBS, store.publish(clean, CLEAN_JOBS))


# --------------------------------------------------------------------------
# surrogate_key_jobs

KEY_ORDER = ("inicio_asesoria", "id_profesional", "cod_empresa")
KEYED_JOBS = "asesoria_con_clave"


def surrogate_keys(clean: DataFrame, start: int = 1, step: int = 1, stored_max: int | None = None) -> DataFrame:
    """Gap-free ``id_asesoria`` in (start date, consultant, company) order."""
    first = start if stored_max is None else stored_max + step
    keyed = number_rows(clean, [F.col(c).asc() for c in KEY_ORDER], "id_asesoria", start=first, step=step)
    return keyed.select("id_asesoria", "id_profesional", "cod_empresa", "inicio_asesoria", "fin_asesoria", "honorario")


def surrogate_key_jobs(spark, source, start: int = 1, step: int = 1, stored_max: int | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Load the jobs, give those without a key the next ones, and return all clean jobs with their keys.

    The keyed job table only grows: each load appends the jobs that have no key
    yet, numbered on from the last stored key, and a key once given stays with
    its job.  Jobs restated since show their new values.  ``stored_max`` is the
    last key of an earlier table that this one continues; each choice of
    parameters has a table of its own.
    """
    store = store or TableStore.for_source(spark, source)
    clean = ingest_consulting_jobs(spark, source, store)
    table = f"{KEYED_JOBS}/{start}-{step}-{'none' if stored_max is None else stored_max}"
    version = source_version(spark, source, "asesoria", "profesional", "empresa")
    if store.committed_path(table, version) is None:
        new, last = clean, stored_max
        if store.current_parts(table):
            stored = store.read(table)
            new = clean.join(stored.select(*JOB_KEY), list(JOB_KEY), "left_anti")
            found = stored.agg((F.max if step > 0 else F.min)("id_asesoria")).first()[0]
            last = stored_max if found is None else found
        store.append(surrogate_keys(new, start, step, last), table, label=version)
    keys = store.read(table).select("id_asesoria", *JOB_KEY)
    return clean.join(keys, list(JOB_KEY)).select("id_asesoria", *JOB_KEY, "fin_asesoria", "honorario")


# --------------------------------------------------------------------------
# company_period_lookup

CLUSTERED_JOBS = "asesoria_por_empresa"


def clustered_jobs(asesoria: DataFrame, partitions: int | None = None) -> DataFrame:
    """Jobs range-partitioned and sorted by (company, end date).

    Each output file then covers a narrow band of companies and dates, so
    Parquet row-group statistics let a company and date-range filter skip
    most of the table.  End dates stay ``DateType`` for the statistics to
    apply.  A large client spans several files rather than one.
    """
    n = partitions or int(asesoria.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("cod_empresa"), F.col("fin_asesoria")]
    return asesoria.repartitionByRange(n, *order).sortWithinPartitions(*order)


def company_period_lookup(spark, source, company: int = 1, date_from: dt.date | None = None,
                          date_to: dt.date | None = None, store: TableStore | None = None) -> DataFrame:
    """Jobs of one company ending in [date_from, date_to), read from the clustered copy."""
    last_year = DEFAULT_AS_OF.year - 1
    date_from = as_date(date_from or dt.date(last_year, 1, 1))
    date_to = as_date(date_to or dt.date(last_year + 1, 1, 1))
    store = store or TableStore.for_source(spark, source)
    layout = f"layout-{source_version(spark, source, 'asesoria')}"
    path = store.committed_path(CLUSTERED_JOBS, layout)
    if path is None:
        path = store.publish(clustered_jobs(read_table(spark, source, "asesoria")), CLUSTERED_JOBS, label=layout)
    jobs = store.read(CLUSTERED_JOBS, path)
    hit = (
        (F.col("cod_empresa") == F.lit(company))
        & (F.col("fin_asesoria") >= F.lit(date_from))
        & (F.col("fin_asesoria") < F.lit(date_to))
    )
    return jobs.filter(hit).select(*JOB_COLUMNS)


# --------------------------------------------------------------------------
# supervision_chain


def supervisor_edges(profesional: DataFrame) -> DataFrame:
    """(id_profesional, parent): the supervisor with the smallest id among those sharing the run."""
    owners = profesional.groupBy("numrun_prof").agg(F.min("id_profesional").alias("parent"))
    nodes = profesional.select("id_profesional", "numrun_sup")
    edges = nodes.join(owners, nodes.numrun_sup == owners.numrun_prof, "left")
    return edges.select("id_profesional", "parent")


def supervision_chain_from(profesional: DataFrame) -> DataFrame:
    """Top of each consultant's chain, levels above it, and whether the chain loops.

    Pointer doubling: every round joins each row's current ancestor to that
    ancestor's own ancestor, so a chain of length L is resolved in about
    log2(L) rounds.  Rows whose ancestor has no supervisor are finished.
    When a round finishes no new row, every unfinished row lies on or leads
    into a cycle.  Each round is checkpointed to cut the lineage.
    """
    spark = profesional.sparkSession
    ensure_checkpoint_dir(spark)
    edges = supervisor_edges(profesional)
    # state: node, anc (current ancestor), dist (edges to anc), done (anc is a root)
    state = edges.select(
        "id_profesional",
        F.coalesce("parent", "id_profesional").alias("anc"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.col("parent").isNull().alias("done"),
    )
    has_parent = edges.select(F.col("id_profesional").alias("anc"), F.col("parent").isNull().alias("_root"))
    state = state.join(has_parent, "anc", "left").select(
        "id_profesional", "anc", "dist", (F.col("done") | F.col("_root")).alias("done")
    ).checkpoint()
    finished = state.filter("done").count()
    while True:
        hop = state.select(
            F.col("id_profesional").alias("anc"), F.col("anc").alias("_anc2"),
            F.col("dist").alias("_d2"), F.col("done").alias("_done2"),
        )
        # Finished rows stay as they are: most of them share a few ancestors.
        moved = state.where("not done").join(hop, "anc", "left").select(
            "id_profesional", F.col("_anc2").alias("anc"), (F.col("dist") + F.col("_d2")).alias("dist"), F.col("_done2").alias("done")
        )
        nxt = state.where("done").unionByName(moved).checkpoint()
        now = nxt.filter("done").count()
        state = nxt
        if now == finished:
            break
        finished = now
    return state.select(
        "id_profesional",
        F.when(F.col("done"), F.col("anc")).alias("raiz_id_profesional"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("nivel"),
        (~F.col("done")).alias("en_ciclo"),
    )


def supervision_chain(spark, source) -> DataFrame:
    """Supervision chain summary per consultant."""
    return supervision_chain_from(read_table(spark, source, "profesional"))
