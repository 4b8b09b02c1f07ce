"""Publishes all tables as one snapshot in which every reference has its parent.

A row whose reference has no parent can't be loaded into a database that
enforces the relations, and neither can the rows that need it, and so on.  The
snapshot is the largest set of rows whose references all hold.  Tables are
settled in an order in which parents come first.  References within one table
are settled by rounds, each of which drops the rows that lost their parent in
the round before; rows that need each other in a loop stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.operators.writes import TableStore
from tablero.plans.quality.rules import FOREIGN_KEYS
from tablero.session import ensure_checkpoint_dir
from tablero.sources.tables import SCHEMAS, read_table

SNAPSHOT = "instantanea"
KEPT, ORPHAN, DRAGGED = "publicada", "huerfana", "arrastrada"

RELATIONS = FOREIGN_KEYS + (
    ("haberes_descuentos", ("numrut_t",), "trabajador", ("numrut",), None),
    ("arriendo_propiedad", ("nro_propiedad",), "propiedad", ("nro_propiedad",), None),
    ("arriendo_propiedad", ("numrut_cli",), "cliente", ("numrut",), None),
)
# Every table after those that it refers to.
ORDER = (
    "referencia", "cliente", "ejemplar", "propiedad", "empresa", "profesional", "trabajador", "asesoria", "tickets_concierto",
    "est_civil", "asignacion_familiar", "haberes_descuentos", "prestamo", "arriendo_propiedad",
)


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Judged rows of a table as written."""
    text = lambda column: T.StructField(column, T.StringType())
    return spark.read.schema(T.StructType([*SCHEMAS[name].fields, text("relacion"), text("situacion")])).parquet(f"{folder}/{name}")


def _live_values(rows: DataFrame, child: str, parent: str) -> DataFrame:
    """Values of ``parent`` that some row keeps, if rows need the one that their ``child`` names."""
    ensure_checkpoint_dir(rows.sparkSession)
    links = rows.select(F.col(parent).alias("value"), F.col(child).alias("needs")).distinct().checkpoint()
    live = links.select("value").distinct()
    count = live.count()
    while True:
        held = links.join(live.withColumnRenamed("value", "needs"), "needs", "left_semi").select("value")
        live = held.unionByName(links.where("needs is null").select("value")).distinct().checkpoint()
        if (now := live.count()) == count:
            return live
        count = now


def judged(rows: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of table ``name`` with ``situacion`` and, for those that can't stay, the ``relacion`` that failed.

    ``parents`` has the judged rows of the tables that it refers to.
    """
    columns, missing, lost = rows.columns, [], []
    own = sorted((r for r in RELATIONS if r[0] == name), key=lambda r: r[2] == name)  # those within the table last
    for k, (_, child, parent, keys, domain) in enumerate(own):
        if parent == name:
            failed = F.coalesce(*missing, *lost) if missing else F.lit(None)
            live = _live_values(rows.where(failed.isNull()), child[0], keys[0]).select(F.col("value").alias(keys[0]), F.lit(True).alias("_stays"))
            known = rows.select(keys[0]).distinct().join(live, keys[0], "left").withColumn("_live", F.col("_stays").isNotNull())
        else:
            known = parents[parent] if domain is None else parents[parent].where(F.col("dominio") == domain)
            known = known.groupBy(*keys).agg(F.max(F.col("situacion") == KEPT).alias("_live"))
        known = known.select(*(F.col(c).alias(f"_{k}_{c}") for c in keys), F.col("_live").alias(f"_live{k}"))
        same, filled = F.lit(True), F.lit(True)
        for a, b in zip(child, keys):
            same, filled = same & (F.col(a) == F.col(f"_{k}_{b}")), filled & F.col(a).isNotNull()
        rows = rows.join(known, same, "left")
        label = F.lit(f"{name}.{','.join(child)}>{parent}")
        missing.append(F.when(filled & F.col(f"_live{k}").isNull(), label))
        lost.append(F.when(filled & ~F.col(f"_live{k}"), label))
    orphan, dragged = (F.coalesce(*x) if x else F.lit(None).cast("string") for x in (missing, lost))
    state = F.when(orphan.isNotNull(), ORPHAN).when(dragged.isNotNull(), DRAGGED).otherwise(KEPT)
    return rows.select(*columns, F.coalesce(orphan, dragged).alias("relacion"), state.alias("situacion"))


def consistent_snapshot(spark: SparkSession, source: str, store: TableStore | None = None) -> DataFrame:
    """Store the snapshot and count, per table, the rows that stay, lack a parent, or go with one that does.

    All tables are written before one commit shows them, so readers never see
    tables of two snapshots.  Removed rows are kept beside the others with the
    relation that failed.
    """
    store = store or TableStore.for_source(spark, source)
    with store.group(SNAPSHOT) as folder:
        written: dict[str, DataFrame] = {}
        for name in ORDER:
            judged(read_table(spark, source, name), name, written).write.partitionBy("situacion").parquet(f"{folder}/{name}")
            written[name] = _stored(spark, folder, name)
    summary = None
    for name, rows in written.items():
        state = lambda value: F.count_if(F.col("situacion") == value)
        counts = rows.agg(F.count(F.lit(1)).alias("filas"), state(ORPHAN).alias("huerfanas"), state(DRAGGED).alias("arrastradas"), state(KEPT).alias("publicadas"))
        counts = counts.select(F.lit(name).alias("tabla"), "*")
        summary = counts if summary is None else summary.unionByName(counts)
    return summary


def read_snapshot(store: TableStore, name: str) -> DataFrame:
    """A table of the snapshot published last."""
    rows = _stored(store.spark, store.current_parts(SNAPSHOT)[-1], name)
    return rows.where(F.col("situacion") == KEPT).drop("relacion", "situacion")
