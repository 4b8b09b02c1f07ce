"""Stable second names of the stored tables, for applications that read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators.writes import publish_alias
from tablero.sources.tables import table_path

# Second name of each published table.
ALIASES = {
    "s_trabajador": "trabajador",
    "s_tickets": "tickets_concierto",
    "s_asignacion_fam": "asignacion_familiar",
    "syn_profesional": "profesional",
    "syn_empresa": "empresa",
    "syn_asesoria": "asesoria",
    "syn_ejemplar": "ejemplar",
    "syn_prestamo": "prestamo",
}


def stored_table_aliases(spark: SparkSession, source: str) -> DataFrame:
    """Publish the second names in the catalog and list the rows and columns that each shows."""
    shown = []
    for alias, table in ALIASES.items():
        rows = publish_alias(spark, alias, table_path(source, table))
        shown.append(
            rows.agg(F.count(F.lit(1)).alias("filas")).select(
                F.lit(alias).alias("alias"), F.lit(table).alias("tabla"), "filas", F.lit(len(rows.columns)).alias("columnas")
            )
        )
    return reduce(DataFrame.unionByName, shown)
