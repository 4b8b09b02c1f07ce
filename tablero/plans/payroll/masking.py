"""Copies of the payroll and ticket tables that show nobody's identity but can still be joined.

Ids become pseudonyms by a keyed hash (HMAC-SHA-256).  Without the secret nobody
can compute the pseudonym of an id, so trying all ids leads nowhere.  Rows are
stored in the order of their pseudonyms, as the order of the ids would tell
them apart too.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators.writes import TableStore
from tablero.sources.tables import read_table

MASKED = "planilla_anonima"

# Per table: columns with a person's id, and columns that are left out.
PEOPLE = {
    "trabajador": (("numrut",), ("dvrut", "appaterno", "apmaterno", "nombre", "direccion", "fonofijo", "fecnac")),
    "tickets_concierto": (("numrut_t", "id_cliente"), ()),
    "est_civil": (("numrut_t",), ()),
    "asignacion_familiar": (("numrut_t", "numrut_carga"), ("dvrut_carga", "appaterno_carga", "apmaterno_carga", "nombre_carga")),
    "haberes_descuentos": (("numrut_t",), ()),
}


def pseudonym(person: str, secret: str) -> Column:
    """HMAC-SHA-256 of an id under ``secret``, in hexadecimal; null for a null id."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pad = lambda value: F.lit(bytearray(b ^ value for b in key))
    inner = F.sha2(F.concat(pad(0x36), F.col(person).cast("string").cast("binary")), 256)
    return F.sha2(F.concat(pad(0x5C), F.unhex(inner)), 256)


def masked(rows: DataFrame, name: str, secret: str) -> DataFrame:
    """``rows`` of table ``name`` with pseudonyms for ids and without names, addresses and phone numbers."""
    ids, dropped = PEOPLE[name]
    columns = [pseudonym(c, secret).alias(c) if c in ids else F.col(c) for c in rows.columns if c not in dropped]
    if "fecnac" in dropped:
        columns.append(F.year("fecnac").alias("anio_nacimiento"))
    copy = rows.select(*columns)
    order = [*ids, *(c for c in copy.columns if c not in ids)]
    return copy.repartitionByRange(*order).sortWithinPartitions(*order)


def masked_payroll_copy(spark: SparkSession, source: str, secret: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Store the masked tables together, and count each worker's rows from them alone.

    The same ``secret`` gives the same pseudonyms again; without one, a new one
    is drawn and forgotten, so that later copies can't be joined to these.
    """
    secret = secret or secrets.token_hex(32)
    store = store or TableStore.for_source(spark, source)
    with store.group(MASKED) as folder:
        for name in PEOPLE:
            masked(read_table(spark, source, name), name, secret).write.parquet(f"{folder}/{name}")
    copy = lambda name: spark.read.parquet(f"{folder}/{name}")
    people = copy("trabajador").select(F.col("numrut").alias("persona"), "anio_nacimiento", "sueldo_base", "id_sucursal")
    counted = {"tickets": "tickets_concierto", "estados": "est_civil", "cargas": "asignacion_familiar", "registros": "haberes_descuentos"}
    for column, name in counted.items():
        rows = copy(name).groupBy(F.col("numrut_t").alias("persona")).agg(F.count(F.lit(1)).alias(column))
        people = people.join(rows, "persona", "left")
    return people.fillna(0, list(counted))
