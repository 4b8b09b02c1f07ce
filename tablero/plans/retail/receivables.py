"""What customers owe: unpaid invoices by age, and instalments of store-card purchases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import as_date
from tablero.functions.ids import written_rut_number
from tablero.functions.numbers import exact, ratio_round_to_long, round_to_long
from tablero.operators.numbering import number_rows
from tablero.operators.writes import TableStore
from tablero.sources.tables import read_table

# Days overdue of each column, first and last; None is open.
AGES = {"por_vencer": (None, 0), "d1_30": (1, 30), "d31_60": (31, 60), "d61_90": (61, 90), "d91_mas": (91, None)}


def receivables_aging_from(factura: DataFrame, cliente: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Open invoices of each customer, with their amount by days overdue at ``as_of``.

    Invoices that are issued (``EM``) and neither paid nor credited are open.
    Those that match no customer are gathered under a null id.
    """
    as_of = as_date(as_of)
    late = F.datediff(F.lit(as_of), "f_vencimiento")
    amount = F.coalesce(F.col("total"), F.col("neto") + F.col("iva"))
    open_invoices = factura.where((F.col("estado") == "EM") & (F.col("fecha") <= F.lit(as_of)))
    sums = {"sin_vencimiento": F.when(late.isNull(), amount)}
    for name, (first, last) in AGES.items():
        inside = late.isNotNull() if first is None else late >= first
        sums[name] = F.when(inside if last is None else inside & (late <= last), amount)
    # Summed per written id first, so that a customer with many invoices joins as one row.
    per = open_invoices.groupBy(written_rut_number("rutcliente").alias("_number")).agg(
        F.count(F.lit(1)).alias("nro_facturas"), F.sum(amount).alias("total_abierto"),
        F.max(F.when(late > 0, late)).alias("max_atraso"), *(F.sum(value).alias(name) for name, value in sums.items()),
    )
    known = cliente.select("numrut").distinct()
    whole = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return per.join(known, F.col("_number") == F.col("numrut"), "left").groupBy("numrut").agg(
        whole("nro_facturas"), *(whole(name) for name in AGES), whole("sin_vencimiento"), whole("total_abierto"), F.max("max_atraso").alias("max_atraso")
    )


def receivables_aging(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Unpaid invoices of each customer by days overdue."""
    return receivables_aging_from(read_table(spark, source, "factura"), read_table(spark, source, "cliente"), as_of)


INSTALMENTS = "cuota_tarjeta"


def instalment_schedule(purchases: DataFrame, rate: Decimal = Decimal("0.05"), n: int = 10, day: int = 25) -> DataFrame:
    """The ``n`` monthly instalments of each purchase, with interest, due on ``day`` of the following months.

    ``purchases`` has ``nro_tarjeta``, ``numfactura``, ``fecha`` and ``total``.  A
    card's purchases are numbered from 1001 by date and invoice.  All
    instalments are equal and rounded, so their sum may miss the total by a few
    pesos.
    """
    if not 1 <= day <= 28:
        raise ValueError(f"day {day} is not in every month")
    # Numbered over all cards, less the card's first number: no card's purchases go to one task.
    order = [F.col("nro_tarjeta"), F.col("fecha"), F.col("numfactura")]
    numbered = number_rows(purchases.select("nro_tarjeta", "numfactura", "fecha", "total"), order, "_place")
    first = numbered.groupBy("nro_tarjeta").agg(F.min("_place").alias("_first"))
    owed = round_to_long(exact("total") * (1 + rate))
    rows = numbered.join(first, "nro_tarjeta").withColumn("nro_cuota", F.explode(F.sequence(F.lit(1), F.lit(n))))
    return rows.select(
        "nro_tarjeta",
        (F.col("_place") - F.col("_first") + 1001).alias("nro_transaccion"),
        "nro_cuota",
        "numfactura",
        F.date_add(F.add_months(F.trunc("fecha", "month"), F.col("nro_cuota")), day - 1).alias("fecha_venc_cuota"),
        ratio_round_to_long(owed, F.lit(n)).alias("valor_cuota"),
        F.lit(None).cast("date").alias("fecha_pago"),
        F.lit(None).cast("bigint").alias("monto_pagado"),
    )


def store_instalments(purchases: DataFrame, store: TableStore, rate: Decimal = Decimal("0.05"), n: int = 10, day: int = 25) -> DataFrame:
    """Store the instalment table, replacing an earlier run, and read it back."""
    return store.read(INSTALMENTS, store.publish(instalment_schedule(purchases, rate, n, day), INSTALMENTS))
