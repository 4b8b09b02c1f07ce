"""Monthly pay of sellers and branches, from earnings and deduction records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import month_start, parse_day_first
from tablero.sources.tables import read_tables

_EARNINGS = ("sueldo_base", "comision", "colacion", "movilizacion")
_DEDUCTIONS = ("prevision", "salud")


def pay_by_month(records: DataFrame) -> DataFrame:
    """One row per worker and month: earnings and deductions side by side, missing amounts as 0.

    A worker and month has at most one record of each kind apart from exact
    repeats, so the largest amount is the record's own.  The branch is that of
    the earnings record, or of the deductions where there are no earnings.  Rows
    are dealt by worker, so joins on the worker need no further shuffle.
    """
    branch = lambda kind: F.max(F.when(F.col("tipo_registro") == kind, F.col("id_sucursal")))
    return records.repartition("numrut_t").groupBy("numrut_t", F.make_date("anno_proceso", "mes_proceso", F.lit(1)).alias("mes")).agg(
        F.when(F.max((F.col("tipo_registro") == "H")), branch("H")).otherwise(branch("D")).alias("id_sucursal"),
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in (*_EARNINGS, *_DEDUCTIONS)),
    )


def branch_payroll_summary_from(records: DataFrame) -> DataFrame:
    """Per branch and month: workers with a record, total earnings, deductions and net pay."""
    haberes = sum((F.col(c) for c in _EARNINGS), F.lit(0))
    descuentos = sum((F.col(c) for c in _DEDUCTIONS), F.lit(0))
    return (
        pay_by_month(records)
        .groupBy("id_sucursal", "mes")
        .agg(F.count(F.lit(1)).alias("nro_empleados"), F.sum(haberes).alias("total_haberes"), F.sum(descuentos).alias("total_descuentos"))
        .withColumn("liquido", F.col("total_haberes") - F.col("total_descuentos"))
    )


def branch_payroll_summary(spark: SparkSession, source: str) -> DataFrame:
    """What each branch pays and withholds each month; records without a branch form a group of their own."""
    return branch_payroll_summary_from(*read_tables(spark, source, "haberes_descuentos"))


def seller_monthly_pay_from(records: DataFrame, tickets: DataFrame) -> DataFrame:
    """Pay of every worker who sold tickets, for each month with a record.

    Ticket commissions of the month are added to the recorded earnings.  They are
    joined as one map of months per seller, as pay is dealt by worker.
    """
    sold = (
        tickets.dropDuplicates(["nro_ticket"])
        .groupBy("numrut_t", month_start(parse_day_first("fecha_ticket")).alias("mes"))
        .agg(F.sum(F.coalesce("valor_comision", F.lit(0))).alias("comision_tickets"))
    )
    months = F.map_from_entries(F.collect_list(F.when(F.col("mes").isNotNull(), F.struct("mes", "comision_tickets"))))
    sold = sold.groupBy("numrut_t").agg(months.alias("_sold"))
    sellers = tickets.select("numrut_t").distinct()
    paid = pay_by_month(records).join(sellers, "numrut_t", "left_semi").join(sold, "numrut_t", "left")
    paid = paid.withColumn("comision_tickets", F.coalesce(F.try_element_at("_sold", F.col("mes")), F.lit(0)))
    haberes = sum((F.col(c) for c in (*_EARNINGS, "comision_tickets")), F.lit(0))
    paid = paid.withColumn("total_haberes", haberes).withColumn("total_descuentos", F.col("prevision") + F.col("salud"))
    return paid.select(
        "numrut_t", "mes", *_EARNINGS, "comision_tickets", *_DEDUCTIONS, "total_haberes", "total_descuentos",
        (F.col("total_haberes") - F.col("total_descuentos")).alias("liquido"),
    )


def seller_monthly_pay(spark: SparkSession, source: str) -> DataFrame:
    """Monthly earnings, deductions and net pay of ticket sellers."""
    return seller_monthly_pay_from(*read_tables(spark, source, "haberes_descuentos", "tickets_concierto"))
