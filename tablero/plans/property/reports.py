"""Rents and occupancy per property type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions.dates import as_date
from tablero.sources.tables import read_table, read_tables


def _kind() -> Column:
    """Name of a property's type, in one spelling."""
    return F.upper(F.trim("desc_tipo_propiedad"))


def rent_by_type_from(properties: DataFrame, low: int = 10_000, high: int = 15_000) -> DataFrame:
    """Per property type: properties, mean rent and area, mean rent per square metre and its band.

    Properties without an area, or with area 0, count but have no rent per
    square metre.  Properties without a type form a group of their own.
    """
    area = F.when(F.col("superficie") > 0, F.col("superficie"))
    found = properties.groupBy("id_tipo_propiedad").agg(
        F.max(_kind()).alias("tipo"),
        F.count(F.lit(1)).alias("nro_propiedades"),
        F.round(F.avg("valor_arriendo")).cast("bigint").alias("arriendo_promedio"),
        F.round(F.avg(area), 2).alias("superficie_promedio"),
        F.round(F.avg(F.col("valor_arriendo") / area)).cast("bigint").alias("arriendo_m2"),
    )
    price = F.col("arriendo_m2")
    return found.withColumn("tramo", F.when(price < low, "ECONOMICO").when(price <= high, "MEDIO").when(price > high, "ALTO"))


def rent_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Rent levels of each property type."""
    return rent_by_type_from(read_table(spark, source, "propiedad"))


def rented_property_summary_from(properties: DataFrame, rentals: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each property rented on ``as_of``, with how many of its type are rented and free.

    A rental counts from its first to its last day; one that ends before it
    starts never does.  Overlapping rentals make a property rented once, to the
    tenant of the latest.  A type without any rented property has one row with
    no property.
    """
    day = F.lit(as_date(as_of))
    open_ = rentals.where((F.col("fecini_arriendo") <= day) & (F.col("fecter_arriendo").isNull() | (F.col("fecter_arriendo") >= day)))
    tenant = open_.groupBy("nro_propiedad").agg(F.max(F.struct("fecini_arriendo", "numrut_cli")).alias("_r"))
    rented = properties.join(tenant, "nro_propiedad", "left").withColumn("_tipo", F.coalesce("id_tipo_propiedad", F.lit(-1)))
    totals = rented.groupBy("_tipo").agg(
        F.max(_kind()).alias("tipo"), F.count(F.lit(1)).alias("nro_propiedades"), F.count("_r").alias("arrendadas")
    )
    detail = rented.where(F.col("_r").isNotNull()).select("_tipo", "nro_propiedad", "_r.numrut_cli", "_r.fecini_arriendo", "valor_arriendo")
    return totals.join(detail, "_tipo", "left").select(
        F.when(F.col("_tipo") != -1, F.col("_tipo")).alias("id_tipo_propiedad"), "tipo", "nro_propiedades", "arrendadas",
        (F.col("nro_propiedades") - F.col("arrendadas")).alias("libres"),
        "nro_propiedad", "numrut_cli", "fecini_arriendo", "valor_arriendo",
    )


def rented_property_summary(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rented and free properties per type on a day, with the rented ones."""
    return rented_property_summary_from(*read_tables(spark, source, "propiedad", "arriendo_propiedad"), as_of)


def property_occupancy_by_month_from(
    properties: DataFrame, rentals: DataFrame, since: dt.date | str = dt.date(2018, 1, 1), as_of: dt.date | str | None = None
) -> DataFrame:
    """Per property type and month, the days let out of the days possible.

    Whole months count, from that of ``since`` to that of ``as_of``.  Each rental
    adds only the days after all earlier ones of its property have ended, so that
    overlaps count once.  A rental that ends before it starts adds none.
    """
    first = F.trunc(F.lit(as_date(since)), "month")
    last = F.last_day(F.lit(as_date(as_of)))
    begin, end = F.greatest("fecini_arriendo", first), F.least(F.coalesce("fecter_arriendo", last), last)
    valid = F.col("fecter_arriendo").isNull() | (F.col("fecter_arriendo") >= F.col("fecini_arriendo"))
    # At most one row per property and day, however many rentals it has.
    spans = rentals.where(valid).groupBy("nro_propiedad", begin.alias("_from")).agg(F.max(end).alias("_to")).where("_from <= _to")
    earlier = Window.partitionBy("nro_propiedad").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_from", F.greatest("_from", F.date_add(F.max("_to").over(earlier), 1))).where("_from <= _to")

    month = F.expr("interval 1 month")
    let = spans.join(properties.select("nro_propiedad", "id_tipo_propiedad"), "nro_propiedad").select(
        "id_tipo_propiedad", "_from", "_to", F.explode(F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), month)).alias("mes")
    )
    days = F.date_diff(F.least("_to", F.last_day("mes")), F.greatest("_from", "mes")) + 1
    types = properties.groupBy("id_tipo_propiedad").agg(F.count(F.lit(1)).alias("_n"))
    every = types.select("id_tipo_propiedad", F.explode(F.sequence(first, last, month)).alias("mes"), "_n", F.lit(0).alias("_days"))
    found = every.unionByName(let.select("id_tipo_propiedad", "mes", F.lit(0).cast("bigint").alias("_n"), days.alias("_days")))
    found = found.groupBy("id_tipo_propiedad", "mes").agg(F.sum("_n").alias("propiedades"), F.sum("_days").alias("dias_arrendados"))
    possible = F.col("propiedades") * F.day(F.last_day("mes"))
    return found.select(
        "id_tipo_propiedad", "mes", "propiedades", possible.alias("dias_posibles"), "dias_arrendados",
        (F.col("dias_arrendados") / possible).alias("ocupacion"),
    )


def property_occupancy_by_month(
    spark: SparkSession, source: str, since: dt.date | str = dt.date(2018, 1, 1), as_of: dt.date | str | None = None
) -> DataFrame:
    """Monthly occupancy of each property type."""
    return property_occupancy_by_month_from(*read_tables(spark, source, "propiedad", "arriendo_propiedad"), since, as_of)
