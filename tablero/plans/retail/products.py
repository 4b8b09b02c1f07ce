"""Stock and offers of imported products."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.numbers import decimal_text
from tablero.sources.tables import read_table


def product_stock_from(products: DataFrame, dollar: int = 950, low: int = 10, high: int = 100, discount: Decimal = Decimal("0.10")) -> DataFrame:
    """Imported shoe products with their cost in pesos, a stock alert and an offer price.

    ``dollar`` is the price of a dollar in pesos.  Stock under ``low`` is to be
    reordered; stock over ``high`` is offered at a ``discount``.  A product
    without a dollar cost has no cost in pesos, one without a stock figure is
    reported as such.
    """
    shoes = F.upper("descripcion").rlike("ZAPAT|BOTA|BOTIN|SANDALIA|CALZADO")
    stock = F.col("totalstock")
    alert = F.when(stock.isNull(), "SIN DATO").when(stock < low, "REPONER").when(stock > high, "OFERTA").otherwise("NORMAL")
    return products.where((F.upper(F.trim("procedencia")) == "I") & shoes).select(
        "codproducto",
        F.trim("descripcion").alias("descripcion"),
        F.col("valorcompradolar").alias("costo_dolar"),
        F.concat(F.lit("US$"), decimal_text("valorcompradolar")).alias("costo_dolar_txt"),
        F.round(F.col("valorcompradolar") * dollar).cast("bigint").alias("costo_pesos"),
        "vunitario",
        "totalstock",
        alert.alias("alerta"),
        F.when(stock > high, F.round(F.col("vunitario") * F.lit(1 - discount)).cast("bigint")).alias("precio_oferta"),
    )


def product_stock(spark: SparkSession, source: str, dollar: int = 950, low: int = 10, high: int = 100) -> DataFrame:
    """Stock report of imported shoes."""
    return product_stock_from(read_table(spark, source, "producto"), dollar, low, high)
