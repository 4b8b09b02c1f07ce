"""Lookups into the shared code table (``referencia``).

The code table holds one row per (dominio, codigo): code lists with a
description, an optional percentage and, for band domains, inclusive bounds.
Joins against it carry no hint: Spark knows the size of its file and broadcasts
it while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CodeTable:
    """The code table with lookup helpers."""

    def __init__(self, referencia: DataFrame):
        self._df = referencia

    def domain(self, dominio: str) -> DataFrame:
        """Rows of one domain with the description trimmed."""
        return self._df.filter(F.col("dominio") == F.lit(dominio)).select(
            "codigo",
            F.trim("descripcion").alias("descripcion"),
            "porcentaje",
            "limite_inferior",
            "limite_superior",
        )

    def describe(
        self,
        df: DataFrame,
        code: Column | str,
        dominio: str,
        *,
        description: str | None = None,
        percentage: str | None = None,
        how: str = "left",
    ) -> DataFrame:
        """Join one domain's description and/or percentage onto ``df``.

        ``how="inner"`` keeps only rows whose code exists in the domain.
        """
        code_col = F.col(code) if isinstance(code, str) else code
        tag = f"_{dominio}"
        picked = [F.col("codigo").alias(f"{tag}_codigo")]
        if description:
            picked.append(F.col("descripcion").alias(description))
        if percentage:
            picked.append(F.col("porcentaje").alias(percentage))
        lookup = self.domain(dominio).select(*picked)
        return df.join(lookup, code_col == F.col(f"{tag}_codigo"), how).drop(f"{tag}_codigo")

    def codes_where(self, dominio: str, condition: Column) -> DataFrame:
        """Codes of a domain whose row satisfies ``condition``."""
        return self.domain(dominio).filter(condition).select("codigo")

    def bands(self, dominio: str) -> DataFrame:
        """Band rows of a domain: codigo, porcentaje and inclusive bounds."""
        return self.domain(dominio).select(
            "codigo", "porcentaje", "limite_inferior", "limite_superior"
        )
