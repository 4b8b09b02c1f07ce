"""Catalog names: read by other sessions, and current after a table is replaced."""

import datetime as dt
from decimal import Decimal

from tablero.operators.codes import CodeTable
from tablero.operators.writes import publish_alias
from tablero.plans import aliases
from tablero.plans.consulting import reports as consulting
from tablero.sources.tables import SCHEMAS, read_table


def test_every_alias_shows_its_table(spark, odd):
    for _ in range(2):
        found = {r["alias"]: (r["tabla"], r["filas"], r["columnas"]) for r in aliases.stored_table_aliases(spark, odd).collect()}
    assert found == {a: (t, read_table(spark, odd, t).count(), len(SCHEMAS[t])) for a, t in aliases.ALIASES.items()}
    assert spark.newSession().table("SYN_Empresa").count() == found["syn_empresa"][1]


def test_alias_follows_a_replaced_table(spark, tmp_path):
    path = f"{tmp_path}/rows"
    spark.range(3).write.parquet(path)
    publish_alias(spark, "rows_by_name", path)
    spark.range(5).write.mode("overwrite").parquet(path)
    assert spark.newSession().table("rows_by_name").count() == 5


def test_company_tiers_are_read_by_another_session(spark, odd):
    n = consulting.company_tiers(spark, odd).count()
    assert spark.newSession().table("empresas_por_tramo").count() == n > 0


def test_monthly_allocation(spark):
    day, now = dt.date(2026, 3, 9), dt.datetime(2026, 4, 1)
    jobs = [(1, 1, Decimal(1000), day, day, now), (1, 2, None, day, day, now), (1, 3, Decimal(5), day, None, now)]
    person = (1, 1, "1", "Soto", None, "Ana", 1, 4, 1, 1, 2000, None, 1, 1, 2, None)
    codes = [("tipo_contrato", 2, "x", Decimal(10), None, None), ("profesion", 4, "y", Decimal("2.50"), None, None)]
    tables = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (("asesoria", jobs), ("profesional", [person]), ("referencia", codes))]
    (row,) = consulting.monthly_allocation_detail_from(*tables[:2], CodeTable(tables[2])).collect()
    assert tuple(row)[4:] == (2, 1000, 120_000, 100, 50, 120_150)
