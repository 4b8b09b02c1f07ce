"""Monthly pay, products and properties against results worked out by hand."""

import datetime as dt
from decimal import Decimal

from tablero.plans.payroll import monthly
from tablero.plans.property import reports as property_reports
from tablero.plans.retail import products
from tablero.sources.tables import SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def records(spark):
    h = (1, 10, 3, 2026, "H", 1000, 50, None, 20, None, None)
    rows = [h, h, (1, 11, 3, 2026, "D", None, None, None, None, 100, None), (2, None, 3, 2026, "D", None, None, None, None, 7, 3)]
    return table(spark, "haberes_descuentos", rows)


def test_branch_payroll(spark):
    found = {r["id_sucursal"]: tuple(r)[2:] for r in monthly.branch_payroll_summary_from(records(spark)).collect()}
    assert found == {10: (1, 1070, 100, 970), None: (1, 0, 10, -10)}


def test_seller_pay_counts_repeated_tickets_once(spark):
    now = dt.datetime(2026, 3, 9)
    ticket = (5, "08/03/2026", 900, 1, 1, 30, now)
    tickets = table(spark, "tickets_concierto", [ticket, ticket, (6, "08-04-2026", 900, 1, 1, 99, now)])
    (row,) = monthly.seller_monthly_pay_from(records(spark), tickets).collect()
    assert (row["numrut_t"], row["mes"], row["comision_tickets"], row["total_haberes"], row["liquido"]) == (1, dt.date(2026, 3, 1), 30, 1100, 1000)


def test_product_stock(spark):
    rows = [(1, "Zapato ", "i", Decimal("2.50"), 1000, 101), (2, "BOTA", "I", None, 1000, 9), (3, "Zapato", "N", None, 1, 1), (4, "bota", "I", Decimal(1), 5, None)]
    found = [tuple(r)[3:] for r in products.product_stock_from(table(spark, "producto", rows), 100).orderBy("codproducto").collect()]
    assert found == [
        ("US$2,50", 250, 1000, 101, "OFERTA", 900),
        (None, None, 1000, 9, "REPONER", None),
        ("US$1,00", 100, 5, None, "SIN DATO", None),
    ]


def test_properties(spark):
    rows = [(1, 1, "Casa ", "x", Decimal(10), 100_000), (2, 1, "CASA", "x", Decimal(0), 300_000), (3, None, None, "x", None, 5), (4, 2, "Loft", "x", Decimal(1), 9)]
    properties = table(spark, "propiedad", rows)
    found = {r["id_tipo_propiedad"]: (r["tipo"], r["nro_propiedades"], r["arriendo_promedio"], r["arriendo_m2"], r["tramo"]) for r in property_reports.rent_by_type_from(properties).collect()}
    assert found == {1: ("CASA", 2, 200_000, 10_000, "MEDIO"), None: (None, 1, 5, None, None), 2: ("LOFT", 1, 9, 9, "ECONOMICO")}
    day = dt.date(2026, 6, 30)
    rentals = [(1, 7, day, day), (1, 8, dt.date(2026, 1, 1), None), (2, 7, dt.date(2026, 7, 1), None), (3, 9, dt.date(2026, 6, 1), None), (4, 9, day, dt.date(2026, 6, 1))]
    summary = property_reports.rented_property_summary_from(properties, table(spark, "arriendo_propiedad", rentals), day).collect()
    assert {(r["id_tipo_propiedad"], r["arrendadas"], r["libres"], r["nro_propiedad"], r["numrut_cli"]) for r in summary} == {(1, 1, 1, 1, 7), (None, 1, 0, 3, 9), (2, 0, 1, None, None)}


def test_occupancy_counts_each_day_once(spark):
    """Against a count of single days, with overlaps, repeats, open ends and a rental that never began."""
    d = dt.date
    properties = table(spark, "propiedad", [(i, kind, None, "x", None, 1) for i, kind in ((1, 1), (2, 1), (3, None))])
    spans = [(1, d(2025, 12, 20), d(2026, 1, 10)), (1, d(2026, 1, 5), d(2026, 1, 7)), (1, d(2026, 1, 5), d(2026, 2, 3)),
             (2, d(2026, 1, 9), d(2026, 1, 1)), (2, d(2026, 2, 27), None), (9, d(2026, 1, 1), None)]
    rentals = table(spark, "arriendo_propiedad", [(n, 5, a, b) for n, a, b in spans + spans[:1]])
    found = property_reports.property_occupancy_by_month_from(properties, rentals, d(2026, 1, 15), d(2026, 3, 2)).collect()
    kinds, days = {1: 1, 2: 1, 3: None}, set()
    for n, a, b in spans:
        days |= {(n, a + dt.timedelta(k)) for k in range(((b or d(2026, 3, 31)) - a).days + 1)}
    expected = {(k, d(2026, m, 1)): sum(kinds.get(n, 0) == k and (x.year, x.month) == (2026, m) for n, x in days) for k in (1, None) for m in (1, 2, 3)}
    assert {(r["id_tipo_propiedad"], r["mes"]): r["dias_arrendados"] for r in found} == expected
    assert {(r["propiedades"], r["dias_posibles"]) for r in found if r["mes"].month == 2} == {(2, 56), (1, 28)}


def test_reports_read_the_tables(spark, odd):
    """The declared schemas fit the files, and every type and month is reported."""
    assert monthly.branch_payroll_summary(spark, odd).count() > 0
    assert monthly.seller_monthly_pay(spark, odd).count() > 0
    assert products.product_stock(spark, odd).count() > 0
    types = property_reports.rent_by_type(spark, odd).count()
    summary = property_reports.rented_property_summary(spark, odd, "2026-06-30")
    assert summary.select("id_tipo_propiedad").distinct().count() == types > 1
