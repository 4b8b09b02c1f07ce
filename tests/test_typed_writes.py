"""Loading text into declared types.  All lines are made up for the tests."""

import datetime as dt
from decimal import Decimal

from tablero.functions.numbers import decimal_text
from tablero.operators.typed_writes import Target, conform, load_typed
from tablero.operators.writes import TableStore

TARGETS = (
    Target("code", "int", 3, required=True),
    Target("name", "string", 4, required=True),
    Target("price", "decimal(6,1)"),
    Target("since", "date"),
    Target("state", "string", default="new"),
    Target("note", "string"),
    Target("photo", "binary", default=""),
)


def test_lines(spark, tmp_path):
    lines = [
        ("7", "ab\n ", "2.25", "05032024"),
        ("-999.5", "", None, None),
        ("999.4", "ñandú"[:4], "-0.05", "05-03-2024"),
        ("999.5", "a", "1", "05032024"),
        ("x", None, "1,5", "31022024"),
        (None, "abcde", "99999.95", None),
        ("1", "a", "100000", None),
    ]
    table = spark.createDataFrame(lines, "code string, name string, price string, since string")
    store = TableStore(spark, str(tmp_path))
    found = load_typed(table, TARGETS, store, "things")
    assert [(f.name, f.dataType.simpleString()) for f in found.schema] == [(t.name, t.kind) for t in TARGETS]
    day = dt.date(2024, 3, 5)
    assert {tuple(r) for r in found.collect()} == {
        (7, "ab\n ", Decimal("2.3"), day, "new", None, b""),
        (999, "ñand", Decimal("-0.1"), day, "new", None, b""),
    }
    bad = {tuple(r)[:4]: {tuple(p) for p in r["problemas"]} for r in store.read("things_rechazos").collect()}
    assert bad == {
        lines[1]: {("code", "largo")},
        lines[3]: {("code", "largo")},
        lines[4]: {("code", "ilegible"), ("name", "falta"), ("price", "ilegible"), ("since", "ilegible")},
        lines[5]: {("code", "falta"), ("name", "largo"), ("price", "largo")},
        lines[6]: {("price", "largo")},
    }


def test_required_column_left_out(spark):
    lines = spark.createDataFrame([("1",)], "code string")
    assert conform(lines, [Target("code", "int"), Target("name", "string", required=True)]).first()["problemas"] == [("name", "falta")]


def test_decimal_comma(spark):
    values = [Decimal("1234567.5"), Decimal("-0.125"), Decimal(3), None]
    rows = spark.createDataFrame([(v,) for v in values], "v decimal(12,3)").select(decimal_text("v")).collect()
    assert [r[0] for r in rows] == ["1.234.567,50", "-0,13", "3,00", None]
