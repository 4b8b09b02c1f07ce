"""Loading text into a table with declared types, sizes, required columns and defaults.

A database converts what is inserted to the columns' types, fills in defaults
and refuses rows that do not fit.  Here the rows that fit are stored with the
declared types, and the others are set aside with the column and the reason;
nothing is cut and no load fails because of one bad row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.functions.dates import parse_day_first
from tablero.operators.writes import TableStore

MISSING, UNREADABLE, TOO_LONG = "falta", "ilegible", "largo"


@dataclass(frozen=True)
class Target:
    """A declared column.

    ``kind`` is a Spark type: string, binary, date or a number.  ``size`` limits
    the characters of text or the digits before a number's decimal point.
    ``default`` stands for a column that the load leaves out.
    """

    name: str
    kind: str
    size: int | None = None
    required: bool = False
    default: object = None


def _converted(text: Column, kind: str) -> Column:
    """Text in the type ``kind``: dates are day-first, numbers are rounded half away from zero; null if unreadable."""
    if kind in ("string", "binary"):
        return text.cast(kind)
    if kind == "date":
        return parse_day_first(text)
    scale = int(kind.rstrip(")").rpartition(",")[2]) if "," in kind else 0
    return F.round(text.try_cast("decimal(38,10)"), scale)


def conform(lines: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """``lines`` with the declared columns in their types, and ``problemas``: column and reason of all that does not fit.

    Columns that ``lines`` lacks take their default, or null.  A null stays null
    and is a problem only where a value is required.
    """
    columns, problems = [], []
    for target in targets:
        if target.name not in lines.columns:
            value = F.lit(target.default).cast(target.kind)
            columns.append(value.alias(target.name))
            if target.required and target.default is None:
                problems.append(F.struct(F.lit(target.name).alias("columna"), F.lit(MISSING).alias("motivo")))
            continue
        text = F.col(target.name).cast("string")
        value = _converted(text, target.kind)
        reason = F.when(text.isNotNull() & value.isNull(), UNREADABLE)
        if target.required:
            reason = F.when(text.isNull(), MISSING).when(value.isNull(), UNREADABLE)
        if target.size is not None:
            too_long = F.length(text) > target.size if target.kind == "string" else F.abs(value) >= F.lit(10**target.size).cast("decimal(38,0)")
            reason = reason.when(too_long, TOO_LONG)
        if target.kind not in ("string", "binary", "date"):
            typed = value.try_cast(target.kind)  # a number beyond its type does not fit either
            reason = reason.when(value.isNotNull() & typed.isNull(), TOO_LONG)
            value = typed
        columns.append(value.alias(target.name))
        problems.append(F.struct(F.lit(target.name).alias("columna"), reason.alias("motivo")))
    found = F.filter(F.array(*problems), lambda p: p["motivo"].isNotNull())
    return lines.select(*columns, found.alias("problemas"), F.struct(*lines.columns).alias("linea"))


def load_typed(lines: DataFrame, targets: Sequence[Target], store: TableStore, name: str) -> DataFrame:
    """Store the lines that fit as table ``name``, the others as they came under ``<name>_rechazos``, and read the table."""
    checked = conform(lines, targets)
    bad = F.size("problemas") > 0
    store.publish(checked.where(bad).select("linea.*", "problemas"), f"{name}_rechazos")
    return store.read(name, store.publish(checked.where(~bad).select(*(t.name for t in targets)), name))
