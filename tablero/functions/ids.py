"""Chilean national id (RUT) helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablero.functions import _col
from tablero.functions.numbers import group_thousands


def rut_text(number: Column | str, check: Column | str, grouped: bool = True, upper: bool = False) -> Column:
    """``12.345.678-K`` (or ``12345678-K`` ungrouped)."""
    n = _col(number)
    body = group_thousands(n) if grouped else n.cast("string")
    dv = F.upper(_col(check)) if upper else _col(check)
    return F.concat(body, F.lit("-"), dv)


def written_rut_number(written: Column | str) -> Column:
    """Number of a RUT written with or without dots and dash, as ``12.345.678-9`` or ``123456789``.

    The last digit or K is its check character; null if no number stands before it.
    """
    kept = F.regexp_replace(_col(written), "[^0-9Kk]", "")
    return kept.substr(F.lit(1), F.length(kept) - 1).try_cast("bigint")


def rut_check_digit(number: Column | str) -> Column:
    """Modulo-11 check character of a RUT number.

    Digits are weighted from the right by 2, 3, 4, 5, 6, 7, 2, 3, ...; with
    r = 11 - (sum mod 11), r = 11 gives ``0``, r = 10 gives ``K``, else r.
    """
    digits = F.split(F.reverse(F.abs(_col(number)).cast("string")), "")
    weighted = F.transform(digits, lambda d, i: d.cast("int") * (F.lit(2) + i % 6))
    total = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)
    r = F.lit(11) - total % 11
    return (
        F.when(_col(number).isNull(), F.lit(None))
        .when(r == 11, F.lit("0"))
        .when(r == 10, F.lit("K"))
        .otherwise(r.cast("string"))
    )
