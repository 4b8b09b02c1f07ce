"""Exact rounding and number formatting for peso amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablero.functions import _col

MONEY = "decimal(38,10)"


def exact(col: Column | str, dtype: str = MONEY) -> Column:
    """Cast to an exact decimal before arithmetic."""
    return _col(col).cast(dtype)


def round_to_long(col: Column | str) -> Column:
    """Round an exact value half away from zero to a whole number."""
    return F.round(_col(col), 0).cast("bigint")


def ratio_round(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """round(num / den, scale) half away from zero, exactly.

    ``(2|num| 10^scale + |den|) div (2|den|)`` is integral division of exact
    decimals, so a mean or a share never suffers a second rounding of an
    already rounded quotient.  A zero denominator gives null.
    """
    # 18 integer digits and 10 decimals leave room for the lift below
    # without Spark trimming decimals to fit 38 digits.
    n = _col(num).cast("decimal(28,10)")
    d = _col(den).cast("decimal(28,10)")
    lifted = F.abs(n) * F.lit(Decimal(2 * 10**scale)) + F.abs(d)
    whole = F.call_function("div", lifted, F.abs(d) * 2)
    signed = whole * F.signum(n).cast("bigint") * F.signum(d).cast("bigint")
    value = signed.cast("decimal(38,0)") / F.lit(10**scale) if scale else signed
    return F.when(d != 0, value)


def ratio_round_to_long(num: Column | str, den: Column | str) -> Column:
    """round(num / den) half away from zero as a whole number (null when den is 0)."""
    return ratio_round(num, den, 0).cast("bigint")


def group_thousands(col: Column | str, sep: str = ".") -> Column:
    """Whole number with ``sep`` between groups of three digits (sign kept)."""
    formatted = F.format_number(_col(col).cast("decimal(38,0)"), 0)
    return F.translate(formatted, ",", sep)


def peso_text(col: Column | str) -> Column:
    """``$1.234.567``; negative values as ``-$1.234``; null stays null."""
    c = _col(col).cast("decimal(38,0)")
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit("$"), group_thousands(F.abs(c)))


def decimal_text(col: Column | str, scale: int = 2) -> Column:
    """``1.234,50``: dots between groups of three digits and a decimal comma, rounded half away from zero; null stays null."""
    formatted = F.format_number(F.round(_col(col).cast("decimal(38,10)"), scale), scale)
    return F.translate(formatted, ",.", ".,")


def digit_count(col: Column | str) -> Column:
    """Number of decimal digits of the integer part of the absolute value."""
    return F.length(F.abs(_col(col).cast("decimal(38,0)")).cast("string"))
