"""Date helpers: run-date arithmetic, day-first parsing, Spanish month names."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablero.functions import _col

# Default run date of the reports.  Jobs take ``as_of`` explicitly; this value
# keeps every period filter of the shipped tables non-empty.
DEFAULT_AS_OF = _dt.date(2026, 6, 30)

# Spanish month names, January to December, as printed in reports.
SPANISH_MONTHS = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)


def as_date(value: _dt.date | str | None) -> _dt.date:
    """Normalise a run date given as a date or ISO text."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def year_bounds(year: int) -> tuple[_dt.date, _dt.date]:
    """Half-open [1 Jan, 1 Jan next year) bounds of a calendar year."""
    return _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)


def month_bounds(year: int, month: int) -> tuple[_dt.date, _dt.date]:
    """Half-open bounds of a calendar month."""
    start = _dt.date(year, month, 1)
    end = _dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def shift_months(day: _dt.date, months: int) -> _dt.date:
    """First day of the month ``months`` away from ``day``'s month."""
    index = day.year * 12 + (day.month - 1) + months
    return _dt.date(index // 12, index % 12 + 1, 1)


def in_range(col: Column | str, start: _dt.date, end: _dt.date) -> Column:
    """``start <= col < end`` with literal bounds, so Parquet can skip row groups."""
    c = _col(col)
    return (c >= F.lit(start)) & (c < F.lit(end))


def whole_years(start: Column | str, end: Column | str | _dt.date) -> Column:
    """Whole years from ``start`` to ``end``, truncated toward zero.

    Months are counted as ``months_between`` does, so a month-end start
    date reaches a full month on the next month's last day.
    """
    e = F.lit(end) if isinstance(end, _dt.date) else _col(end)
    return (F.months_between(e, _col(start)) / 12).cast("int")


def month_start(col: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(col), "month")


def parse_day_first(col: Column | str) -> Column:
    """Day-first text date read as DDMMYYYY once every non-digit is removed.

    ``05-03-2024``, ``05032024`` and ``05/032024`` all give 2024-03-05.  Text
    that leaves other than eight digits, or no real calendar date, gives null.
    """
    digits = F.regexp_replace(_col(col), r"[^0-9]", "")
    return F.when(F.length(digits) == 8, F.try_to_date(digits, "ddMMyyyy"))


def spanish_day_month(col: Column | str) -> Column:
    """``05 de Marzo``: two-digit day and the capitalised Spanish month name."""
    c = _col(col)
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.concat(F.date_format(c, "dd"), F.lit(" de "), F.element_at(names, F.month(c)))
