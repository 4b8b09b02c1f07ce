"""Text helpers: name joining, word capitalisation, e-mail domains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablero.functions import _col

# A word is a run of letters or digits; everything else separates words.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"

NO_EMAIL = "Correo no registrado"


def join_words(*parts: Column | str, sep: str = " ") -> Column:
    """Trim each part and join the non-empty ones with single separators."""
    cleaned = [F.nullif(F.trim(_col(p)), F.lit("")) for p in parts]
    return F.concat_ws(sep, *cleaned)


def capitalize_words(col: Column | str) -> Column:
    """Lower-case the text, then upper-case the first character of every word.

    Spark's ``initcap`` only splits on blanks; here a word starts after any
    character that is not a letter or digit (``ab.cd`` gives ``Ab.Cd``).
    """
    pieces = F.regexp_extract_all(F.lower(_col(col)), F.lit(_WORD_OR_GAP), 0)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(_col(col).isNull(), F.lit(None)).otherwise(F.array_join(capped, ""))


def upper_trim(col: Column | str) -> Column:
    """Trimmed, upper-cased text."""
    return F.upper(F.trim(_col(col)))


def email_domain(col: Column | str, missing: str = NO_EMAIL, trim: bool = False) -> Column:
    """Upper-cased text after the first ``@``, or ``missing`` without one."""
    c = _col(col)
    pos = F.instr(c, "@")
    domain = F.substring(c, pos + 1, 1 << 30)
    if trim:
        domain = F.trim(domain)
    return F.when(c.isNull() | (pos == 0), F.lit(missing)).otherwise(F.upper(domain))
