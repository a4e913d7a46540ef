"""Parsing identifiers supplied as text by users and callers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
LARGEST_ID = 2**63 - 1


def parse_whole_id(text: str | Column) -> Column:
    """The BIGINT a text names when, trimmed, it is a whole decimal number; else null.

    ``'42'`` and ``' 42 '`` give 42; ``'abc'``, ``'7.6'`` and ``''`` give null, so a
    malformed id matches no row instead of being rounded to a neighbour.  Leading zeros
    don't count, and a number beyond BIGINT gives null.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def parse_whole_id_literal(text: str | None) -> int | None:
    """Driver-side twin of :func:`parse_whole_id` for a single parameter value."""
    if text is None:
        return None
    t = str(text).strip()
    body = t[1:] if t[:1] in "+-" else t
    if not body.isascii() or not body.isdigit():
        return None
    number = int(t.lstrip("+-").lstrip("0")[:20] or "0") * (-1 if t[:1] == "-" else 1)
    return number if -LARGEST_ID - 1 <= number <= LARGEST_ID else None
