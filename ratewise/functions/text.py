"""Text expressions for the FAQ index and keyword search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def tokens(text: str | Column) -> Column:
    """Lower-cased (Unicode) tokens of a text; every non letter/digit character separates.

    A null text has no tokens (an empty list), so it still counts as a document of length 0.
    """
    col = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.filter(F.split(F.lower(col), TOKEN_SPLIT), lambda t: t != F.lit(""))


def strip_space(text: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
