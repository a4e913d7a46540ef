"""Exact money arithmetic on Spark decimals.

Rate cards arrive as doubles.  A rate is read as the decimal it prints as
(0.0125 stays 0.0125, never 0.01249999...), every product is an exact decimal
product, and each charge is rounded half up to cents only once, at the end.
Precisions are kept small enough that Spark never has to drop scale from a
product, which would add a second rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(18,10)"
MONEY_TYPE = "decimal(18,2)"
MB_TYPE = "decimal(18,3)"
LIMIT_TYPE = "decimal(12,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def printed_decimal(c: str | Column, dtype: str = RATE_TYPE) -> Column:
    """A double read as the decimal text it prints as."""
    return _col(c).cast("string").cast(dtype)


def cents(c: str | Column) -> Column:
    """Round half up to two places as DECIMAL(18,2)."""
    return F.round(_col(c), 2).cast(MONEY_TYPE)


def mean(c: str | Column) -> Column:
    """The mean of exact amounts as a double: their exact sum over their number."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def limit_gb(c: str | Column) -> Column:
    """A data allowance in GB as a decimal; null for ``UNLIMITED`` or any non-number."""
    return F.trim(_col(c)).try_cast(LIMIT_TYPE)


def round_half_up(c: Column, places: int) -> Column:
    """Round a double half up at ``places`` decimals via its decimal text, avoiding binary ties."""
    return F.round(c.cast("string").cast("decimal(38,18)"), places).cast("double")
