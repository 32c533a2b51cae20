"""Exact rounding of means and shares.

Averages over doubles or decimals round twice or disagree between engines, so
rounded means and percentages are computed from integer sums and counts.  The
quotient and remainder are split first, which keeps every intermediate within
64 bits however large the group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _intdiv(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def rounded_ratio(total, count, places: int, scale: int = 1) -> Column:
    """``round(scale * total / count, places)``, halves away from zero.

    Returns ``decimal(18, places)``; null when ``count`` is 0 or null.  Both
    arguments are integer columns (a sum and a count).
    """
    total = _as_col(total).cast("long")
    n = _as_col(count).cast("long")
    units = scale * 10**places
    t = F.abs(total)
    quotient = _intdiv(t, n)
    remainder = t - quotient * n
    magnitude = quotient * F.lit(units) + _intdiv(remainder * F.lit(2 * units) + n, n * F.lit(2))
    signed = F.when(total < 0, -magnitude).otherwise(magnitude)
    value = (signed.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal(18,{places})")
    return F.when(n > 0, value)


def rounded_mean(c, places: int = 2) -> Column:
    """Aggregate: exact mean of a non-null integer column, rounded half away from zero.

    Null when the group has no non-null value.
    """
    c = _as_col(c)
    return rounded_ratio(F.sum(c), F.count(c), places)


def percent(part, whole, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero, as ``decimal(5, places)``."""
    return rounded_ratio(part, whole, places, scale=100).cast(f"decimal(5,{places})")


def percent_text(part, whole, places: int = 1) -> Column:
    """The percentage as text with exactly ``places`` decimals and a '%' sign."""
    return F.concat(rounded_ratio(part, whole, places, scale=100).cast("string"), F.lit("%"))
