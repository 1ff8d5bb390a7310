"""Ratios that never raise on a zero divisor.

Spark runs with ANSI mode on, where ``a / 0`` raises.  The analyses expect a
null instead (a customer with no good-period rows simply fails a ratio test),
so every ratio goes through ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; null on a zero or null divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def mean_of(total: str | Column, count: str | Column) -> Column:
    """Mean from an exact decimal sum and a non-null count, as a double."""
    return safe_ratio(total, count)


def pct_delta(old: str | Column, new: str | Column, scale: int = 4) -> Column:
    """``old / new - 1`` rounded half away from zero; 0 when ``new`` is 0.

    The divisor is the *new* value, so a group found only on the new side
    gives -1 and one found only on the old side gives 0.
    """
    return F.coalesce(F.round(safe_ratio(old, new) - F.lit(1.0), scale), F.lit(0.0))
