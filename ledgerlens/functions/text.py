"""Text helpers for merchant tags and descriptors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text without white space at either end: blanks, tabs and line ends."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def merchant_key(c: str | Column) -> Column:
    """Merchant tag compared case- and padding-insensitively: trimmed, upper-cased."""
    return F.upper(trimmed(c))


def merchant_prefix(c: str | Column) -> Column:
    """Text before the first underscore, or the whole tag; case is kept."""
    return F.substring_index(_col(c), "_", 1)
