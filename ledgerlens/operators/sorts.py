"""Final orderings of report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_date(df: DataFrame, date_col: str = "txn_date", descending: bool = True, first: Sequence[str] = ()) -> DataFrame:
    """Newest first (nulls last) after any leading ascending keys.

    The other columns order the rows of a date, so the result is the same each
    time and one busy date can be sorted by several tasks.
    """
    order = F.desc_nulls_last(date_col) if descending else F.asc_nulls_first(date_col)
    rest = [c for c in df.columns if c != date_col and c not in first]
    return df.orderBy(*[F.asc(c) for c in first], order, *rest)


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by each key, nulls first."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])
