"""Date periods and the filters built on them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD_PERIOD = "GOOD_PERIOD"
BAD_PERIOD = "BAD_PERIOD"


def as_date(value: dt.date | str, what: str = "date") -> dt.date:
    """A date from a ``date`` or an ISO string; a blank value is rejected."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if value is None or not str(value).strip():
        raise ValueError(f"{what} must not be blank")
    return dt.date.fromisoformat(str(value).strip())


@dataclass(frozen=True)
class Period:
    """Inclusive date range."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_date(self.start, "period start"))
        object.__setattr__(self, "end", as_date(self.end, "period end"))
        if self.end < self.start:
            raise ValueError(f"period ends before it starts: {self.start} .. {self.end}")

    def contains(self, c: str | Column) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        return col.between(F.lit(self.start), F.lit(self.end))


def envelope(*periods: Period) -> Period:
    """Smallest period covering all of ``periods``."""
    return Period(min(p.start for p in periods), max(p.end for p in periods))


def filter_date_bounds(
    df: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    date_col: str = "txn_date",
    start_inclusive: bool = True,
    end_inclusive: bool = False,
) -> DataFrame:
    """One- or two-sided date bound; by default ``start <= date < end``."""
    c = F.col(date_col)
    if start is not None:
        s = F.lit(as_date(start, "start date"))
        df = df.filter(c >= s if start_inclusive else c > s)
    if end is not None:
        e = F.lit(as_date(end, "end date"))
        df = df.filter(c <= e if end_inclusive else c < e)
    return df


def period_label(good: Period, bad: Period, date_col: str = "txn_date") -> Column:
    """'GOOD_PERIOD', else 'BAD_PERIOD', else null; the good period wins an overlap."""
    return F.when(good.contains(date_col), F.lit(GOOD_PERIOD)).when(
        bad.contains(date_col), F.lit(BAD_PERIOD)
    )
