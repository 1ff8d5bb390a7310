"""Calendar buckets used by the analyses.

Two week conventions are in use and both are kept under distinct names:

* ``week_start``: weeks run Monday to Sunday and are labelled by their Monday
  (drop-off activity, trend charts, panel activity);
* ``week_end``: weeks run Sunday to Saturday and are labelled by the *following*
  Sunday, so a Saturday maps to the next day and a Sunday to seven days later
  (weekly rule metrics).

All helpers are pure date arithmetic, so they do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c: str | Column) -> Column:
    """Monday on or before the date."""
    return F.next_day(F.date_sub(_col(c), 7), "Mon")


def week_end(c: str | Column) -> Column:
    """First Sunday strictly after the date."""
    return F.next_day(_col(c), "Sun")


def month_start(c: str | Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")


def quarter_start(c: str | Column) -> Column:
    """First day of the date's calendar quarter."""
    return F.trunc(_col(c), "quarter")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))
