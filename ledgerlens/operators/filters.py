"""Row filters: keys, merchants, institutions, types, amounts and rules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.periods import as_date


def filter_key(df: DataFrame, col: str, value) -> DataFrame:
    """Exact equality on a customer, member or group key; a blank key is rejected."""
    if value is None or (isinstance(value, str) and not value.strip()):
        raise ValueError(f"{col} must not be blank")
    return df.filter(F.col(col) == F.lit(value))


def filter_merchant(df: DataFrame, merchant: str, col: str = "primary_merchant") -> DataFrame:
    """Rows whose upper-cased tag equals the upper-cased merchant exactly.

    The tag is not trimmed, so a tag with a trailing space does not match.
    """
    if not merchant or not merchant.strip():
        raise ValueError("merchant must not be blank")
    return df.filter(F.upper(F.col(col)) == F.lit(merchant.upper()))


def institution_scope(codes: Iterable[str] | None = None, col: str = "institution_code") -> Column:
    """Always-true scope, or membership in an institution list (null excluded)."""
    if codes is None:
        return F.lit(True)
    return F.col(col).isin(list(codes))


def enabled_types(debit: bool = True, credit: bool = True) -> list[str]:
    return [t for t, on in (("debit", debit), ("credit", credit)) if on]


def filter_txn_types(df: DataFrame, debit: bool = True, credit: bool = True, col: str = "txn_type") -> DataFrame:
    """Keep the enabled types, compared exactly; none enabled gives no rows."""
    return df.filter(F.col(col).isin(enabled_types(debit, credit)))


def include_exclude(include: str, exclude: str | None = None, col: str = "description") -> Column:
    """Matches ``include`` and not ``exclude``; null text never matches."""
    c = F.col(col)
    cond = c.rlike(include)
    if exclude:
        cond = cond & ~c.rlike(exclude)
    return cond


def prepare_transactions(
    df: DataFrame,
    start: dt.date | str,
    text_col: str = "description",
    date_col: str = "txn_date",
) -> DataFrame:
    """Rows from ``start`` on, with the text column Unicode upper-cased.

    Nothing is trimmed, stripped or de-duplicated: rules rely on digits,
    punctuation and trailing spaces, and repeated rows still count.
    """
    return df.filter(F.col(date_col) >= F.lit(as_date(start, "start date"))).withColumn(
        text_col, F.upper(F.col(text_col))
    )
