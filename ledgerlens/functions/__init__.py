"""Column-level helpers: dates, text, ratios and rule predicates."""

from ledgerlens.functions.dates import month_start, quarter_start, utc_date, week_end, week_start
from ledgerlens.functions.numeric import mean_of, pct_delta, safe_ratio
from ledgerlens.functions.rules import predicate
from ledgerlens.functions.text import merchant_key, merchant_prefix

__all__ = [
    "mean_of",
    "merchant_key",
    "merchant_prefix",
    "month_start",
    "pct_delta",
    "predicate",
    "quarter_start",
    "safe_ratio",
    "utc_date",
    "week_end",
    "week_start",
]
