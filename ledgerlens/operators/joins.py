"""Full outer joins of aggregated inputs.

Every comparison in the library joins two *aggregated* sides with plain
equality, so a null key never matches and comes out as its own row.  Each
side keeps its own column names, so the result can be saved as a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def outer_join_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Full outer join on ``left[a] == right[b]`` for every pair; all columns of both sides kept."""
    cond = None
    for a, b in pairs:
        term = left[a] == right[b]
        cond = term if cond is None else cond & term
    return left.join(right, cond, "full")


def outer_join_using(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on same-named keys, merged into one column each.

    Null keys never match, so a group with a null key found on both sides
    gives two rows.
    """
    return left.join(right, list(keys), "full")
