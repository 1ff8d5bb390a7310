"""Tagging rules as boolean columns.

A rule is either Spark SQL text (as analysts write and store them, possibly
spanning lines, with either quote style, doubled backslashes and Java regex
features such as lookbehind) or an already-built ``Column``.  Rule text is
parsed by Spark itself and must come from a trusted author.

Rules are three-valued: with a null amount, ``amount <= 40`` is null, so a
rule can be neither true nor false for a row.  Nothing here coalesces a rule
result to false; callers decide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = str | Column


def predicate(rule: Rule) -> Column:
    """Boolean column for a rule given as SQL text or as a column."""
    if isinstance(rule, Column):
        return rule
    text = rule.strip()
    if not text:
        raise ValueError("a rule must not be blank")
    return F.expr(f"({text})")


def rule_outcome(rule: Rule) -> Column:
    """The rule's three-valued result as text: 'true', 'false' or 'null'."""
    p = predicate(rule)
    return F.when(p, F.lit("true")).when(~p, F.lit("false")).otherwise(F.lit("null"))
