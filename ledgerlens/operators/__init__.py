"""Relational building blocks shared by the analyses.

Each operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions.  Operators stay lazy: they never collect rows or change session
settings.  Column names are keyword arguments with the library's defaults.
"""
