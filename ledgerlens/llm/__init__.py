"""Preparing text corpora for training: cleaning, de-duplicating, mixing and sharding.

Each module holds one operation.  Its general function takes a DataFrame of
documents, pages or vectors and parameters, and keeps every other column; the
``(spark, tables_dir)`` function beside it runs the operation over a folder of
tables and returns a digest per row.

Columns an operation adds replace input columns of the same name.  Nothing
outside this package imports it.
"""
