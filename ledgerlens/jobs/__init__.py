"""Parameterised jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults are the analysis settings the team runs today, reads the tables it
needs from ``tables_dir`` (``<tables_dir>/<name>.parquet``) and returns a
lazy ``DataFrame``.  Jobs that must keep a table save it under the shared
folder named by ``spark.checkpoint.dir`` (see ``ledgerlens.sources.storage``).

Where DuckDB can state what a job returns, the SQL sits beside the job as a
module constant named ``<JOB>_SQL``, over views named like the tables.
"""
