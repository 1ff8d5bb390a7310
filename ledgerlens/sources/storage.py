"""Saved intermediates, report sinks and the shared working folder.

Jobs save what they must keep (a fallback capture, an activity table, a
reconciled table) as whole tables and read them back.  A saved table both
records the result and cuts the lineage, so a lost executor recomputes from
the saved files rather than from the raw feed.

Saved tables live under the shared folder that the cluster names in
``spark.checkpoint.dir``.  On a cluster the setting must be present; only a
local session without it gets a fresh folder of its own.  A target is either
a path (it contains ``/``) or a catalog table name.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FORMAT = "parquet"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def workspace(spark: SparkSession, source: str | None = None, *parts: str) -> str:
    """Folder for the saved tables of jobs over ``source``.

    Tables derived from different sources never share a folder, so a saved
    capture of one input is never reused for another; the library version
    is part of the path, so saved state of one version (captures, commit
    logs, stream checkpoints) is never resumed by another.
    """
    from ledgerlens import __version__

    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12] if source else "catalog"
    return "/".join([shared_dir(spark), "ledgerlens", f"v{__version__}", tag, *parts])


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def saved_versions(spark: SparkSession, target: str) -> list[str]:
    """Folders of every complete version saved under a path, oldest first.

    The last one is current.  Earlier ones are kept because results that were
    returned before may still read them; delete those folders when no running
    job needs them any more.
    """
    try:
        log = spark.read.schema("at BIGINT, folder STRING").json(f"{target.rstrip('/')}/_versions")
    except AnalysisException:
        return []
    return [r.folder for r in log.orderBy("at").collect()]


def _save_version(df: DataFrame, target: str, fmt: str) -> DataFrame:
    """Write ``df`` to a folder of its own, then record that folder as current."""
    spark, target = df.sparkSession, target.rstrip("/")
    folder = f"{target}/run-{uuid.uuid4().hex}"
    df.write.format(fmt).save(folder)
    record = spark.range(0, 1, 1, 1).select(F.lit(time.time_ns()).alias("at"), F.lit(folder).alias("folder"))
    record.write.mode("append").json(f"{target}/_versions")
    return spark.read.format(fmt).load(folder)


def read_saved(spark: SparkSession, target: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a saved table back, by path or catalog name: its current version."""
    if not _is_path(target):
        return spark.table(target)
    versions = saved_versions(spark, target)
    return spark.read.format(fmt).load(versions[-1] if versions else target)


def overwrite_table(df: DataFrame, target: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Replace a table's rows with ``df`` and return the table read back.

    Under a path, each call writes a new version, so results returned earlier
    stay readable and a write that stops half-way leaves the old version current.
    """
    if _is_path(target):
        return _save_version(df, target, fmt)
    df.write.format(fmt).mode("overwrite").saveAsTable(target)
    return read_saved(df.sparkSession, target, fmt)


def save_named_table(df: DataFrame, name: str, folder: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Save ``df`` as the catalog table ``name``, with its files in a new folder under ``folder``.

    The name points to the latest save; results that read an earlier one stay readable.
    """
    path = f"{folder.rstrip('/')}/run-{uuid.uuid4().hex}"
    df.write.format(fmt).mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.read.format(fmt).load(path)


def overwrite_table_schema(df: DataFrame, target: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Replace a table's rows and its schema; return the table read back.

    A version under a path has its own schema already; catalog formats that keep
    a schema log (such as Delta) are told to replace it.
    """
    if _is_path(target):
        return _save_version(df, target, fmt)
    df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").saveAsTable(target)
    return read_saved(df.sparkSession, target, fmt)


def table_exists(spark: SparkSession, target: str, fmt: str = DEFAULT_FORMAT) -> bool:
    """Whether a completely written table is saved at ``target``.

    For a path, a version must be recorded or the writer's success marker be
    present, so files left by a write that stopped half-way are never taken for
    a saved table.
    """
    if not _is_path(target):
        return spark.catalog.tableExists(target)
    if saved_versions(spark, target):
        return True
    try:
        spark.read.format("text").load(f"{target.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def materialize_or_reuse(
    df: DataFrame, target: str, refresh: bool = False, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Save an expensive subset once and reuse it on later runs.

    The table is written when it is absent or ``refresh`` is set, and the
    stored table is returned either way.  A reused table reflects the inputs
    and rule of the run that wrote it: refresh after the input or the rule
    that produced it changes.
    """
    spark = df.sparkSession
    if refresh or not table_exists(spark, target, fmt):
        return overwrite_table(df, target, fmt)
    return read_saved(spark, target, fmt)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save ``df`` to the shared checkpoint folder and continue from the saved copy.

    Later actions read the saved files instead of recomputing the plan, and
    a lost executor's partitions are re-read rather than recomputed.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def has_rows(df: DataFrame) -> bool:
    """Emptiness probe: runs a job that stops at the first row."""
    return not df.isEmpty()


def write_report(
    tables: dict[str, DataFrame], folder: str, fmt: str = DEFAULT_FORMAT
) -> dict[str, str]:
    """Write each named result table to ``<folder>/<run>/<name>`` with a distributed writer.

    Every call writes to a new run folder, so earlier reports stay as they are.
    Returns the path of every table written.  Spreadsheet export is left to
    whoever reads the files: nothing passes through the driver.
    """
    paths: dict[str, str] = {}
    run = f"{folder.rstrip('/')}/run-{uuid.uuid4().hex}"
    for name, df in tables.items():
        path = f"{run}/{name}"
        df.write.format(fmt).save(path)
        paths[name] = path
    return paths
