"""Declared schemas of the input tables and how to read them.

Tables are read either from the catalog by name (production) or from a folder
holding one Parquet file or directory per table, ``<folder>/<name>.parquet``.
Reading with a declared schema keeps a job from silently picking up a changed
upstream type; only the columns a plan uses are read, because Spark prunes
the Parquet scan to the projected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the feeds and reference tables (Spark DDL).
CARD_TXNS_DDL = (
    "txn_id BIGINT, user_id STRING, panel_id BIGINT, institution_code STRING, "
    "txn_date DATE, posted_at TIMESTAMP, amount DECIMAL(18,2), txn_type STRING, "
    "description STRING, primary_merchant STRING, filter_group STRING"
)
BANK_TXNS_DDL = (
    "entry_id BIGINT, customer STRING, account_id BIGINT, institution_code STRING, "
    "txn_date DATE, amount DECIMAL(18,2), txn_type STRING, description STRING"
)
TAGGED_DDL = (
    "txn_id BIGINT, user_id STRING, panel_id BIGINT, txn_date DATE, amount DECIMAL(18,2), "
    "txn_type STRING, merchant STRING, secondary_merchant STRING, description STRING"
)
TAG_RULES_DDL = (
    "rule_id BIGINT, merchant STRING, role STRING, predicate STRING, version INT, "
    "author STRING, created_at TIMESTAMP"
)
PANELS_DDL = (
    "panel_id BIGINT, panel_name STRING, institution_code STRING, launched DATE, retired DATE"
)

SCHEMAS: dict[str, str] = {
    "card_txns": CARD_TXNS_DDL,
    "bank_txns": BANK_TXNS_DDL,
    "bank_purchases": BANK_TXNS_DDL,
    "corporate_tagged": TAGGED_DDL,
    "brand_tagged": TAGGED_DDL,
    "tag_rules": TAG_RULES_DDL,
    "panels": PANELS_DDL,
}

CARD_COLUMNS = [f.split()[0] for f in CARD_TXNS_DDL.split(", ")]


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{location.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Whole catalog table by name."""
    return spark.table(name)


def read_table(
    spark: SparkSession,
    location: str | None,
    name: str,
    declared: bool = True,
) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables, or the catalog if no folder.

    With ``declared`` the known tables are read with their declared schema
    instead of the one stored in the files.
    """
    if location is None:
        return scan_table(spark, name)
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(location, name))
