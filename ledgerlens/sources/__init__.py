"""Where the transaction tables come from and where results go."""

from ledgerlens.sources.storage import (
    has_rows,
    materialize_or_reuse,
    overwrite_table,
    overwrite_table_schema,
    read_saved,
    saved_versions,
    shared_dir,
    workspace,
    write_report,
)
from ledgerlens.sources.tables import SCHEMAS, read_table, scan_table

__all__ = [
    "SCHEMAS",
    "has_rows",
    "materialize_or_reuse",
    "overwrite_table",
    "overwrite_table_schema",
    "read_saved",
    "read_table",
    "saved_versions",
    "scan_table",
    "shared_dir",
    "workspace",
    "write_report",
]
