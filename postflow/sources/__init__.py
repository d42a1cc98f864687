"""Table readers with declared schemas and store writers."""

from postflow.sources.tables import read_table, table_path
from postflow.sources.stores import (
    append_partitioned,
    overwrite_partitions,
    write_rejects,
    write_table,
)

__all__ = [
    "read_table",
    "table_path",
    "append_partitioned",
    "overwrite_partitions",
    "write_rejects",
    "write_table",
]
