"""Readers and writers for the catalog and ETL repository tables."""

from metascope.sources.tables import (
    TABLE_SCHEMAS,
    RepositoryTables,
    read_table,
    read_tables,
)
from metascope.sources.jdbc import jdbc_options, read_catalog_jdbc, read_jdbc
from metascope.sources.text import write_text_lines
from metascope.sources.workspace import scratch_path

__all__ = [
    "TABLE_SCHEMAS",
    "RepositoryTables",
    "jdbc_options",
    "read_catalog_jdbc",
    "read_jdbc",
    "read_table",
    "read_tables",
    "scratch_path",
    "write_text_lines",
]
