"""Table access: reading stored tables and describing them."""

from ledgerlake.sources.tables import read_table, read_tables, table_catalog

__all__ = ["read_table", "read_tables", "table_catalog"]
