"""Table scans, table creation and output locations."""

from skyledger.sources.tables import load_tables, read_table, read_typed_tables

__all__ = ["load_tables", "read_table", "read_typed_tables"]
