"""Sources: explicit table schemas, readers and the HTTP fetch operator."""

from skyledger.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
