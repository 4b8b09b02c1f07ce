"""Table schemas and readers."""

from tablero.sources.tables import SCHEMAS, TABLES, read_table, read_tables

__all__ = ["SCHEMAS", "TABLES", "read_table", "read_tables"]
