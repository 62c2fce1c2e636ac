"""Readers with declared schemas for the raw exports, and table sinks."""

from orrery.sources.files import read_counts, read_key_lines
from orrery.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_counts", "read_key_lines", "read_table", "table_path"]
