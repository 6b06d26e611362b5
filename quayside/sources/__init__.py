"""Readers, writers, landing and catalog registration for the lake zones."""

from quayside.sources.tables import RAW_FIELDS, RAW_TABLES, current_snapshot, read_table

__all__ = ["RAW_FIELDS", "RAW_TABLES", "current_snapshot", "read_table"]
