"""Readers for the raw tables and line feeds, and writers for result tables."""

from reelstats.sources.tables import read_table, table_path, table_version
from reelstats.sources.sinks import read_written, write_table

__all__ = ["read_table", "read_written", "table_path", "table_version", "write_table"]
