"""Readers for the crawl and warehouse tables."""

from plantel.sources.tables import TABLE_SCHEMAS, read_table

__all__ = ["TABLE_SCHEMAS", "read_table"]
