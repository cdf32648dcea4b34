"""Readers with declared schemas and writers for tables and tensor rows."""

from cohortlens.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
