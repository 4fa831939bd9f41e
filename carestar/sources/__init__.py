"""Declared source schemas, readers and warehouse table writers."""

from carestar.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from carestar.sources.tables import read_source, read_sources

__all__ = ["SOURCE_SCHEMAS", "SOURCE_TABLES", "read_source", "read_sources"]
