"""Scans and sinks: stored tables with declared schemas, listing files, snapshot documents,
and the working folder used for materialised stages."""

from equisift.sources.tables import SCHEMAS, SchemaMismatch, read_table
from equisift.sources.storage import work_path, path_exists

__all__ = ["SCHEMAS", "SchemaMismatch", "read_table", "work_path", "path_exists"]
