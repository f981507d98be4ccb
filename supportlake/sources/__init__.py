"""Raw sources (declared schemas and readers) and table sinks."""

from .raw import Sources, read_source, register_views, SchemaMismatch
from .schemas import SCHEMAS, RAW_TABLES
from .sinks import upsert, write_table, read_table

__all__ = ["Sources", "read_source", "register_views", "SchemaMismatch", "SCHEMAS", "RAW_TABLES",
           "upsert", "write_table", "read_table"]
