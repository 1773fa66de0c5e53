"""Source tables: declared schemas, file and JDBC readers, validated ingest."""

from labtrail.sources.files import Sources, load_sources
from labtrail.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS

__all__ = ["SOURCE_KEYS", "SOURCE_SCHEMAS", "Sources", "load_sources"]
