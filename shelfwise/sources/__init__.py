"""Raw sources: declared schemas, typed readers and loading jobs."""

from shelfwise.sources.readers import SchemaMismatch, Sources, read_source, source_path
from shelfwise.sources.schemas import LOCATION_FLAGS, SCHEMAS, SOURCE_NAMES, STAGING_FLAGS, TRANSIT_FLAGS

__all__ = [
    "LOCATION_FLAGS",
    "SCHEMAS",
    "SOURCE_NAMES",
    "STAGING_FLAGS",
    "SchemaMismatch",
    "Sources",
    "TRANSIT_FLAGS",
    "read_source",
    "source_path",
]
