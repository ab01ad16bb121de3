"""Sources and sinks: schema-checked reads, raw landing, bronze loads, tables and views."""

from playstats.sources.tables import (
    LoadMismatch,
    LoadResult,
    SchemaMismatch,
    enforce_schema,
    land_raw,
    load_bronze,
    load_result_frame,
    publish_table,
    publish_view,
    read_table,
    scan_parquet,
    scan_table,
    write_parquet,
)

__all__ = [
    "LoadMismatch", "LoadResult", "SchemaMismatch", "enforce_schema", "land_raw", "load_bronze",
    "load_result_frame", "publish_table", "publish_view", "read_table", "scan_parquet",
    "scan_table", "write_parquet",
]
