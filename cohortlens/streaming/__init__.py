"""Incremental ingest of the image store with Structured Streaming."""

from cohortlens.streaming.ingest import (
    CATALOG_COLUMNS,
    array_shapes,
    catalog_rows,
    listing_stream,
    read_catalog,
    start_catalog_stream,
)

__all__ = [
    "CATALOG_COLUMNS", "array_shapes", "catalog_rows", "listing_stream", "read_catalog", "start_catalog_stream",
]
