"""Declared schemas, readers and writers for the retail exports."""

from demandlens.sources.readers import load_raw_tables, read_table
from demandlens.sources.schemas import (
    EXPORT_COLUMNS,
    MARKDOWN_COLUMNS,
    RAW_SCHEMAS,
)

__all__ = [
    "EXPORT_COLUMNS",
    "MARKDOWN_COLUMNS",
    "RAW_SCHEMAS",
    "load_raw_tables",
    "read_table",
]
