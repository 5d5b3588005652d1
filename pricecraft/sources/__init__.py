"""Readers and writers: the declared table schemas, Parquet and CSV staging."""

from pricecraft.sources.tables import (
    PRICE_ROWS_SCHEMA,
    SYMBOL_META_SCHEMA,
    VOLUME_REQUESTS_SCHEMA,
    read_price_rows,
    read_symbol_meta,
    read_volume_requests,
    table_path,
)

__all__ = [
    "PRICE_ROWS_SCHEMA",
    "SYMBOL_META_SCHEMA",
    "VOLUME_REQUESTS_SCHEMA",
    "read_price_rows",
    "read_symbol_meta",
    "read_volume_requests",
    "table_path",
]
