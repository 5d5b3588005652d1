"""Column expressions: text parsing, path parsing and null handling."""

from pricecraft.functions.parsing import (
    DATE_TEXT,
    DECIMAL_TEXT,
    clean_volume,
    date_status,
    decimal_or_null,
    file_stem,
    legacy_symbol,
    nan_to_null,
    parse_trade_date,
    sec_type_from_path,
    symbol_from_path,
)

__all__ = [
    "DATE_TEXT",
    "DECIMAL_TEXT",
    "clean_volume",
    "date_status",
    "decimal_or_null",
    "file_stem",
    "legacy_symbol",
    "nan_to_null",
    "parse_trade_date",
    "sec_type_from_path",
    "symbol_from_path",
]
