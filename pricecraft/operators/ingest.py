"""Ingest: raw price lines to typed daily bars, plus the quarantine of lines
whose date text is not a valid day.

Every step is a built-in column expression or a join, so a whole ingest is
one scan, one narrow stage of parsing and one join with the listing
metadata. The metadata side is small (one row per listed security); the
planner broadcasts it when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge
join otherwise, where adaptive execution splits a skewed symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.functions.parsing import (
    clean_volume,
    date_status,
    legacy_symbol,
    nan_to_null,
    parse_trade_date,
    sec_type_from_path,
    symbol_from_path,
)

BAR_COLUMNS = [
    "sec_type",
    "symbol",
    "security_name",
    "trade_date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
]

BARS_SCHEMA = (
    "sec_type string, symbol string, security_name string, trade_date date, open double, high double, "
    "low double, close double, adj_close double, volume long"
)

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]


def parse_price_lines(
    lines: DataFrame, missing_volume: int | None = -1, legacy_symbols: bool = False
) -> DataFrame:
    """Type the raw columns of price lines.

    Adds ``sec_type`` and ``symbol`` from the source path (the whole file stem,
    or the older suffix rule with ``legacy_symbols``), ``trade_date`` and
    ``date_status`` from the date text, the cleaned ``volume`` (unusable text
    becomes ``missing_volume``) and turns a NaN ``adj_close`` into NULL.
    The raw text stays available as ``date`` and ``volume_text``.
    """
    symbol = symbol_from_path("src_path")
    if legacy_symbols:
        symbol = legacy_symbol(symbol)
    return lines.withColumns(
        {
            "sec_type": sec_type_from_path("src_path"),
            "symbol": symbol,
            "trade_date": parse_trade_date("date"),
            "date_status": date_status("date"),
            "volume_text": F.col("volume"),
            "volume": clean_volume("volume", missing_volume),
            "adj_close": nan_to_null("adj_close"),
        }
    )


def attach_security_name(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Left match on the exact symbol: unmatched rows keep a NULL name and a
    symbol listed twice yields two rows, as a listing file would."""
    names = meta.select("symbol", "security_name")
    return rows.join(names, on="symbol", how="left")


def clean_bars(
    lines: DataFrame,
    meta: DataFrame,
    missing_volume: int | None = -1,
    legacy_symbols: bool = False,
) -> DataFrame:
    """Typed daily bars from raw price lines.

    Keeps lines whose date is a valid day or missing; lines with any other
    date text belong to :func:`quarantined_lines`. Repeated lines stay.
    """
    parsed = parse_price_lines(lines, missing_volume, legacy_symbols)
    accepted = parsed.where(F.col("date_status") != "invalid")
    return attach_security_name(accepted, meta).select(*BAR_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Raw lines rejected by ingest because their date text is not a valid day.

    Only the path, line number and date are read, so the scan prunes every
    price column.
    """
    status = date_status("date")
    return lines.where(status == "invalid").select(
        "src_path", "line_no", "date", F.lit("invalid_date").alias("reason")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (src_path, line_no); rows sharing that key are copies."""
    return lines.dropDuplicates(["src_path", "line_no"])


def cleaned_volume(lines: DataFrame) -> DataFrame:
    """Raw and cleaned volume of each distinct price line."""
    return distinct_lines(lines.select("src_path", "line_no", "volume")).select(
        "src_path",
        "line_no",
        F.col("volume").alias("volume_text"),
        clean_volume("volume").alias("volume"),
    )


def parsed_dates(lines: DataFrame) -> DataFrame:
    """Raw date, parsed day and status of each distinct price line."""
    return distinct_lines(lines.select("src_path", "line_no", "date")).select(
        "src_path",
        "line_no",
        "date",
        parse_trade_date("date").alias("trade_date"),
        date_status("date").alias("date_status"),
    )


def price_files(lines: DataFrame) -> DataFrame:
    """One row per price file with its security type and whole-stem symbol."""
    return (
        lines.select("src_path")
        .distinct()
        .select(
            "src_path",
            sec_type_from_path("src_path").alias("sec_type"),
            symbol_from_path("src_path").alias("symbol"),
        )
    )


def legacy_symbols(lines: DataFrame) -> DataFrame:
    """Each file's whole-stem symbol beside the symbol of the older suffix
    rule, which keeps only trailing word characters and one '#'."""
    return price_files(lines).select(
        "src_path", "symbol", legacy_symbol("symbol").alias("legacy_symbol")
    )


# Reference SQL (DuckDB dialect) stating what the ingest steps return, over
# tables registered under their own names. Used by the tests as an
# independent statement of the rules above.

PARSED_LINES_SQL = r"""
SELECT * EXCLUDE (volume_value),
  regexp_extract(src_path, '([^/]*)/[^/]*$', 1) AS sec_type,
  regexp_replace(regexp_extract(src_path, '[^/]*$', 0), '\.csv$', '') AS symbol,
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS trade_date,
  CASE WHEN date IS NULL THEN 'missing'
       WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_strptime(date, '%Y-%m-%d') IS NOT NULL THEN 'ok'
       ELSE 'invalid' END AS date_status,
  CASE WHEN abs(volume_value) < 9223372036854775808 THEN CAST(floor(volume_value) AS BIGINT) ELSE -1 END AS clean_volume,
  CASE WHEN abs(volume_value) < 9223372036854775808 THEN CAST(floor(volume_value) AS BIGINT) END AS volume_or_null,
  CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS clean_adj_close
FROM (
  SELECT *, CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(volume) AS DECIMAL(38,18)) END AS volume_value
  FROM price_rows
)
"""

CLEAN_VOLUME_SQL = f"""
SELECT DISTINCT src_path, line_no, volume AS volume_text, clean_volume AS volume
FROM ({PARSED_LINES_SQL})
"""

PARSE_TRADE_DATE_SQL = f"""
SELECT DISTINCT src_path, line_no, date, trade_date, date_status
FROM ({PARSED_LINES_SQL})
"""

SYMBOL_FROM_PATH_SQL = f"""
SELECT DISTINCT src_path, sec_type, symbol FROM ({PARSED_LINES_SQL})
"""

LEGACY_SYMBOL_FROM_PATH_SQL = f"""
SELECT DISTINCT src_path, symbol, regexp_extract(symbol, '([A-Za-z0-9_]*#?)$', 1) AS legacy_symbol
FROM ({PARSED_LINES_SQL})
"""

CLEAN_PRICE_BARS_SQL = f"""
SELECT p.sec_type, p.symbol, m.security_name, p.trade_date, p.open, p.high, p.low,
       p.close, p.clean_adj_close AS adj_close, p.clean_volume AS volume
FROM ({PARSED_LINES_SQL}) p LEFT JOIN symbol_meta m ON p.symbol = m.symbol
WHERE p.date_status <> 'invalid'
"""

CLEAN_PRICE_BARS_NULL_VOLUME_SQL = f"""
SELECT p.sec_type, p.symbol, m.security_name, p.trade_date, p.open, p.high, p.low,
       p.close, p.clean_adj_close AS adj_close, p.volume_or_null AS volume
FROM ({PARSED_LINES_SQL}) p LEFT JOIN symbol_meta m ON p.symbol = m.symbol
WHERE p.date_status <> 'invalid'
"""

CLEAN_PRICE_BARS_LEGACY_SYMBOLS_SQL = f"""
SELECT p.sec_type, p.legacy AS symbol, m.security_name, p.trade_date, p.open, p.high, p.low,
       p.close, p.clean_adj_close AS adj_close, p.clean_volume AS volume
FROM (SELECT *, regexp_extract(symbol, '([A-Za-z0-9_]*#?)$', 1) AS legacy
      FROM ({PARSED_LINES_SQL})) p
LEFT JOIN symbol_meta m ON p.legacy = m.symbol
WHERE p.date_status <> 'invalid'
"""

# Bars read from CSV files: each line counts once, and no price is NaN.
CSV_FOLDER_BARS_SQL = f"""
SELECT p.sec_type, p.symbol, m.security_name, p.trade_date, {
    ", ".join(f"CASE WHEN NOT isnan(p.{c}) THEN p.{c} END AS {c}" for c in PRICE_COLUMNS)
}, p.clean_volume AS volume
FROM (SELECT DISTINCT ON (src_path, line_no) * FROM ({PARSED_LINES_SQL})) p LEFT JOIN symbol_meta m ON p.symbol = m.symbol
WHERE p.date_status <> 'invalid'
"""

QUARANTINED_PRICE_LINES_SQL = f"""
SELECT src_path, line_no, date, 'invalid_date' AS reason
FROM ({PARSED_LINES_SQL}) WHERE date_status = 'invalid'
"""
