"""Data-quality reports over raw price lines and listing metadata.

These answer what ingest repaired, rejected or multiplied. Counts that
collapse copies are done in two levels (first by line, then by file or
symbol) so that map-side partial aggregation shrinks a heavily repeated key
before any shuffle, instead of one task counting distinct values of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.functions.parsing import (
    clean_volume,
    date_status,
    nan_to_null,
    parse_trade_date,
    sec_type_from_path,
    symbol_from_path,
)
from pricecraft.operators.ingest import LEGACY_SYMBOL_FROM_PATH_SQL, PARSED_LINES_SQL, price_files

# Lines per block when a file's running maximum date is computed in pieces.
DEFAULT_BLOCK_LINES = 1 << 16


def _by_security(by_file: DataFrame) -> DataFrame:
    """Rows of files with the ``sec_type`` and ``symbol`` that their paths give."""
    return by_file.withColumns({"sec_type": sec_type_from_path("src_path"), "symbol": symbol_from_path("src_path")})


def security_names(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Each priced (sec_type, symbol) with the name of every listing that
    matches its symbol exactly, or one row with a NULL name if none does."""
    pairs = price_files(lines).select("sec_type", "symbol").distinct()
    return pairs.join(meta.select("symbol", "security_name"), "symbol", "left").select(
        "sec_type", "symbol", "security_name"
    )


def unmatched_price_symbols(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Priced symbols without listing metadata, with their line counts."""
    per_file = lines.groupBy("src_path").agg(F.count(F.lit(1)).alias("n_lines"))
    listed = meta.select("symbol").distinct()
    return (
        _by_security(per_file)
        .join(listed, "symbol", "left_anti")
        .groupBy("sec_type", "symbol")
        .agg(F.sum("n_lines").alias("n_lines"))
        .select("sec_type", "symbol", "n_lines")
    )


def unpriced_meta_symbols(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Listed symbols without a price file, with their listing counts."""
    priced = price_files(lines).select("symbol").distinct()
    return (
        meta.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_listings"))
        .join(priced, "symbol", "left_anti")
    )


def duplicate_meta_symbols(meta: DataFrame) -> DataFrame:
    """Symbols listed more than once, with their count of distinct names."""
    return (
        meta.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.count_distinct("security_name").alias("n_names"),
        )
        .where(F.col("n_listings") >= 2)
    )


def duplicate_trade_days(lines: DataFrame) -> DataFrame:
    """Trading days that a file gives more than once, and how many distinct
    versions (prices and cleaned volume) those lines carry."""
    ok = lines.where(date_status("date") == "ok")
    versions = (
        ok.select(
            "src_path",
            parse_trade_date("date").alias("trade_date"),
            *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
            clean_volume("volume").alias("volume"),
        )
        .groupBy("src_path", "trade_date", "open", "high", "low", "close", "adj_close", "volume")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    days = (
        versions.groupBy("src_path", "trade_date")
        .agg(F.sum("copies").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_lines") >= 2)
    )
    return _by_security(days).select("sec_type", "symbol", "trade_date", "n_lines", "n_versions")


def file_order_violations(
    lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Per file, its distinct lines and how many step back in time: a line is
    late when its day is before the latest day of any earlier line.

    The running maximum is a prefix scan done in blocks of ``block_lines``
    line numbers: each block's maximum is computed in parallel, a small window
    over the block maxima gives each block the maximum of all blocks before
    it, and a window inside each block finishes the scan. No single task ever
    holds more than one block of one file.
    """
    dated = (
        lines.select("src_path", "line_no", parse_trade_date("date").alias("trade_date"))
        .dropDuplicates(["src_path", "line_no"])
        .withColumn("block", F.floor(F.col("line_no") / F.lit(block_lines)))
    )
    block_max = dated.groupBy("src_path", "block").agg(F.max("trade_date").alias("block_max"))
    earlier_blocks = Window.partitionBy("src_path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_prefix = block_max.select(
        "src_path", "block", F.max("block_max").over(earlier_blocks).alias("before_block")
    )
    earlier_lines = Window.partitionBy("src_path", "block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = dated.join(block_prefix, ["src_path", "block"]).withColumn(
        "latest_before",
        F.greatest(F.max("trade_date").over(earlier_lines), F.col("before_block")),
    )
    late = F.col("trade_date") < F.col("latest_before")
    return scanned.groupBy("src_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(late, 1)).alias("n_late_lines"),
    )


def ingest_quality_by_symbol(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Per priced symbol: rows, repeated lines, bad and missing dates, unusable
    volume and missing adjusted close, and whether any listing matches."""
    status = date_status("date")
    per_line = lines.groupBy("src_path", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(status == "invalid").alias("invalid_date"),
        F.first(status == "missing").alias("missing_date"),
        F.first(clean_volume("volume") == -1).alias("missing_volume"),
        F.first(nan_to_null("adj_close").isNull()).alias("missing_adj_close"),
    )

    def copies_where(flag: str):
        return F.sum(F.when(F.col(flag), F.col("copies")).otherwise(0))

    per_file = per_line.groupBy("src_path").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeated"),
        copies_where("invalid_date").alias("n_invalid_date"),
        copies_where("missing_date").alias("n_missing_date"),
        copies_where("missing_volume").alias("n_missing_volume"),
        copies_where("missing_adj_close").alias("n_missing_adj_close"),
    )
    listed = meta.select("symbol").distinct().withColumn("has_metadata", F.lit(True))
    counts = [
        "n_rows",
        "n_repeated",
        "n_invalid_date",
        "n_missing_date",
        "n_missing_volume",
        "n_missing_adj_close",
    ]
    return (
        _by_security(per_file)
        .groupBy("sec_type", "symbol")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
        .join(listed, "symbol", "left")
        .select(
            "sec_type",
            "symbol",
            *counts,
            F.coalesce("has_metadata", F.lit(False)).alias("has_metadata"),
        )
    )


def symbol_collisions(legacy: DataFrame) -> DataFrame:
    """Legacy symbols that two or more distinct whole-stem symbols share.

    ``legacy`` has columns ``symbol`` and ``legacy_symbol``.
    """
    pairs = legacy.select("symbol", "legacy_symbol").distinct()
    return (
        pairs.groupBy("legacy_symbol")
        .agg(
            F.count(F.lit(1)).alias("n_symbols"),
            F.sort_array(F.collect_list("symbol")).alias("symbols"),
        )
        .where(F.col("n_symbols") >= 2)
    )


# Reference SQL (DuckDB dialect) stating what the reports return, over tables
# registered under their own names.

ENRICH_SECURITY_NAME_SQL = f"""
SELECT p.sec_type, p.symbol, m.security_name
FROM (SELECT DISTINCT sec_type, symbol FROM ({PARSED_LINES_SQL})) p
LEFT JOIN symbol_meta m ON p.symbol = m.symbol
"""

UNMATCHED_PRICE_SYMBOLS_SQL = f"""
SELECT sec_type, symbol, count(*) AS n_lines
FROM ({PARSED_LINES_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM symbol_meta m WHERE m.symbol = p.symbol)
GROUP BY sec_type, symbol
"""

UNPRICED_META_SYMBOLS_SQL = f"""
SELECT symbol, count(*) AS n_listings
FROM symbol_meta m
WHERE NOT EXISTS (SELECT 1 FROM ({PARSED_LINES_SQL}) p WHERE p.symbol = m.symbol)
GROUP BY symbol
"""

DUPLICATE_META_SYMBOLS_SQL = """
SELECT symbol, count(*) AS n_listings, count(DISTINCT security_name) AS n_names
FROM symbol_meta GROUP BY symbol HAVING count(*) >= 2
"""

DUPLICATE_TRADE_DAYS_SQL = f"""
WITH ok AS (
  SELECT sec_type, symbol, trade_date,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS o,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS l,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS c,
    clean_adj_close AS a, clean_volume AS v
  FROM ({PARSED_LINES_SQL}) WHERE date_status = 'ok'
), versions AS (
  SELECT sec_type, symbol, trade_date, o, h, l, c, a, v, count(*) AS k
  FROM ok GROUP BY sec_type, symbol, trade_date, o, h, l, c, a, v
)
SELECT sec_type, symbol, trade_date, CAST(sum(k) AS BIGINT) AS n_lines, count(*) AS n_versions
FROM versions GROUP BY sec_type, symbol, trade_date HAVING sum(k) >= 2
"""

FILE_ORDER_VIOLATIONS_SQL = f"""
WITH lines AS (SELECT DISTINCT src_path, line_no, trade_date FROM ({PARSED_LINES_SQL})),
scanned AS (
  SELECT *, max(trade_date) OVER (PARTITION BY src_path ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM lines
)
SELECT src_path, count(*) AS n_lines, count(*) FILTER (WHERE trade_date < latest_before) AS n_late_lines
FROM scanned GROUP BY src_path
"""

INGEST_QUALITY_BY_SYMBOL_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY src_path, line_no) AS copy_no FROM ({PARSED_LINES_SQL})
), counts AS (
  SELECT sec_type, symbol,
    count(*) AS n_rows,
    count(*) FILTER (WHERE copy_no > 1) AS n_repeated,
    count(*) FILTER (WHERE date_status = 'invalid') AS n_invalid_date,
    count(*) FILTER (WHERE date_status = 'missing') AS n_missing_date,
    count(*) FILTER (WHERE clean_volume = -1) AS n_missing_volume,
    count(*) FILTER (WHERE clean_adj_close IS NULL) AS n_missing_adj_close
  FROM numbered GROUP BY sec_type, symbol
)
SELECT c.*, EXISTS (SELECT 1 FROM symbol_meta m WHERE m.symbol = c.symbol) AS has_metadata
FROM counts c
"""

SYMBOL_COLLISIONS_SQL = f"""
WITH pairs AS (SELECT DISTINCT symbol, legacy_symbol FROM ({LEGACY_SYMBOL_FROM_PATH_SQL}))
SELECT legacy_symbol, count(*) AS n_symbols, list_sort(list(symbol)) AS symbols
FROM pairs GROUP BY legacy_symbol HAVING count(*) >= 2
"""
