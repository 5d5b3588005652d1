"""Declared schemas and Parquet readers for the three input tables.

Reading with a declared schema keeps the plan independent of whatever a
writer inferred, and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per line of a per-symbol price CSV file, volume and date kept as text.
PRICE_ROWS_SCHEMA = StructType(
    [
        StructField("src_path", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("date", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("volume", StringType()),
    ]
)

# One row per line of the listing metadata file.
SYMBOL_META_SCHEMA = StructType(
    [
        StructField("symbol", StringType(), False),
        StructField("nasdaq_traded", StringType()),
        StructField("security_name", StringType()),
        StructField("listing_exchange", StringType()),
        StructField("market_category", StringType()),
        StructField("etf", StringType()),
        StructField("round_lot_size", DoubleType()),
        StructField("test_issue", StringType()),
        StructField("financial_status", StringType()),
        StructField("cqs_symbol", StringType()),
        StructField("nasdaq_symbol", StringType()),
        StructField("next_shares", StringType()),
    ]
)

# One row per logged request to predict volume from the two features.
VOLUME_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("client_id", StringType(), False),
        StructField("sent_at", TimestampType()),
        StructField("received_at", TimestampType(), False),
        StructField("vol_moving_avg", StringType()),
        StructField("adj_close_rolling_med", StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` for a stream, whether it is one file or a folder of files.

    A stream takes a single file only by a pattern, so this is one that matches nothing else.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def nullable(schema: StructType) -> StructType:
    """A copy of ``schema`` with every field nullable. Parquet marks every
    column nullable; the declared nullability is a promise of the data, not
    something a reader can enforce."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema])


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(nullable(schema)).parquet(path)


def read_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "price_rows"), PRICE_ROWS_SCHEMA)


def read_symbol_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "symbol_meta"), SYMBOL_META_SCHEMA)


def read_volume_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "volume_requests"), VOLUME_REQUESTS_SCHEMA)
