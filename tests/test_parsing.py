"""Column expressions for raw text: volume, dates, paths and symbols."""

import datetime

import pytest
from pyspark.sql import functions as F

from pricecraft.functions import (
    clean_volume,
    date_status,
    decimal_or_null,
    legacy_symbol,
    parse_trade_date,
    sec_type_from_path,
    symbol_from_path,
)

VOLUME_CASES = [
    ("100", 100),
    ("1e3", 1000),
    ("10.9", 10),
    ("-2.5", -3),
    ("1234500.0", 1234500),
    ("0", 0),
    ("  42  ", 42),
    (None, -1),
    ("", -1),
    ("NaN", -1),
    ("inf", -1),
    ("-inf", -1),
    ("1e30", -1),
    ("3.9e+21", -1),
    ("12,500", -1),
    ("0x1F", -1),
    ("1.2.3", -1),
    ("１２", -1),
    ("abc", -1),
    ("n/a", -1),
    # Beyond the precision of a double, and at the limits of 64 bits.
    ("9007199254740993", 9007199254740993),
    ("9.007199254740993e15", 9007199254740993),
    ("9223372036854775807", 9223372036854775807),
    ("-9223372036854775807.5", -9223372036854775808),
    ("9223372036854775808", -1),
    ("-9223372036854775808", -1),
    ("0.99999999999999999999999", 0),
    ("10.99999999999999999999999", 10),
    ("-1e-300", -1),
    ("1e-300", 0),
]


def test_clean_volume(spark):
    df = spark.createDataFrame(VOLUME_CASES, "text string, expected long")
    rows = df.select("text", "expected", clean_volume("text").alias("got")).collect()
    assert [(r.text, r.got) for r in rows] == [(r.text, r.expected) for r in rows]


def test_clean_volume_without_sentinel(spark):
    df = spark.createDataFrame([("abc",), ("-1",), (None,)], "text string")
    got = [r[0] for r in df.select(clean_volume("text", None)).collect()]
    assert got == [None, -1, None]


@pytest.mark.parametrize(
    "text,value",
    [("1.5e1", 15.0), (" 3", 3.0), ("-5", -5.0), ("0", 0.0), ("1e30", 1e30), ("NaN", None), ("", None), ("12,500", None)],
)
def test_decimal_or_null(spark, text, value):
    assert spark.range(1).select(decimal_or_null(F.lit(text))).first()[0] == value


DATE_CASES = [
    ("2016-02-29", datetime.date(2016, 2, 29), "ok"),
    ("2016-02-31", None, "invalid"),
    ("06/24/2016", None, "invalid"),
    ("20190704", None, "invalid"),
    (" 2016-01-04", None, "invalid"),
    (None, None, "missing"),
]


def test_dates(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATE_CASES], "d string")
    rows = df.select(parse_trade_date("d"), date_status("d")).collect()
    assert [tuple(r) for r in rows] == [(day, status) for _, day, status in DATE_CASES]


PATHS = [
    ("prices/stocks/BB.C.csv", "stocks", "BB.C", "C"),
    ("prices/stocks/JIUK#.csv", "stocks", "JIUK#", "JIUK#"),
    ("prices/stocks/KVNA W.csv", "stocks", "KVNA W", "W"),
    ("prices/etfs/NQ_HY.csv", "etfs", "NQ_HY", "NQ_HY"),
    ("prices/stocks/EDLZ$C.csv", "stocks", "EDLZ$C", "C"),
    ("prices/stocks/CVJR-W.csv", "stocks", "CVJR-W", "W"),
    ("prices/stocks/ABC+.csv", "stocks", "ABC+", ""),
    ("prices/stocks/NA.csv", "stocks", "NA", "NA"),
]


def test_paths(spark):
    df = spark.createDataFrame([(p,) for p, *_ in PATHS], "p string")
    rows = df.select(
        sec_type_from_path("p"), symbol_from_path("p"), legacy_symbol(symbol_from_path("p"))
    ).collect()
    assert [tuple(r) for r in rows] == [tuple(x[1:]) for x in PATHS]


def test_days_are_read_without_a_date_pattern(spark, capsys):
    """A pattern is parsed through a timestamp, which took most of the time of reading price lines."""
    texts = ["2020-02-29", "2021-02-29", "0000-01-01", "2020-1-01", "2020-01-01 ", "2020-01-01\n", "20200101"]
    days = spark.createDataFrame([(t,) for t in texts], "text string").select(parse_trade_date("text").cast("string").alias("day"))
    assert [r.day for r in days.collect()] == ["2020-02-29", None, "0000-01-01", None, None, None, None]
    days.explain()
    assert "gettimestamp" not in capsys.readouterr().out
