"""Data-quality reports and training data on rows whose results were worked out by hand."""

import datetime

import pytest

from pricecraft.operators import audits, datasets, ingest
from pricecraft.sources.tables import PRICE_ROWS_SCHEMA

A, B, C = "prices/stocks/A.csv", "prices/etfs/B-X.csv", "prices/stocks/CX.csv"
NAN = float("nan")

# Made-up price lines: a restated day that differs, one that agrees, a repeated row, bad dates and values.
LINES = [
    (A, 1, "2020-01-02", 1.0, 2.0, 0.5, 1.5, 1.5, "100"),
    (A, 2, "2020-01-03", 1.0, 2.0, 0.5, 1.5, NAN, "200.7"),
    (A, 3, "2020-01-06", 1.0, 2.0, 0.5, 1.5, 1.5, "junk"),
    (A, 4, "2020-01-02", 1.0, 2.0, 0.5, 1.7, 1.5, "100"),
    (A, 5, "2020-01-03", 1.0, 2.0, 0.5, 1.5, None, "200"),
    (A, 5, "2020-01-03", 1.0, 2.0, 0.5, 1.5, None, "200"),
    (A, 6, None, 1.0, 2.0, 0.5, 1.5, 1.5, "5"),
    (B, 1, "2020-02-30", 1.0, 2.0, 0.5, 1.5, 1.5, None),
    (B, 2, "2020-02-28", 1.0, 2.0, 0.5, 1.5, 1.5, "-1"),
    (C, 1, "2020-01-02", 1.0, 2.0, 0.5, 1.5, 1.5, "9"),
]
LISTED = [("A", "First"), ("A", "Second"), ("X", "Other"), ("NONE", None), ("NONE", None)]


def day(month, number):
    return datetime.date(2020, month, number)


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, PRICE_ROWS_SCHEMA)


@pytest.fixture(scope="module")
def meta(spark):
    return spark.createDataFrame(LISTED, "symbol string, security_name string")


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_listings_and_prices_that_do_not_match(lines, meta):
    assert rows(audits.security_names(lines, meta)) == [
        ("etfs", "B-X", None),
        ("stocks", "A", "First"),
        ("stocks", "A", "Second"),
        ("stocks", "CX", None),
    ]
    assert rows(audits.unmatched_price_symbols(lines, meta)) == [("etfs", "B-X", 2), ("stocks", "CX", 1)]
    assert rows(audits.unpriced_meta_symbols(lines, meta)) == [("NONE", 2), ("X", 1)]
    assert rows(audits.duplicate_meta_symbols(meta)) == [("A", 2, 2), ("NONE", 2, 0)]


def test_restated_days_and_late_lines(lines):
    # Line 4 differs from line 1; lines 2 and 5 agree once volume is floored and NaN is missing.
    assert rows(audits.duplicate_trade_days(lines)) == [
        ("stocks", "A", day(1, 2), 2, 2),
        ("stocks", "A", day(1, 3), 3, 1),
    ]
    for block in (1, 2, 1 << 16):
        assert rows(audits.file_order_violations(lines, block)) == [(B, 2, 0), (A, 6, 2), (C, 1, 0)]


def test_ingest_quality(lines, meta):
    # Columns: rows, repeated, invalid and missing dates, missing volume and adjusted close, listed.
    assert rows(audits.ingest_quality_by_symbol(lines, meta)) == [
        ("etfs", "B-X", 2, 0, 1, 0, 2, 0, False),
        ("stocks", "A", 7, 1, 0, 1, 1, 3, True),
        ("stocks", "CX", 1, 0, 0, 0, 0, 0, False),
    ]


def test_symbols_of_the_older_rule_that_collide(lines):
    assert rows(ingest.legacy_symbols(lines)) == [(B, "B-X", "X"), (A, "A", "A"), (C, "CX", "CX")]


def test_training_rows_are_stock_rows_with_both_features(spark):
    features = [
        ("stocks", "A", day(1, 2), 10, 5.0, 1.5, "dropped"),
        ("stocks", "A", day(1, 2), 10, 5.0, 1.5, "dropped"),
        ("stocks", "A", day(1, 3), -1, 5.0, 0.0, "dropped"),
        ("stocks", "A", day(1, 6), 10, None, 1.5, "dropped"),
        ("stocks", "C", day(1, 6), 10, 5.0, None, "dropped"),
        ("stocks", "C", day(1, 7), 12, 6.0, 2.5, "dropped"),
        ("etfs", "A", day(1, 7), 99, 5.0, 1.5, "dropped"),
    ]
    schema = "sec_type string, symbol string, trade_date date, volume long, vol_moving_avg double, adj_close_rolling_med double, open string"
    training = datasets.training_set(spark.createDataFrame(features, schema))
    of_a = [("A", day(1, 2), 10, 5.0, 1.5), ("A", day(1, 2), 10, 5.0, 1.5), ("A", day(1, 3), -1, 5.0, 0.0)]
    assert training.columns == ["symbol", "trade_date", "volume", "vol_moving_avg", "adj_close_rolling_med"]
    assert rows(training) == of_a + [("C", day(1, 7), 12, 6.0, 2.5)]
    # A sampled symbol brings its whole history; one without prices brings nothing.
    sampled = spark.createDataFrame([("A",), ("NONE",)], "symbol string")
    assert rows(datasets.tuning_sample(training, sampled)) == of_a
