"""Rolling features against a brute-force computation on small built bars."""

import datetime
import random
import statistics

import pytest
from pyspark.sql import functions as F

from pricecraft.operators.datasets import training_set
from pricecraft.operators.features import (
    approx_rolling_median,
    feature_coverage,
    in_pieces,
    latest_features,
    rolling_features,
)
from pricecraft.operators.ingest import BAR_COLUMNS

SCHEMA = (
    "sec_type string, symbol string, security_name string, trade_date date, open double, "
    "high double, low double, close double, adj_close double, volume long"
)
ORDER = ["trade_date", "volume", "adj_close", "open", "high", "low", "close", "security_name"]


def build_bars(seed=7):
    """Two symbols with restated days, exact copies, a heavily repeated bar,
    missing prices, a missing volume and undated rows."""
    rnd = random.Random(seed)
    rows = []
    start = datetime.date(2019, 1, 1)
    for sec_type, symbol, days in [("stocks", "AA", 60), ("etfs", "B.B", 12), ("stocks", "CC", 45)]:
        for d in range(days):
            day = start + datetime.timedelta(days=d)
            price = round(rnd.uniform(1, 100), 2)
            if rnd.random() < 0.05:
                price = None
            volume = rnd.choice([-1, rnd.randint(0, 10_000)])
            if symbol == "CC" and d == 20:
                volume = None
            row = (sec_type, symbol, "Name " + symbol, day, 1.0, 2.0, 0.5, 1.5, price, volume)
            rows.append(row)
            if rnd.random() < 0.15:
                rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row[:8] + (round(rnd.uniform(1, 100), 2), rnd.randint(0, 10_000)))
        rows.append((sec_type, symbol, "Name " + symbol, None, 1.0, 1.0, 1.0, 1.0, 5.0, 7))
    heavy = ("stocks", "AA", "Name AA", start + datetime.timedelta(days=30), 9.0, 9.0, 9.0, 9.0, 42.0, 4242)
    rows += [heavy] * 25
    return rows


def _key(row):
    values = dict(zip(BAR_COLUMNS, row))
    return tuple((values[c] is None, values[c]) for c in ORDER)


def brute_force(rows, n):
    out = []
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for group in groups.values():
        dated = sorted((r for r in group if r[3] is not None), key=_key)
        for i, r in enumerate(dated):
            frame = dated[max(0, i - n + 1) : i + 1]
            vols = [f[9] for f in frame]
            prices = [f[8] for f in frame]
            mean = sum(vols) / n if len(frame) == n and None not in vols else None
            median = statistics.median(prices) if len(frame) == n and None not in prices else None
            out.append(r + (mean, median))
        out += [r + (None, None) for r in group if r[3] is None]
    return out


def _multiset(rows):
    counts = {}
    for r in rows:
        key = tuple(round(v, 9) if isinstance(v, float) else v for v in r)
        counts[key] = counts.get(key, 0) + 1
    return counts


@pytest.mark.parametrize("n,split_rows", [(30, 1 << 16), (5, 1 << 16), (5, 3), (1, 2), (2, 4)])
def test_matches_brute_force(spark, n, split_rows):
    rows = build_bars()
    got = rolling_features(spark.createDataFrame(rows, SCHEMA), n, split_rows).collect()
    assert _multiset(tuple(r) for r in got) == _multiset(brute_force(rows, n))


def test_ignores_order_and_partitioning(spark):
    rows = build_bars()
    shuffled = list(rows)
    random.Random(3).shuffle(shuffled)
    a = rolling_features(spark.createDataFrame(rows, SCHEMA).repartition(1)).collect()
    b = rolling_features(spark.createDataFrame(shuffled, SCHEMA).repartition(7)).collect()
    assert _multiset(tuple(r) for r in a) == _multiset(tuple(r) for r in b)


def test_one_symbol_never_changes_another(spark):
    rows = build_bars()
    changed = [r if r[1] != "B.B" else r[:9] + (1,) for r in rows]
    a = rolling_features(spark.createDataFrame(rows, SCHEMA)).where(F.col("symbol") != "B.B").collect()
    b = rolling_features(spark.createDataFrame(changed, SCHEMA)).where(F.col("symbol") != "B.B").collect()
    assert _multiset(tuple(r) for r in a) == _multiset(tuple(r) for r in b)


def long_history():
    """A symbol that trades on few days of some years and on many of others, with copies over new year."""
    rnd = random.Random(11)
    rows = []
    for year, days in [(2009, 40), (2010, 3), (2011, 0), (2012, 1), (2013, 90), (2014, 7), (2015, 31)]:
        for d in sorted(rnd.sample(range(360), days)):
            price = None if rnd.random() < 0.01 else round(rnd.uniform(1, 100), 2)
            day = datetime.date(year, 1, 1) + datetime.timedelta(days=d)
            rows.append(("stocks", "LL", "Long", day, 1.0, 2.0, 0.5, 1.5, price, rnd.randint(0, 10_000)))
    new_year = ("stocks", "LL", "Long", datetime.date(2014, 1, 1), 1.0, 1.0, 1.0, 1.0, 3.0, 5)
    undated = ("stocks", "LL", "Long", None, 1.0, 1.0, 1.0, 1.0, 3.0, 5)
    return rows + [new_year] * 9 + [undated] * 3


@pytest.mark.parametrize("n,piece_years", [(30, 1), (5, 1), (1, 1), (100, 2), (30, 1000)])
def test_pieces_of_a_history_join_up(spark, n, piece_years):
    rows = long_history()
    got = rolling_features(spark.createDataFrame(rows, SCHEMA), n, piece_years=piece_years).collect()
    assert _multiset(tuple(r) for r in got) == _multiset(brute_force(rows, n))


def test_approx_median_does_not_depend_on_pieces(spark):
    bars = spark.createDataFrame(long_history(), SCHEMA)
    short, whole = (approx_rolling_median(bars, piece_years=years).collect() for years in (1, 1000))
    assert _multiset(tuple(r) for r in short) == _multiset(tuple(r) for r in whole)


def test_no_window_by_symbol_reads_all_rows(spark):
    """Windows by symbol alone see the ends of pieces only, and no Python runs."""
    days = [datetime.date(2000, 1, 1) + datetime.timedelta(days=d) for d in range(3000)]
    rows = [("stocks", "DD", "Daily", day, 1.0, 1.0, 1.0, 1.0, 1.0, 1) for day in days]
    featured = rolling_features(spark.createDataFrame(rows, SCHEMA))
    plan = featured._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    sizes = []

    def add(bars, order):
        sizes.append(bars.count())
        return bars

    in_pieces(spark.createDataFrame(rows, SCHEMA), ["trade_date"], F.floor(F.year("trade_date") / 5), 30, add)
    assert sizes == [3000, 2 * 2 * 29]


def test_coverage_invariant(spark):
    # With the -1 sentinel ingest never yields a NULL volume.
    rows = [r if r[9] is not None else r[:9] + (-1,) for r in build_bars()]
    featured = rolling_features(spark.createDataFrame(rows, SCHEMA))
    for r in feature_coverage(featured).collect():
        assert r.n_with_median <= r.n_with_mean == max(0, r.n_dated - 29)


def test_latest_features_take_last_row(spark):
    rows = build_bars()
    featured = rolling_features(spark.createDataFrame(rows, SCHEMA))
    got = {(r.sec_type, r.symbol): r for r in latest_features(featured).collect()}
    expected = {}
    for r in brute_force(rows, 30):
        if r[3] is None:
            continue
        k = (r[0], r[1])
        if k not in expected or _key(r[:10]) >= _key(expected[k][:10]):
            expected[k] = r
    assert set(got) == set(expected)
    for k, r in expected.items():
        assert (got[k].trade_date, got[k].volume, got[k].vol_moving_avg) == (r[3], r[9], r[10])


def test_approx_median_within_two_ranks(spark):
    rows = [r for r in build_bars() if r[3] is not None]
    approx = approx_rolling_median(spark.createDataFrame(rows, SCHEMA)).collect()
    exact = brute_force(rows, 30)
    assert _multiset(tuple(r)[:10] + (r.approx_median is None,) for r in approx) == _multiset(
        r[:10] + (r[11] is None,) for r in exact
    )
    # Bounds of the frames each bar value is seen with (copies see different frames).
    bounds = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for group in groups.values():
        dated = sorted(group, key=_key)
        for i in range(29, len(dated)):
            prices = sorted(f[8] for f in dated[i - 29 : i + 1] if f[8] is not None)
            if len(prices) == 30:
                bounds.setdefault(dated[i], []).append((prices[13], prices[16]))
    for r in approx:
        if r.approx_median is not None:
            assert any(lo <= r.approx_median <= hi for lo, hi in bounds[tuple(r)[:10]])


def test_latest_features_take_the_last_copy(spark):
    start = datetime.date(2020, 1, 1)
    rows = [
        ("stocks", "ZZ", "n", start + datetime.timedelta(days=d), 1.0, 1.0, 1.0, 1.0, float(d), 100 * d)
        for d in range(35)
    ]
    rows.append(rows[-1])
    featured = rolling_features(spark.createDataFrame(rows, SCHEMA), copy_numbers=True)
    got = latest_features(featured).first()
    frame = [r[9] for r in rows[-30:]]
    prices = sorted(r[8] for r in rows[-30:])
    assert got.vol_moving_avg == pytest.approx(sum(frame) / 30)
    assert got.adj_close_rolling_med == pytest.approx((prices[14] + prices[15]) / 2)


def test_training_rows_read_their_bars_once(spark, scratch):
    days = [datetime.date(2020, 1, 1) + datetime.timedelta(k) for k in range(40)]
    bars = [("stocks", "A", "Name", day, 1.0, 2.0, 0.5, 1.5, float(k), k) for k, day in enumerate(days)]
    spark.createDataFrame(bars, SCHEMA).write.parquet(f"{scratch}/bars")
    read = spark.sparkContext.accumulator(0)

    def counted(price):
        read.add(1)
        return price

    stored = spark.read.parquet(f"{scratch}/bars").withColumn("open", F.udf(counted, "double")("open"))
    assert len(training_set(rolling_features(stored)).collect()) == 11
    assert read.value == 40
