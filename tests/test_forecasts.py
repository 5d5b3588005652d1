"""Next-day features, splits by day, model promotion, settled days and request drift."""

import datetime
import random
from collections import Counter

import pytest

from pricecraft.operators import drift, model
from pricecraft.operators.features import rolling_features
from pricecraft.sources.tables import VOLUME_REQUESTS_SCHEMA

BARS = "sec_type string, symbol string, security_name string, trade_date date, adj_close double, volume long"
TRAINING = "symbol string, trade_date date, volume long, vol_moving_avg double, adj_close_rolling_med double"
SMALL = model.ForestSetting(num_trees=5, min_leaf=1, max_depth=4)


def day(number):
    return datetime.date(2019, 1, 1) + datetime.timedelta(number)


def random_bars(seed=4, symbols=("A", "B", "E")):
    """Made-up bars with gaps, several rows for some days, copies, missing prices and dates."""
    draw = random.Random(seed)
    rows = []
    for symbol in symbols:
        for number in sorted(draw.sample(range(60), 35)):
            for _ in range(draw.choice([1, 1, 1, 2, 3])):
                price = draw.choice([None, 5.0, *range(1, 30)])
                row = ("etfs" if symbol == "E" else "stocks", symbol, "n", day(number), price and float(price), draw.randrange(-1, 9))
                rows += [row] * draw.choice([1, 1, 1, 4])
    return rows + [("stocks", "A", "n", None, 1.0, 5)] * 2


def last_known(rows, n):
    """Each label with the features that the last row of an earlier day has, one label at a time."""
    nulls_last = lambda v: (v is None, v or 0)
    result = Counter()
    for symbol in {r[1] for r in rows if r[0] == "stocks"}:
        own = sorted((r for r in rows if r[1] == symbol and r[3]), key=lambda r: (r[3], r[5], nulls_last(r[4])))
        for label in own:
            before = [i for i, r in enumerate(own) if r[3] < label[3]]
            if not before or before[-1] + 1 < n:
                continue
            frame = own[before[-1] + 1 - n : before[-1] + 1]
            prices = sorted(r[4] for r in frame if r[4] is not None)
            if len(prices) == n:
                result[symbol, label[3], label[5], frame[-1][3], sum(r[5] for r in frame) / n, prices[n // 2]] += 1
    return result


def training_rows(days=50, seed=2, surprise=0):
    """Made-up rows whose volume follows the mean, by ``surprise`` more from day 40 on."""
    draw = random.Random(seed)
    rows = []
    for number in range(days):
        for symbol in "ABCD":
            mean = draw.uniform(0, 1000)
            rows.append((symbol, day(number), int(mean) + (surprise if number >= 40 else 0), mean, draw.uniform(1, 9)))
    return rows


def test_drift_equals_brute_force(spark):
    draw = random.Random(12)
    value = lambda: draw.choice([-0.0, 0.0, 5.0, 5.0, round(draw.gauss(10, 5), 1)])
    learned = [(value(), value()) for _ in range(300)]
    requests = []
    for number in range(400):
        at = datetime.datetime(2020, 4, 1 + draw.choice([0, 0, 0, 1, 2]), draw.randrange(24), tzinfo=datetime.timezone.utc)
        texts = [draw.choice(["x", None]) if draw.random() < 0.1 else str(value() + at.day) for _ in range(2)]
        requests.append((number, "c", None, at, *texts))
    late = datetime.datetime(2020, 4, 9, 23, 59, 59, tzinfo=datetime.timezone.utc)
    requests += requests[:50] + [(900, "c", None, late, "1e9", "-1e9")]
    training = spark.createDataFrame(learned, "vol_moving_avg double, adj_close_rolling_med double")
    log = spark.createDataFrame(requests, VOLUME_REQUESTS_SCHEMA)
    got = {(r.request_day, r.feature): r for r in drift.request_feature_drift(log, training).collect()}

    days = {}
    for r in {r[0]: r for r in requests}.values():
        if None not in r[4:] and "x" not in r[4:]:
            days.setdefault(r[3].date(), []).append((float(r[4]), float(r[5])))
    assert len(got) == 2 * len(days) == 8
    for date, sent in days.items():
        for place, feature in enumerate(("vol_moving_avg", "adj_close_rolling_med")):
            known, own = [r[place] for r in learned], [r[place] for r in sent]
            share = lambda values, x: sum(v <= x for v in values) / len(values)
            r = got[date, feature]
            assert r.n_requests == len(own)
            assert (r.n_below, r.n_above) == (sum(v < min(known) for v in own), sum(v > max(known) for v in own))
            assert r.ks_distance == pytest.approx(max(abs(share(own, x) - share(known, x)) for x in known + own))
    with pytest.raises(ValueError, match="no training rows"):
        drift.request_feature_drift(log, training.limit(0))


def forecast_rows(**options):
    """Made-up rows with next-day features."""
    return [(*r[:3], r[1] - datetime.timedelta(1), *r[3:]) for r in training_rows(**options)]


FORECAST = "symbol string, trade_date date, volume long, feature_date date, vol_moving_avg double, adj_close_rolling_med double"
