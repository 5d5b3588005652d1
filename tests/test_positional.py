"""The older job's pairing of features with rows, against a row-by-row computation."""

import random
import re
import statistics

import pytest

from pricecraft.operators.positional import positional_features
from pricecraft.sources.tables import PRICE_ROWS_SCHEMA, SYMBOL_META_SCHEMA, nullable

# "B.AA" and "AA" share the older rule's symbol "AA".
FILES = {
    "prices/stocks/AA.csv": 14,
    "prices/stocks/B.AA.csv": 3,
    "prices/stocks/CC.csv": 9,
    "prices/stocks/DD.csv": 1,
    "prices/stocks/EE.csv": 12,
    "prices/etfs/ZZ.csv": 7,
    "prices/etfs/YY.csv": 5,
}


def built_lines():
    rnd = random.Random(5)
    return [
        (path, i + 1, "2020-01-01" if i % 4 else None, 1.0, 1.0, 1.0, 1.0,
         None if rnd.random() < 0.05 else round(rnd.uniform(1, 9), 2), str(rnd.randint(0, 99)))
        for path, count in FILES.items()
        for i in range(count)
    ]


def listing(symbol, name):
    return (symbol, "Y", name, "Q", None, "N", 100.0, "N", None, None, None, "N")


def expected(lines, names, n, parts):
    """Parts, histories and pairing as plain lists."""
    out = []
    for kind in ("stocks", "etfs"):
        own = sorted(r for r in lines if r[0].split("/")[1] == kind)
        rows = []
        for r in own:
            symbol = r[0].split("/")[-1][:-4].split(".")[-1]
            rows += [(symbol, r, name) for name in names.get(symbol, [None])]
        values = []
        for symbol in sorted({r[0] for r in rows}):
            history = [r for r in rows if r[0] == symbol]
            for i, (_, line, _) in enumerate(history):
                frame = [r[1] for r in history[max(0, i - n + 1) : i + 1]]
                prices = [f[7] for f in frame]
                mean = sum(int(f[8]) for f in frame) / n if len(frame) == n else None
                median = statistics.median(prices) if len(frame) == n and None not in prices else None
                values.append((mean, median, line[0], line[1]))
        files = sorted({r[0] for r in own})
        bounds = [int(p * len(files) / parts[kind]) for p in range(parts[kind] + 1)]
        for part, (begin, end) in enumerate(zip(bounds, bounds[1:])):
            inside = [r for r in rows if r[1][0] in files[begin:end]]
            out += [(kind, part, i, r[1][0], r[1][1], r[2], *values[i]) for i, r in enumerate(inside)]
    return out


@pytest.mark.parametrize("n,parts,piece_rows", [(3, {"stocks": 2, "etfs": 1}, 5), (5, {"stocks": 5, "etfs": 2}, 100)])
def test_rows_take_the_features_at_their_place(spark, n, parts, piece_rows):
    lines = built_lines()
    names = {"AA": ["A one", "A two"], "CC": ["C"]}
    meta = [listing(symbol, name) for symbol, own in names.items() for name in own]
    frame = spark.createDataFrame(lines + lines[:6], nullable(PRICE_ROWS_SCHEMA))
    found = positional_features(frame, spark.createDataFrame(meta, nullable(SYMBOL_META_SCHEMA)), n, parts, piece_rows)
    columns = ["sec_type", "part", "place", "src_path", "line_no", "security_name"]
    columns += ["vol_moving_avg", "adj_close_rolling_med", "feature_path", "feature_line_no"]

    def rounded(rows):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)

    assert rounded(found.select(*columns).collect()) == rounded(expected(lines, names, n, parts))


def test_no_lines(spark):
    lines = spark.createDataFrame([], nullable(PRICE_ROWS_SCHEMA))
    assert positional_features(lines, spark.createDataFrame([], nullable(SYMBOL_META_SCHEMA))).isEmpty()


def test_no_join_sends_a_security_type_to_one_task(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    lines = spark.createDataFrame(built_lines(), nullable(PRICE_ROWS_SCHEMA))
    meta = spark.createDataFrame([listing("AA", "A one")], nullable(SYMBOL_META_SCHEMA))
    spark.conf.set(key, "-1")
    try:
        plan = positional_features(lines, meta)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(key)
    joined_by = re.findall(r"SortMergeJoin \[(.*?)\]", plan)
    assert joined_by and all("," in columns for columns in joined_by)
