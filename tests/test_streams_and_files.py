"""Streams equal their batch jobs across restarts; CSV files round-trip;
incremental updates equal a full recompute."""

import datetime
import os
import time

import pytest
from pyspark.sql import functions as F

from pricecraft.operators import ingest, model, scoring
from pricecraft.operators.features import rolling_features
from pricecraft.plans import jobs, queries
from pricecraft.sources import csv_files
from pricecraft.sources.tables import (
    PRICE_ROWS_SCHEMA,
    SYMBOL_META_SCHEMA,
    VOLUME_REQUESTS_SCHEMA,
    nullable,
    read_price_rows,
    read_symbol_meta,
)
from pricecraft.streaming.ingest_stream import IngestStreamPaths, read_landing_lines, run_ingest_stream
from pricecraft.streaming.score_stream import run_score_stream, write_replies


def _multiset(rows):
    counts = {}
    for r in rows:
        key = tuple(round(v, 9) if isinstance(v, float) and v == v else v for v in r)
        counts[key] = counts.get(key, 0) + 1
    return counts


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/.staging-{name}")
    part = [f for f in os.listdir(f"{folder}/.staging-{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/.staging-{name}/{part}", f"{folder}/{name}.parquet")


def test_ingest_stream_equals_batch_across_restarts(spark, data_root, scratch):
    lines = read_price_rows(spark, f"{data_root}/odd")
    meta = read_symbol_meta(spark, f"{data_root}/odd")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    paths = IngestStreamPaths(f"{scratch}/bars", f"{scratch}/quarantine", f"{scratch}/ck")
    first = lines.where(F.col("line_no") % 2 == 0)
    second = lines.where(F.col("line_no") % 2 == 1)
    _land(first, landing, "part-a")
    run_ingest_stream(spark, landing, meta, paths)
    run_ingest_stream(spark, landing, meta, paths)  # a restart with nothing new adds nothing
    _land(second, landing, "part-b")
    bars = run_ingest_stream(spark, landing, meta, paths)
    expected = ingest.clean_bars(lines, meta).collect()
    assert _multiset(tuple(r) for r in bars.select(*ingest.BAR_COLUMNS).collect()) == _multiset(
        tuple(r) for r in expected
    )
    quarantine = spark.read.parquet(paths.quarantine).collect()
    assert _multiset(tuple(r) for r in quarantine) == _multiset(
        tuple(r) for r in ingest.quarantined_lines(lines).collect()
    )


def test_score_stream_equals_table_with_copies_across_batches(spark, data_root, scratch):
    requests = spark.read.schema(nullable(VOLUME_REQUESTS_SCHEMA)).parquet(f"{data_root}/odd/volume_requests.parquet")
    train = spark.createDataFrame(
        [(float(i), float(i % 7), i * 3) for i in range(200)],
        "vol_moving_avg double, adj_close_rolling_med double, volume long",
    )
    fitted = model.fit_forest(train, model.ForestSetting(5, 1, 4), max_bins=32)
    model.save_model(fitted, f"{scratch}/model")
    landing = f"{scratch}/requests"
    os.makedirs(landing)
    cut = requests.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early = requests.where(F.col("received_at") <= F.lit(cut))
    late = requests.where(F.col("received_at") > F.lit(cut))
    # Copies of a few early requests land again in the later batch.
    _land(early, landing, "a")
    run_score_stream(spark, f"{scratch}/model", landing, f"{scratch}/replies", f"{scratch}/ck")
    _land(late.unionByName(early.limit(5)), landing, "b")
    replies = run_score_stream(spark, f"{scratch}/model", landing, f"{scratch}/replies", f"{scratch}/ck")
    expected = scoring.answer_requests(fitted, requests).collect()
    assert _multiset(tuple(r) for r in replies.collect()) == _multiset(tuple(r) for r in expected)


def test_invalid_requests_get_error_reply(spark):
    train = spark.createDataFrame(
        [(float(i), float(i), i) for i in range(50)], "vol_moving_avg double, adj_close_rolling_med double, volume long"
    )
    fitted = model.fit_forest(train, model.ForestSetting(3, 1, 3), max_bins=16)
    ts = datetime.datetime(2020, 4, 1)
    reqs = spark.createDataFrame(
        [(1, "c", ts, ts, " 3", "4"), (2, "c", ts, ts, "NaN", "4"), (3, "c", ts, ts, None, "1"), (3, "c", ts, ts, None, "1")],
        VOLUME_REQUESTS_SCHEMA,
    )
    got = {r.request_id: r for r in scoring.answer_requests(fitted, reqs).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].status == "ok" and got[1].prediction is not None
    assert '"predictors":{"vol_moving_avg":3.0,"adj_close_rolling_med":4.0}' in got[1].reply
    for k in (2, 3):
        assert got[k].status == "invalid" and got[k].prediction is None
        assert got[k].reply == '{"response":"' + scoring.INVALID_REPLY_TEXT.replace("'", "'") + '"}'


# Made-up price lines with awkward file names and volume text.
ODD_LINES = [
    ("prices/stocks/JIUK#.csv", 1, "2020-01-02", 1.0, 2.0, 0.5, 1.5, 1.25, "12,500"),
    ("prices/stocks/JIUK#.csv", 2, "2020-01-03", None, 2.0, 0.5, 1.5, float("nan"), ""),
    ("prices/stocks/KVNA W.csv", 5, "06/24/2016", 1.0, 2.0, 0.5, 1.5, 1.25, "  7 "),
    ("prices/stocks/KVNA W.csv", 9, None, 1.0, 2.0, 0.5, 1.5, 1.25, 'say "hi"'),
    ("prices/etfs/A+B.csv", 3, "2020-01-02", 1e-05, 2.0, 0.5, 1.5, 90000.0, "1e30"),
    ("prices/etfs/EE$F.csv", 1, "2020-01-02", 1.0, 2.0, 0.5, 1.5, 1.0, None),
]


def test_price_csv_roundtrip(spark, scratch):
    lines = spark.createDataFrame(ODD_LINES + ODD_LINES[:1], PRICE_ROWS_SCHEMA)
    root = f"{scratch}/landing"
    staged = csv_files.stage_price_csv(lines, root).collect()
    assert sorted(r.n_lines for r in staged) == [1, 1, 2, 2]
    back = csv_files.read_price_csv(spark, root).collect()
    ranks = {"JIUK#": {1: 1, 2: 2}, "KVNA W": {5: 1, 9: 2}, "A+B": {3: 1}, "EE$F": {1: 1}}
    expected = []
    for p, n, d, o, h, lo, c, a, v in ODD_LINES:
        stem = p.rsplit("/", 1)[1][:-4]
        expected.append((p, ranks[stem][n], d, o, h, lo, c, None if a != a else a, v or None))
    assert _multiset(tuple(r) for r in back) == _multiset(expected)


def test_staging_price_files_shuffles_once(spark, scratch):
    """Finding repeated lines and writing files share a shuffle and a sort."""
    lines = spark.createDataFrame(ODD_LINES, PRICE_ROWS_SCHEMA)
    plan = csv_files.stage_price_csv(lines, f"{scratch}/landing")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1


def test_reordered_header_is_an_error(spark, scratch):
    folder = f"{scratch}/landing/stocks"
    os.makedirs(folder)
    with open(f"{folder}/X.csv", "w") as f:
        f.write("Date,Open,High,Low,Close,Volume,Adj Close\n2020-01-02,1,2,0.5,1.5,100,1.2\n")
    with pytest.raises(Exception, match="CSV header does not conform to the schema"):
        csv_files.read_price_csv(spark, f"{scratch}/landing").collect()


def test_symbol_csv_roundtrip(spark, scratch):
    # Made-up listing rows with quotes, commas, blanks and the text NA.
    rows = [("NA", 'Name, "quoted" – Ltd ', "Y"), ("  AB", None, "N"), ("CD", "", "N"), ("NA", "other", "N")]
    meta = spark.createDataFrame(rows, "symbol string, security_name string, etf string")
    full = meta.select(
        *[
            (F.col(c) if c in meta.columns else F.lit(None).cast("double" if c == "round_lot_size" else "string")).alias(c)
            for _, c in csv_files.SYMBOL_CSV_COLUMNS
        ]
    )
    csv_files.stage_symbol_csv(full, f"{scratch}/symbols")
    back = csv_files.read_symbol_csv(spark, f"{scratch}/symbols").collect()
    assert _multiset(tuple(r) for r in back) == _multiset((s, n) for s, n, _ in rows)


BARS_SCHEMA = (
    "sec_type string, symbol string, security_name string, trade_date date, open double, "
    "high double, low double, close double, adj_close double, volume long"
)


def _bars(days=80):
    out = []
    for sym in ["AA", "BB"]:
        for d in range(days):
            day = datetime.date(2019, 12, 1) + datetime.timedelta(d)
            out.append(("stocks", sym, "n", day, 1.0, 1.0, 1.0, 1.0, float(d % 13), d * 10))
        out.append(out[-5])
    return out


def test_request_latency_by_client(spark):
    t0 = datetime.datetime(2020, 4, 1, 12, 0, 0)
    s = datetime.timedelta(seconds=1)
    # Made-up request log: a copy, a missing send time, clock skew and a late request.
    reqs = spark.createDataFrame(
        [
            (1, "a", t0, t0 + 2 * s, "1", "1"),
            (1, "a", t0, t0 + 2 * s, "1", "1"),
            (2, "a", None, t0, "1", "1"),
            (3, "a", t0 + 5 * s, t0, "1", "1"),
            (4, "a", t0, t0 + 3600 * s, "1", "1"),
            (5, "b", t0, t0, "1", "1"),
        ],
        VOLUME_REQUESTS_SCHEMA,
    )
    got = {r.client_id: r for r in scoring.request_latency_by_client(reqs).collect()}
    a = got["a"]
    assert (a.n_requests, a.n_missing_sent_at, a.n_sent_after_arrival, a.n_late) == (4, 1, 1, 1)
    assert a.mean_delay_seconds == pytest.approx((2 + 3600) / 2) and a.max_delay_seconds == 3600
    assert (got["b"].n_requests, got["b"].n_late, got["b"].max_delay_seconds) == (1, 0, 0)


def test_requests_are_answered_however_late_they_land(spark, scratch):
    """Made-up requests, a day and more apart, the oldest one landing last."""

    class Echo:
        def transform(self, rows):
            return rows.withColumn("prediction", F.lit(1.0))

    def land(*rows):
        return spark.createDataFrame(
            [(i, "c", None, datetime.datetime(2020, 4, day), "1", "2\n" if i == 9 else "2") for i, day in rows],
            VOLUME_REQUESTS_SCHEMA,
        )

    path = f"{scratch}/replies"
    write_replies(Echo(), land((1, 20), (1, 20)), 0, path)
    for _ in range(2):
        write_replies(Echo(), land((1, 20), (2, 3), (9, 20)), 1, path)
    replies = spark.read.parquet(path).select("request_id", "status").collect()
    assert sorted(map(tuple, replies)) == [(1, "ok"), (2, "ok"), (9, "invalid")]  # a line break is no part of a number


def test_old_files_are_ingested(spark, scratch):
    landing = f"{scratch}/landing"
    for number, age_days in enumerate((0, 30)):
        row = (f"prices/stocks/A{number}.csv", 1, "2020-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, "5")
        spark.createDataFrame([row], PRICE_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for name in os.listdir(landing):
            if number and name.endswith(".parquet") and name not in first:
                os.utime(f"{landing}/{name}", (time.time() - age_days * 86400,) * 2)
        first = set(os.listdir(landing))
        lines = read_landing_lines(spark, landing)
        query = lines.writeStream.format("parquet").option("path", f"{scratch}/out")
        query.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_ingest_from_csv_folders_equals_ingest_from_tables(spark, data_root, scratch):
    lines = read_price_rows(spark, f"{data_root}/sf0.001").dropDuplicates(["src_path", "line_no"])
    # Made-up symbols that Spark's readers would skip as hidden files.
    odd = [(f"prices/{path}", 1, "2020-01-02", 1.0, 2.0, 0.5, 1.5, 1.25, "7") for path in ("stocks/_AB.csv", "etfs/.C+D.csv", "etfs/+E.csv")]
    lines = lines.union(spark.createDataFrame(odd, PRICE_ROWS_SCHEMA))
    meta = read_symbol_meta(spark, f"{data_root}/sf0.001")
    csv_files.stage_price_csv(lines, f"file://{scratch}/landing").count()
    csv_files.stage_symbol_csv(meta, f"{scratch}/listing")
    with open(f"{scratch}/landing/prices/stocks/notes.txt", "w") as f:
        f.write("no prices")
    paths = jobs.RunPaths(f"{scratch}/run")
    folders = {kind: f"{scratch}/landing/prices/{kind}" for kind in ("stocks", "etfs")}

    def files_of(kind):
        return sum(name.endswith(".parquet") for name in os.listdir(f"{paths.bars}/sec_type={kind}"))

    expected = _multiset(map(tuple, ingest.clean_bars(lines, meta).collect()))
    rejected = {(r.src_path.removeprefix("prices/"), r.line_no) for r in ingest.quarantined_lines(lines).collect()}
    for limits, most in (({"stocks": 3, "etfs": 2}, (3, 2)), ({}, (100, 30))):
        jobs.ingest_csv_folders(spark, folders, f"{scratch}/listing", paths, limits)
        got = spark.read.parquet(paths.bars).select(*ingest.BAR_COLUMNS)
        assert _multiset(map(tuple, got.collect())) == expected
        assert 1 <= files_of("stocks") <= most[0] and 1 <= files_of("etfs") <= most[1]
        assert {(r.src_path, r.line_no) for r in spark.read.parquet(paths.quarantine).collect()} == rejected


def test_full_refresh_can_be_repeated(spark, data_root, scratch):
    lines, meta = read_price_rows(spark, f"{data_root}/sf0.01"), read_symbol_meta(spark, f"{data_root}/sf0.01")
    paths = jobs.RunPaths(scratch)
    small = [model.ForestSetting(3, 4, 2), model.ForestSetting(3, 4, 3)]
    runs = []
    for _ in range(2):
        metrics = jobs.run_full_refresh(lines, meta, paths, sample_n=None, candidates=small).collect()
        tables = [spark.read.parquet(p) for p in (paths.bars, paths.features, paths.fold_scores, paths.tuning)]
        runs.append((metrics[0].n, [t.count() for t in tables]))
    assert runs[0] == runs[1]
    assert runs[0][1][2:] == [10, 2]


@pytest.fixture()
def table_folder(spark, scratch):
    """Tables made up for the test, each a folder of several files."""
    days = [datetime.date(2020, 1, 1) + datetime.timedelta(i) for i in range(60)]
    lines = [
        (f"prices/stocks/{name}.csv", i + 1, str(day), 1.0, 2.0, 0.5, 1.5, 1.0 + i % 7, str(100 * i))
        for name in ("AA", "BB")
        for i, day in enumerate(days)
    ]
    lines.append(("prices/stocks/AA.csv", 61, "no day", 1.0, 2.0, 0.5, 1.5, 1.5, "7"))
    at = datetime.datetime(2020, 4, 1)
    requests = [(i, "c", at, at, str(100.0 * i), "2.5") for i in range(20)]
    tables = {
        "price_rows": spark.createDataFrame(lines, PRICE_ROWS_SCHEMA),
        "symbol_meta": spark.createDataFrame([("AA",) + (None,) * 11], nullable(SYMBOL_META_SCHEMA)),
        "volume_requests": spark.createDataFrame(requests, VOLUME_REQUESTS_SCHEMA),
    }
    for name, rows in tables.items():
        rows.repartition(3).write.parquet(f"{scratch}/tables/{name}.parquet")
    return f"{scratch}/tables"


def test_ingest_stream_reads_a_table_of_several_files(spark, table_folder):
    streamed = queries.ingest_price_stream(spark, table_folder).collect()
    assert len(streamed) == 120
    assert _multiset(streamed) == _multiset(queries.clean_price_bars(spark, table_folder).collect())


def test_score_stream_reads_a_table_of_several_files(spark, table_folder):
    replies = queries.score_request_stream(spark, table_folder).collect()
    assert sorted(r.request_id for r in replies) == list(range(20))
    assert all(r.status == "ok" and r.prediction is not None for r in replies)
