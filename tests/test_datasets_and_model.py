"""Training data, the hash split, folds, metrics and the forest."""

import datetime
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecraft.operators import datasets, model
from pricecraft.plans import jobs

TRAIN_SCHEMA = "symbol string, trade_date date, volume long, vol_moving_avg double, adj_close_rolling_med double"


def planted_rows(n_symbols=12, days=150, seed=5):
    """Volume is a known function of the two features plus a little noise."""
    rnd = random.Random(seed)
    rows = []
    for s in range(n_symbols):
        for d in range(days):
            mean = rnd.uniform(1_000, 100_000)
            median = rnd.uniform(1, 50)
            volume = int(mean * (2 if median > 25 else 1) + rnd.gauss(0, 500))
            rows.append((f"S{s:02d}", datetime.date(2010, 1, 1) + datetime.timedelta(d), volume, mean, median))
    return rows


def test_metrics_example(spark):
    df = spark.createDataFrame([(10, 12.0), (20, 18.0), (30, 33.0), (40, 40.0)], "volume long, prediction double")
    r = model.regression_metrics(df).first()
    assert (r.n, r.mae, r.mse) == (4, 1.75, 4.25)
    assert r.r2 == pytest.approx(0.966, abs=1e-3)


def test_metrics_constant_label_has_no_r2(spark):
    df = spark.createDataFrame([(5, 4.0), (5, 6.0)], "volume long, prediction double")
    assert model.regression_metrics(df).first().r2 is None


def test_sample_is_reproducible_and_bounded(spark):
    meta = spark.createDataFrame([(f"S{i}",) for i in range(50)] + [("S1",)], "symbol string")
    a = {r.symbol for r in datasets.sample_symbols(meta.repartition(3), 10).collect()}
    b = {r.symbol for r in datasets.sample_symbols(meta.repartition(7), 10).collect()}
    assert a == b and len(a) == 10
    assert datasets.sample_symbols(meta, 100).count() == 50
    assert datasets.sample_symbols(meta, 0).count() == 50


def test_split_is_complete_disjoint_and_near_twenty_percent(spark):
    rows = planted_rows(n_symbols=20, days=600)
    df = spark.createDataFrame(rows, TRAIN_SCHEMA)
    split = datasets.train_test_split(df)
    assert split.count() == len(rows)
    share = split.where("is_test").count() / len(rows)
    assert 0.19 <= share <= 0.21
    again = datasets.train_test_split(df.repartition(5)).where("is_test").count()
    assert again == split.where("is_test").count()
    per_symbol = split.groupBy("symbol").agg(F.countDistinct("is_test").alias("k")).collect()
    assert all(r.k == 2 for r in per_symbol)


def test_folds_hold_out_whole_contiguous_symbols(spark):
    df = spark.createDataFrame(planted_rows(n_symbols=12, days=3), TRAIN_SCHEMA)
    folded = datasets.symbol_folds(df).select("symbol", "fold").distinct().orderBy("symbol").collect()
    folds = [r.fold for r in folded]
    assert folds == sorted(folds)
    sizes = [folds.count(k) for k in range(5)]
    assert sizes == [3, 3, 2, 2, 2]
    with pytest.raises(ValueError):
        datasets.symbol_folds(df.where(F.col("symbol") < "S03"))


def test_forest_learns_planted_signal_and_reloads(spark, scratch):
    df = spark.createDataFrame(planted_rows(), TRAIN_SCHEMA)
    fitted = jobs.train_volume_forest(df, model.ForestSetting(20, 2, 8), f"{scratch}/model", max_bins=64)
    m = fitted.metrics.first()
    assert m.r2 > 0.8 and m.mae >= 0 and m.mse >= m.mae**2
    lo, hi = df.agg(F.min("volume"), F.max("volume")).first()
    preds = fitted.holdout.collect()
    assert all(lo <= r.prediction <= hi for r in preds)
    reloaded = model.load_model(f"{scratch}/model")
    again = {(r.symbol, r.trade_date): r.prediction for r in reloaded.transform(fitted.holdout.drop("prediction")).collect()}
    assert all(again[(r.symbol, r.trade_date)] == r.prediction for r in preds)


def test_cross_validation_scores_every_candidate_and_fold(spark):
    df = spark.createDataFrame(planted_rows(n_symbols=10, days=40), TRAIN_SCHEMA)
    candidates = [model.ForestSetting(5, 1, 3), model.ForestSetting(5, 4, 5)]
    scores, tuned = jobs.tune(df, candidates, max_bins=32)
    rows = scores.collect()
    assert len(rows) == 10
    assert all(r.n_train + r.n_test == 400 for r in rows)
    best = tuned.where("is_best").collect()
    assert len(best) == 1
    means = {r.draw_order: r.mean_r2 for r in tuned.collect()}
    assert best[0].mean_r2 == max(means.values()) and all(v <= 1 for v in means.values())


def test_search_draws_ten_of_thirty_six(spark):
    drawn = model.draw_search_candidates()
    assert len(model.search_grid()) == 36 and len(drawn) == 10 and len(set(drawn)) == 10
    assert drawn == model.draw_search_candidates()


def test_search_grows_deep_forests_without_a_job_for_each(spark):
    df = spark.createDataFrame(planted_rows(n_symbols=10, days=100), TRAIN_SCHEMA)
    candidates = [model.ForestSetting(100, 1, None), model.ForestSetting(60, 4, 8), model.ForestSetting(30, 1, 1)]
    status, group = spark.sparkContext.statusTracker(), "deep-search"
    spark.sparkContext.setJobGroup(group, group)
    try:
        scores = {(r.draw_order, r.fold): r.r2 for r in jobs.tune(df, candidates, max_bins=64)[0].collect()}
        n_jobs = len(status.getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert len(scores) == 15 and n_jobs < 60
    for fold in range(5):
        assert scores[0, fold] > 0.9 and scores[1, fold] > 0.9 and 0.3 < scores[2, fold] < 0.9


def most_tasks(spark, run):
    """Tasks in the largest stage of ``run()``, in a session that merges small partitions."""
    status, group, key = spark.sparkContext.statusTracker(), str(uuid.uuid4()), "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    spark.conf.set(key, "false")
    spark.sparkContext.setJobGroup(group, group)
    try:
        run()
        stages = [stage for job in status.getJobIdsForGroup(group) for stage in status.getJobInfo(job).stageIds]
        return max(info.numTasks for stage in stages if (info := status.getStageInfo(stage)))
    finally:
        spark.sparkContext.setJobGroup("", "")
        spark.conf.unset(key)


def test_forests_are_fitted_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(model, "ROWS_PER_TASK", 500)
    rows = spark.createDataFrame(planted_rows(), TRAIN_SCHEMA).coalesce(1).persist()
    assert most_tasks(spark, lambda: model.fit_forest(rows, model.ForestSetting(3, 1, 3), max_bins=16)) == 4
    rows.unpersist()


def test_a_deep_forest_takes_no_more_jobs_than_a_shallow_one(spark):
    rows = spark.createDataFrame(planted_rows(), TRAIN_SCHEMA).persist()
    rows.count()
    status, n_jobs = spark.sparkContext.statusTracker(), []
    for depth in (2, None):
        group = f"fit-{depth}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            model.fit_forest(rows, model.ForestSetting(5, 1, depth), max_bins=32)
            n_jobs.append(len(status.getJobIdsForGroup(group)))
        finally:
            spark.sparkContext.setJobGroup("", "")
    rows.unpersist()
    assert n_jobs[0] == n_jobs[1]
