"""Ready-to-run jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding
``price_rows.parquet``, ``symbol_meta.parquet`` and
``volume_requests.parquet`` and returns a DataFrame. Jobs that write tables,
models or stream progress do so in a fresh folder under the session's shared
output root (see :mod:`pricecraft.plans.workspace`) and return what they
wrote, read back.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.operators import audits, calendar, datasets, drift, features, ingest, model, positional, scoring
from pricecraft.plans import jobs
from pricecraft.plans.workspace import new_run_dir
from pricecraft.sources.csv_files import read_price_csv, read_symbol_csv, stage_price_csv, stage_symbol_csv
from pricecraft.sources.tables import read_price_rows, read_symbol_meta, read_volume_requests, table_stream_path
from pricecraft.streaming.ingest_stream import IngestStreamPaths, run_ingest_stream
from pricecraft.streaming.score_stream import run_score_stream

# Window length of the custom-window job.
CUSTOM_WINDOW = 5


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_price_rows(spark, data_dir), read_symbol_meta(spark, data_dir)


def _bars(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    lines, meta = _inputs(spark, data_dir)
    return ingest.clean_bars(lines, meta, **options)


def _features(
    spark: SparkSession, data_dir: str, n: int = features.DEFAULT_WINDOW, copy_numbers: bool = False, **options
) -> DataFrame:
    return features.rolling_features(_bars(spark, data_dir, **options), n, copy_numbers=copy_numbers)


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.training_set(_features(spark, data_dir))


def _tuning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    sampled = datasets.sample_symbols(read_symbol_meta(spark, data_dir))
    # Frames never cross symbols, so the others need no features.
    bars = _bars(spark, data_dir)
    own = bars.join(sampled.select("symbol").distinct(), "symbol", "left_semi").select(bars.columns)
    return datasets.tuning_sample(datasets.training_set(features.rolling_features(own)), sampled)


# Ingest and its audits.


def clean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.cleaned_volume(read_price_rows(spark, data_dir))


def parse_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parsed_dates(read_price_rows(spark, data_dir))


def symbol_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.price_files(read_price_rows(spark, data_dir))


def legacy_symbol_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.legacy_symbols(read_price_rows(spark, data_dir))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.symbol_collisions(ingest.legacy_symbols(read_price_rows(spark, data_dir)))


def enrich_security_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.security_names(*_inputs(spark, data_dir))


def unmatched_price_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unmatched_price_symbols(*_inputs(spark, data_dir))


def unpriced_meta_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unpriced_meta_symbols(*_inputs(spark, data_dir))


def duplicate_meta_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_meta_symbols(read_symbol_meta(spark, data_dir))


def duplicate_trade_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_trade_days(read_price_rows(spark, data_dir))


def file_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.file_order_violations(read_price_rows(spark, data_dir))


def ingest_quality_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.ingest_quality_by_symbol(*_inputs(spark, data_dir))


def clean_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a bars table and a quarantine; returns the bars table."""
    paths = jobs.RunPaths(new_run_dir(spark, "ingest"))
    jobs.write_clean_bars(*_inputs(spark, data_dir), paths.bars, paths.quarantine)
    return spark.read.parquet(paths.bars).select(*ingest.BAR_COLUMNS)


def quarantined_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a bars table and a quarantine; returns the quarantine."""
    paths = jobs.RunPaths(new_run_dir(spark, "ingest"))
    jobs.write_clean_bars(*_inputs(spark, data_dir), paths.bars, paths.quarantine)
    return spark.read.parquet(paths.quarantine)


def clean_price_bars_legacy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bars(spark, data_dir, legacy_symbols=True)


def weekly_and_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars of whole weeks and months as a table partitioned by period; returns the table."""
    path = f"{new_run_dir(spark, 'periods')}/bars"
    jobs.write_period_bars(read_price_rows(spark, data_dir), path)
    return spark.read.parquet(path).select(*calendar.PERIOD_COLUMNS)


# Rolling features.


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then build the feature table from the written bars table."""
    paths = jobs.RunPaths(new_run_dir(spark, "features"))
    jobs.write_clean_bars(*_inputs(spark, data_dir), paths.bars, paths.quarantine)
    jobs.write_feature_table(spark, paths.bars, paths.features)
    return spark.read.parquet(paths.features).select(*ingest.BAR_COLUMNS, *features.FEATURE_COLUMNS)


def rolling_mean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).select("sec_type", "symbol", "trade_date", "volume", "vol_moving_avg")


def rolling_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).select(
        "sec_type", "symbol", "trade_date", "adj_close", "adj_close_rolling_med"
    )


def approx_rolling_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.approx_rolling_median(_bars(spark, data_dir)).select(
        "sec_type", "symbol", "trade_date", "adj_close", "approx_median"
    )


def legacy_positional_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return positional.positional_features(*_inputs(spark, data_dir))


def rolling_features_custom_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, CUSTOM_WINDOW)


def rolling_features_null_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, missing_volume=None)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_coverage(_features(spark, data_dir))


def latest_symbol_features(spark: SparkSession, data_dir: str) -> DataFrame:
    recent = features.last_bars(_bars(spark, data_dir))
    return features.latest_features(features.rolling_features(recent, copy_numbers=True))


# Training data.


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training(spark, data_dir)


def sample_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.sample_symbols(read_symbol_meta(spark, data_dir))


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tuning_rows(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.train_test_split(_training(spark, data_dir))


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.symbol_folds(_tuning_rows(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the 30-row mean volume taken as a naive prediction."""
    return model.regression_metrics(_training(spark, data_dir), prediction="vol_moving_avg")


# Forecasting.


# Tuning and training.

_TUNING_COLUMNS = ["num_trees", "min_leaf", "max_depth", "mean_r2", "is_best"]
_HOLDOUT_COLUMNS = ["symbol", "trade_date", "volume", "prediction"]
_FOLD_COLUMNS = ["num_trees", "min_leaf", "max_depth", "fold", "n_train", "n_test", "r2"]


def cv_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, _ = jobs.tune(_tuning_rows(spark, data_dir))
    return scores.select(*_FOLD_COLUMNS)


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tuned = jobs.tune(_tuning_rows(spark, data_dir))
    return tuned.select(*_TUNING_COLUMNS)


def tune_forest_full_data(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tuned = jobs.tune(_training(spark, data_dir))
    return tuned.select(*_TUNING_COLUMNS)


def _fit(spark: SparkSession, data_dir: str, job: str) -> tuple[jobs.RunPaths, jobs.FittedForest]:
    paths = jobs.RunPaths(new_run_dir(spark, job))
    return paths, jobs.train_volume_forest(_training(spark, data_dir), model_path=paths.model)


def train_volume_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default setting on the 80% split, save it, return the metrics."""
    _, fitted = _fit(spark, data_dir, "train")
    return fitted.metrics


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fitted = _fit(spark, data_dir, "train")
    return fitted.holdout.select(*_HOLDOUT_COLUMNS)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model, load it in a new session and predict the holdout again."""
    paths, fitted = _fit(spark, data_dir, "roundtrip")
    holdout_path = f"{paths.root}/holdout"
    reloaded_path = f"{paths.root}/reloaded"
    fitted.holdout.write.mode("overwrite").parquet(holdout_path)
    fresh = spark.newSession()
    reloaded = model.load_model(paths.model, fresh)
    rows = fresh.read.parquet(holdout_path)
    again = reloaded.transform(rows.withColumnRenamed("prediction", "saved_prediction"))
    again.select(
        "symbol",
        "trade_date",
        "volume",
        F.col("saved_prediction").alias("prediction"),
        F.col("prediction").alias("reloaded_prediction"),
    ).write.mode("overwrite").parquet(reloaded_path)
    return spark.read.parquet(reloaded_path)


def run_training_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """From a written feature table: tune on 100 symbols, fit, save, evaluate."""
    paths = jobs.RunPaths(new_run_dir(spark, "training"))
    lines, meta = _inputs(spark, data_dir)
    jobs.write_clean_bars(lines, meta, paths.bars, paths.quarantine)
    jobs.write_feature_table(spark, paths.bars, paths.features)
    return jobs.run_training_stage(spark, paths.features, meta, paths)


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.RunPaths(new_run_dir(spark, "refresh"))
    return jobs.run_full_refresh(*_inputs(spark, data_dir), paths)


# Scoring.


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.validate_requests(read_volume_requests(spark, data_dir))


def parse_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = scoring.dedupe_requests(read_volume_requests(spark, data_dir))
    return scoring.parse_request_features(requests).select("request_id", *datasets.FEATURES)


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.dedupe_requests(read_volume_requests(spark, data_dir))


def request_latency_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.request_latency_by_client(read_volume_requests(spark, data_dir))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, how far the requests' predictors are from the training rows."""
    return drift.request_feature_drift(read_volume_requests(spark, data_dir), _training(spark, data_dir))


def score_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then answer every logged request with the
    model loaded from its saved folder; the replies are written as a table."""
    paths, _ = _fit(spark, data_dir, "score")
    saved = model.load_model(paths.model)
    replies_path = f"{paths.root}/replies"
    scoring.answer_requests(saved, read_volume_requests(spark, data_dir)).write.mode("overwrite").parquet(
        replies_path
    )
    return spark.read.parquet(replies_path)


def score_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    paths, _ = _fit(spark, data_dir, "score")
    saved = model.load_model(paths.model)
    latest = latest_symbol_features(spark, data_dir).where(
        (F.col("sec_type") == "stocks")
        & F.col("vol_moving_avg").isNotNull()
        & F.col("adj_close_rolling_med").isNotNull()
    )
    return scoring.score_features(saved, latest).select(
        "symbol", "trade_date", *datasets.FEATURES, "prediction"
    )


# Streams.


def ingest_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price lines in ``data_dir`` into a bars table and a
    quarantine; returns the bars table once every landed file is processed."""
    root = new_run_dir(spark, "ingest-stream")
    paths = IngestStreamPaths(f"{root}/bars", f"{root}/quarantine", f"{root}/checkpoints")
    meta = read_symbol_meta(spark, data_dir)
    bars = run_ingest_stream(spark, table_stream_path(data_dir, "price_rows"), meta, paths, file_glob="*")
    return bars.select(*ingest.BAR_COLUMNS)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then answer the requests in ``data_dir`` as a
    stream with the saved model; returns the replies table."""
    paths, _ = _fit(spark, data_dir, "score-stream")
    return run_score_stream(
        spark,
        paths.model,
        table_stream_path(data_dir, "volume_requests"),
        f"{paths.root}/replies",
        f"{paths.root}/checkpoints/replies",
        file_glob="*",
    )


# CSV files.


def price_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the price lines as per-symbol CSV files and read them back."""
    root = f"{new_run_dir(spark, 'price-csv')}/landing"
    staged = stage_price_csv(read_price_rows(spark, data_dir), root)
    staged.agg(F.sum("n_lines")).first()
    return read_price_csv(spark, root)


def symbol_meta_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the listing metadata as one CSV file and read back the symbol
    and security name by header name."""
    path = f"{new_run_dir(spark, 'symbol-csv')}/symbols"
    stage_symbol_csv(read_symbol_meta(spark, data_dir), path)
    return read_symbol_csv(spark, path)


def ingest_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the price lines and the listing as CSV files, then ingest these; returns the bars table."""
    paths = jobs.RunPaths(new_run_dir(spark, "ingest-csv"))
    landing, listing = f"{paths.root}/landing", f"{paths.root}/listing"
    stage_price_csv(read_price_rows(spark, data_dir), landing).agg(F.sum("n_lines")).first()
    stage_symbol_csv(read_symbol_meta(spark, data_dir), listing)
    folders = {kind: f"{landing}/prices/{kind}" for kind in ("stocks", "etfs")}
    jobs.ingest_csv_folders(spark, folders, listing, paths)
    return spark.read.parquet(paths.bars).select(*ingest.BAR_COLUMNS)
