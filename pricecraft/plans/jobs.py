"""The batch jobs: ingest, features, training, and the whole chain.

Each job reads what the job before it wrote and writes its own output with
``mode('overwrite')``, so a rerun replaces the previous output and a failed
job leaves the previous stage's table readable. Tables are Parquet,
partitioned by security type so that training reads only the stock folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.operators import datasets, model, restatements
from pricecraft.operators.calendar import period_bars
from pricecraft.operators.features import DEFAULT_WINDOW, rolling_features
from pricecraft.operators.ingest import clean_bars, quarantined_lines
from pricecraft.operators.model import ForestSetting
from pricecraft.sources.csv_files import read_price_csv, read_symbol_csv

# The setting used to fit a model when no tuning result is given: a mid-size
# forest from the search space that fits in seconds on a laptop.
DEFAULT_SETTING = ForestSetting(num_trees=50, min_leaf=4, max_depth=10)


@dataclass(frozen=True)
class RunPaths:
    """The outputs of one chain run, all under ``root``."""

    root: str

    @property
    def bars(self) -> str:
        return f"{self.root}/bars"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def overruled(self) -> str:
        return f"{self.root}/overruled"

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def tuning(self) -> str:
        return f"{self.root}/tuning"

    @property
    def fold_scores(self) -> str:
        return f"{self.root}/fold_scores"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"


def _write_by_type(df: DataFrame, path: str, partitions: int | None = None) -> None:
    if partitions:
        df = df.repartition(partitions, "sec_type", "symbol")
    df.write.mode("overwrite").partitionBy("sec_type").parquet(path)


def write_clean_bars(
    lines: DataFrame,
    meta: DataFrame,
    bars_path: str,
    quarantine_path: str,
    missing_volume: int | None = -1,
    legacy_symbols: bool = False,
    partitions: int | None = None,
) -> None:
    """Ingest: write the clean bars partitioned by security type and the
    rejected lines beside them. ``partitions`` rebalances the bars by symbol
    before the write; by default the scan's own split is kept."""
    bars = clean_bars(lines, meta, missing_volume, legacy_symbols)
    _write_by_type(bars, bars_path, partitions)
    quarantined_lines(lines).write.mode("overwrite").parquet(quarantine_path)


# Files that a folder of price CSV files becomes at most, by security type.
DEFAULT_FILES = {"stocks": 100, "etfs": 30}


def ingest_csv_folders(
    spark: SparkSession,
    folders: dict[str, str],
    listing_path: str,
    paths: RunPaths,
    files: dict[str, int] | None = None,
) -> None:
    """Ingest from files: one folder of per-symbol price CSV files for each
    security type, and the listing CSV at ``listing_path``.

    ``folders`` maps the security types to their folders. Each type's bars are
    dealt out evenly over at most as many files as ``files`` gives for it (100
    for stocks and 30 for ETFs by default), whatever the sizes of the price
    files. Lines with invalid dates go to the quarantine, with file and line
    number. A rerun replaces both tables.
    """
    limits = DEFAULT_FILES | (files or {})
    meta = read_symbol_csv(spark, listing_path)
    lines = {kind: read_price_csv(spark, folder, f"{kind}/") for kind, folder in folders.items()}
    # The types' tasks stay apart in the union, and each writes one file.
    bars = [clean_bars(rows, meta).repartition(limits[kind]) for kind, rows in lines.items()]
    _write_by_type(reduce(DataFrame.unionByName, bars), paths.bars)
    rejected = reduce(DataFrame.unionByName, map(quarantined_lines, lines.values()))
    rejected.write.mode("overwrite").parquet(paths.quarantine)


def settle_restated_days(lines: DataFrame, bars_path: str, overruled_path: str) -> None:
    """Write one bar for each security and day, the last line for it, and every other dated line
    to a record table, so that each distinct line is in exactly one of the two."""
    dated = restatements.dated_lines(lines)
    _write_by_type(restatements.settled_bars(dated), bars_path)
    settled = lines.sparkSession.read.parquet(bars_path)
    restatements.overruled_lines(dated, settled).write.mode("overwrite").parquet(overruled_path)


def write_period_bars(lines: DataFrame, path: str) -> None:
    """Write weekly and monthly bars, partitioned by period; a rerun replaces them."""
    settled = restatements.settled_bars(restatements.dated_lines(lines))
    period_bars(settled).write.mode("overwrite").partitionBy("period").parquet(path)


def write_feature_table(
    spark: SparkSession,
    bars_path: str,
    features_path: str,
    n: int = DEFAULT_WINDOW,
    partitions: int | None = None,
) -> None:
    """Features: read the bars table, add both rolling features and write the
    feature table partitioned by security type. The window shuffle already
    groups rows by symbol, so the write needs no further exchange unless
    ``partitions`` asks for another number of parts."""
    bars = spark.read.parquet(bars_path)
    _write_by_type(rolling_features(bars, n), features_path, partitions)


def read_training_set(spark: SparkSession, features_path: str) -> DataFrame:
    """Training rows from a feature table; the security-type filter prunes
    the ETF folder at the scan."""
    return datasets.training_set(spark.read.parquet(features_path))


def tune(
    tuning_rows: DataFrame,
    candidates: list[ForestSetting] | None = None,
    folds: int = datasets.DEFAULT_FOLDS,
    seed: int = datasets.DEFAULT_SEED,
    max_bins: int = model.DEFAULT_MAX_BINS,
) -> tuple[DataFrame, DataFrame]:
    """Cross-validated random search over ``tuning_rows``.

    Returns the per-fold scores and the per-candidate means with ``is_best``.
    The fold scores are small (candidates x folds rows) and built on the
    driver from the fitted models' metrics.
    """
    if candidates is None:
        candidates = model.draw_search_candidates(seed=seed)
    # Making folds reads the rows several times.
    rows = tuning_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = model.cross_validate(datasets.symbol_folds(rows, folds), candidates, seed, max_bins)
    finally:
        rows.unpersist()
    return scores, model.pick_best(scores)


@dataclass
class FittedForest:
    model: PipelineModel
    holdout: DataFrame
    metrics: DataFrame


def train_volume_forest(
    training: DataFrame,
    setting: ForestSetting = DEFAULT_SETTING,
    model_path: str | None = None,
    seed: int = datasets.DEFAULT_SEED,
    test_fraction: float = datasets.DEFAULT_TEST_FRACTION,
    max_bins: int = model.DEFAULT_MAX_BINS,
) -> FittedForest:
    """Fit on the training part of the hash split, predict the holdout and
    compute its metrics; save the model to ``model_path`` when given.

    The split rows are persisted once, so the fit's passes and the holdout
    scoring read the feature table only once.
    """
    split = datasets.train_test_split(training, test_fraction, seed).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = model.fit_forest(split.where(~F.col("is_test")), setting, seed, max_bins)
    if model_path:
        model.save_model(fitted, model_path)
    test = split.where(F.col("is_test")).select(*datasets.TRAINING_COLUMNS)
    holdout = model.predict(fitted, test)
    return FittedForest(fitted, holdout, model.regression_metrics(holdout))


def run_training_stage(
    spark: SparkSession,
    features_path: str,
    meta: DataFrame,
    paths: RunPaths,
    sample_n: int | None = datasets.DEFAULT_SAMPLE_SYMBOLS,
    candidates: list[ForestSetting] | None = None,
    seed: int = datasets.DEFAULT_SEED,
    max_bins: int = model.DEFAULT_MAX_BINS,
) -> DataFrame:
    """Tune on the histories of ``sample_n`` sampled symbols, fit the best
    setting on the 80% split of all training rows, save that model and
    return the holdout metrics (as written to ``paths.metrics``)."""
    training = read_training_set(spark, features_path)
    sampled = datasets.sample_symbols(meta, sample_n, seed)
    scores, tuned = tune(datasets.tuning_sample(training, sampled), candidates, seed=seed, max_bins=max_bins)
    scores.write.mode("overwrite").parquet(paths.fold_scores)
    tuned.write.mode("overwrite").parquet(paths.tuning)
    best = model.best_setting(spark.read.parquet(paths.tuning))
    fitted = train_volume_forest(training, best, paths.model, seed, max_bins=max_bins)
    fitted.metrics.write.mode("overwrite").parquet(paths.metrics)
    return spark.read.parquet(paths.metrics)


def run_full_refresh(
    lines: DataFrame,
    meta: DataFrame,
    paths: RunPaths,
    n: int = DEFAULT_WINDOW,
    sample_n: int | None = datasets.DEFAULT_SAMPLE_SYMBOLS,
    candidates: list[ForestSetting] | None = None,
    seed: int = datasets.DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Raw price lines to a saved, evaluated model: ingest, features, tuning
    and training, each stage reading the table the one before wrote."""
    spark = lines.sparkSession
    write_clean_bars(lines, meta, paths.bars, paths.quarantine, partitions=partitions)
    write_feature_table(spark, paths.bars, paths.features, n, partitions)
    return run_training_stage(spark, paths.features, meta, paths, sample_n, candidates, seed)
