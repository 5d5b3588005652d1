"""The volume model: a random forest of volume on the two rolling features,
tuned by cross-validated random search and saved as a ``PipelineModel``.

The training data stays distributed: the executors sum each tree's sample over
the bins of the features and grow the trees, and the driver holds only the
model. Metrics are one aggregate over the scored rows.
"""

from __future__ import annotations

import itertools
import random
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from pricecraft.operators import forest_model
from pricecraft.operators.datasets import DEFAULT_SEED, FEATURES, LABEL
from pricecraft.operators.forest_search import held_out_scores

# The search space: number of trees, minimum rows per leaf and depth, where
# None means unlimited depth.
NUM_TREES = [50, 100, 150]
MIN_LEAF = [1, 2, 3, 4]
MAX_DEPTH = [5, 10, None]

# Candidates drawn from the 36 combinations.
DEFAULT_CANDIDATES = 10

# The deepest tree; "unlimited" depth is capped here.
ENGINE_MAX_DEPTH = 30

# Split candidates per feature. Volume is heavy-tailed, so fine bins matter for fit quality.
DEFAULT_MAX_BINS = 128

# Rows that are worth a task of their own while a forest is fitted. Every task passes
# on sums for each tree, which costs more than the rows themselves when tasks are small.
# So once every core has a few tasks, these take more rows, up to a limit.
ROWS_PER_TASK = 50_000
TASKS_PER_CORE = 3
MOST_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ForestSetting:
    num_trees: int
    min_leaf: int
    max_depth: int | None

    @property
    def engine_depth(self) -> int:
        return ENGINE_MAX_DEPTH if self.max_depth is None else self.max_depth


def search_grid() -> list[ForestSetting]:
    """All 36 combinations of the search space."""
    return [ForestSetting(t, leaf, d) for t, leaf, d in itertools.product(NUM_TREES, MIN_LEAF, MAX_DEPTH)]


def draw_search_candidates(k: int = DEFAULT_CANDIDATES, seed: int = DEFAULT_SEED) -> list[ForestSetting]:
    """A seeded draw of ``k`` settings without replacement, in draw order."""
    grid = search_grid()
    return random.Random(seed).sample(grid, min(k, len(grid)))


def _labelled(rows: DataFrame) -> DataFrame:
    return rows.withColumn(LABEL, F.col(LABEL).cast("double"))


def _in_even_tasks(rows: DataFrame) -> DataFrame:
    """``rows`` in as many partitions as a fit needs, dealt out anew only if some are far too large."""
    parts = rows.groupBy(F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    n_rows, largest = parts.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.coalesce(F.max("_n"), F.lit(0))).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_rows // ROWS_PER_TASK, TASKS_PER_CORE * cores), n_rows // MOST_ROWS_PER_TASK) + 1
    if largest <= 2 * max(n_rows / n_tasks, ROWS_PER_TASK):
        return rows.coalesce(n_tasks)
    # Sorted, so that a repeated fit draws the same samples.
    needed = [*FEATURES, LABEL]
    return rows.select(*needed).repartition(n_tasks).sortWithinPartitions(*needed)


def fit_forest(
    rows: DataFrame, setting: ForestSetting, seed: int = DEFAULT_SEED, max_bins: int = DEFAULT_MAX_BINS
) -> PipelineModel:
    """Fit on ``rows``, which are read several times, so persist them if they are costly.

    Every feature is considered at each split, each tree grows on a bootstrap
    sample and splits by variance (squared error). Missing features count as
    high ones so a bad row never fails a job; callers mask such rows.
    """
    even = _in_even_tasks(_labelled(rows))
    return forest_model.fit(
        even, FEATURES, LABEL, setting.num_trees, setting.min_leaf, setting.engine_depth, seed, max_bins
    )


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows with an unrounded ``prediction``; a narrow transform."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, "prediction")


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: n, mean absolute error, mean squared error and R-squared
    (1 - mse / population variance of the label, NULL for a constant label).
    A single aggregate, combined map-side."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.var_pop(y).alias("_var"),
    )
    r2 = F.when(F.col("_var") != 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
    return stats.select("n", "mae", "mse", r2.alias("r2"))


FOLD_SCORE_SCHEMA = StructType(
    [
        StructField("draw_order", IntegerType()),
        StructField("num_trees", IntegerType()),
        StructField("min_leaf", IntegerType()),
        StructField("max_depth", IntegerType()),
        StructField("fold", IntegerType()),
        StructField("n_train", LongType()),
        StructField("n_test", LongType()),
        StructField("r2", DoubleType()),
    ]
)


def cross_validate(
    folded: DataFrame,
    candidates: list[ForestSetting],
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_MAX_BINS,
) -> DataFrame:
    """Score every candidate on every held-out fold.

    ``folded`` has a ``fold`` column. For each fold, each candidate is fitted
    on the other folds and scored by R-squared on the held-out one, all in one
    go (see :mod:`pricecraft.operators.forest_search`). The rows are persisted
    once for the whole search (spilling to disk if needed). Returns one row
    per (candidate, fold), with the unlimited depth shown as the engine's cap.
    """
    spark = folded.sparkSession
    # Every job of the search reads all partitions, and most would be nearly empty.
    n_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    data = _labelled(folded).coalesce(n_tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["fold"]: r["n"] for r in data.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
        total = sum(sizes.values())
        settings = [(c.num_trees, c.min_leaf, c.engine_depth) for c in candidates]
        scores = held_out_scores(data, sorted(sizes), FEATURES, LABEL, settings, seed, max_bins).collect()
    finally:
        data.unpersist()
    rows = [
        (r["draw_order"], *settings[r["draw_order"]], r["fold"], total - sizes[r["fold"]], sizes[r["fold"]], r["r2"])
        for r in sorted(scores, key=lambda r: (r["draw_order"], r["fold"]))
    ]
    return spark.createDataFrame(rows, FOLD_SCORE_SCHEMA)


def pick_best(fold_scores: DataFrame) -> DataFrame:
    """Mean R-squared per candidate; ``is_best`` marks the highest mean, the
    earliest drawn candidate on a tie."""
    means = fold_scores.groupBy("draw_order", "num_trees", "min_leaf", "max_depth").agg(
        F.avg("r2").alias("mean_r2")
    )
    rank = F.row_number().over(Window.orderBy(F.col("mean_r2").desc_nulls_last(), "draw_order"))
    return means.withColumn("is_best", rank == 1)


def best_setting(tuned: DataFrame) -> ForestSetting:
    """The chosen setting as parameters for a fit (a one-row read)."""
    row = tuned.where("is_best").first()
    depth = None if row["max_depth"] >= ENGINE_MAX_DEPTH else int(row["max_depth"])
    return ForestSetting(int(row["num_trees"]), int(row["min_leaf"]), depth)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str, session: SparkSession | None = None) -> PipelineModel:
    """The saved model, loaded in ``session`` if given."""
    reader = PipelineModel.read()
    return (reader.session(session) if session else reader).load(path)
