"""Training data for the volume model: the training rows, a seeded sample of
symbols for tuning, a hash-based holdout split and symbol-grouped folds.

Every random choice is a hash of the row's own values and a seed, so the
result does not depend on partitioning, row order or the number of tasks,
and a recomputed partition after an executor loss gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.plans.workspace import shared_root

FEATURES = ["vol_moving_avg", "adj_close_rolling_med"]
LABEL = "volume"
TRAINING_COLUMNS = ["symbol", "trade_date", LABEL, *FEATURES]

DEFAULT_SEED = 42
DEFAULT_SAMPLE_SYMBOLS = 100
DEFAULT_TEST_FRACTION = 0.2
DEFAULT_FOLDS = 5

# Resolution of the hash split: a row is a test row when its hash falls in the
# first test_fraction * _SPLIT_BUCKETS of this many buckets.
_SPLIT_BUCKETS = 1_000_000


def training_set(features: DataFrame) -> DataFrame:
    """Stock rows with both features: the features and the volume label.

    ETF rows are never used; repeated bars and listing copies stay as
    separate rows, and the -1 sentinel stays a label. The security-type
    filter prunes the ETF partition of a feature table partitioned by it.
    """
    return (
        features.where(F.col("sec_type") == "stocks")
        .where(F.col("vol_moving_avg").isNotNull() & F.col("adj_close_rolling_med").isNotNull())
        .select(*TRAINING_COLUMNS)
    )


def sample_symbols(meta: DataFrame, n: int | None = DEFAULT_SAMPLE_SYMBOLS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw ``n`` distinct listed symbols uniformly without replacement.

    Symbols are ranked by a seeded hash and the first ``n`` kept, a top-k
    that Spark plans as a bounded ``TakeOrderedAndProject``. ``n`` of 0 or
    None keeps every symbol; a table with fewer than ``n`` symbols is
    returned whole. ETFs and symbols without prices can be drawn.
    """
    symbols = meta.select("symbol").distinct()
    if not n:
        return symbols
    rank = F.md5(F.concat_ws("|", F.lit("sample"), F.lit(str(seed)), F.col("symbol")))
    return symbols.orderBy(rank, "symbol").limit(n)


def tuning_sample(training: DataFrame, sampled: DataFrame) -> DataFrame:
    """The whole training history of each sampled symbol and nothing else.

    A drawn sample is a limit of ``n`` rows, so the planner's size estimate
    is small and it broadcasts the semi join; an unsampled symbol table is
    joined by shuffle when it is too large to broadcast.
    """
    return training.join(sampled.select("symbol"), "symbol", "left_semi")


def train_test_split(
    training: DataFrame, test_fraction: float = DEFAULT_TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mark about ``test_fraction`` of the rows ``is_test``.

    The choice is a seeded 64-bit hash of the row's own values, so it is
    reproducible, independent of partitioning and spreads a symbol's days
    over both sides. Copies of a row land on the same side.
    """
    h = F.xxhash64(F.lit(seed), F.lit("split"), *[F.col(c) for c in TRAINING_COLUMNS])
    bucket = F.pmod(h, F.lit(_SPLIT_BUCKETS))
    return training.withColumn("is_test", bucket < F.lit(int(round(test_fraction * _SPLIT_BUCKETS))))


def symbol_folds(rows: DataFrame, k: int = DEFAULT_FOLDS) -> DataFrame:
    """Assign rows to ``k`` folds of whole symbols.

    The distinct symbols, sorted by code point, are cut unshuffled into ``k``
    contiguous groups whose sizes differ by at most one, larger first; each
    row takes its symbol's fold. The symbols are sorted over many tasks and
    checkpointed; a symbol's rank is its place in its own sorted part plus the
    sizes of the parts before, so only one row per part is ranked in one task.
    """
    shared_root(rows.sparkSession)  # names the checkpoint folder of a local session
    in_order = rows.select("symbol").distinct().orderBy("symbol")
    placed = in_order.select(
        "symbol", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    ).checkpoint()
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    n_symbols = parts.agg(F.sum("_n")).first()[0] or 0
    if n_symbols < k:
        raise ValueError(f"{k} folds need at least {k} distinct symbols, found {n_symbols}")
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    shifts = parts.select("_part", (before - F.col("_first")).alias("_shift"))
    rank = F.col("_id") + F.col("_shift")
    size, larger = divmod(n_symbols, k)  # the first ``larger`` folds hold one symbol more
    in_larger = F.floor(rank / (size + 1))
    fold = F.when(in_larger < larger, in_larger).otherwise(F.floor((rank - larger) / size)).cast("int")
    folds = placed.join(shifts, "_part").select("symbol", fold.alias("fold"))
    return rows.join(folds, "symbol").select(*rows.columns, "fold")


# Reference SQL (DuckDB dialect) for the training data, as functions of a
# query for the feature table. The symbol draw and folds are exact; the hash
# split has no SQL statement beyond its share of test rows.


def training_set_sql(features_sql: str) -> str:
    return f"""
SELECT symbol, trade_date, volume, vol_moving_avg, adj_close_rolling_med
FROM ({features_sql})
WHERE sec_type = 'stocks' AND vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL
"""


def sample_symbols_sql(n: int = DEFAULT_SAMPLE_SYMBOLS, seed: int = DEFAULT_SEED) -> str:
    return f"""
SELECT symbol FROM (SELECT DISTINCT symbol FROM symbol_meta)
ORDER BY md5(concat_ws('|', 'sample', '{seed}', symbol)), symbol
LIMIT {n}
"""


def tuning_sample_sql(features_sql: str, n: int = DEFAULT_SAMPLE_SYMBOLS) -> str:
    return f"""
SELECT * FROM ({training_set_sql(features_sql)})
WHERE symbol IN ({sample_symbols_sql(n)})
"""


def cv_folds_sql(features_sql: str, k: int = DEFAULT_FOLDS) -> str:
    tuning = tuning_sample_sql(features_sql)
    return f"""
WITH rows AS ({tuning}),
folds AS (
  SELECT symbol, CAST(ntile({k}) OVER (ORDER BY symbol) - 1 AS INTEGER) AS fold
  FROM (SELECT DISTINCT symbol FROM rows)
)
SELECT rows.*, folds.fold FROM rows JOIN folds USING (symbol)
"""


def naive_metrics_sql(features_sql: str) -> str:
    """Metrics of the 30-row mean volume taken as the prediction."""
    return f"""
WITH t AS ({training_set_sql(features_sql)}),
s AS (
  SELECT count(*) AS n, avg(abs(volume - vol_moving_avg)) AS mae,
    avg((volume - vol_moving_avg) * (volume - vol_moving_avg)) AS mse, var_pop(volume) AS v
  FROM t
)
SELECT n, mae, mse, CASE WHEN v <> 0 THEN 1 - mse / v END AS r2 FROM s
"""
