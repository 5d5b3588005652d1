"""How far the predictors that callers send stray from what the model learned.

For each day and predictor, the day's values are compared with the training
values by the largest distance between their cumulative shares. Both are
running counts over the sorted values. The values are counted first and cut
into ranges of a similar size; counts run within each range, and the totals of
the ranges before are added. So no task sorts all values, nor all of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.operators.datasets import FEATURES
from pricecraft.operators.scoring import PARSE_REQUEST_FEATURES_SQL, dedupe_requests, parse_request_features, request_status
from pricecraft.plans.workspace import shared_root

_MICROS_PER_DAY = 86_400_000_000


def usable_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with both predictors, as numbers, and the UTC day on which they arrived."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(_MICROS_PER_DAY)).cast("int"))
    parsed = request_status(parse_request_features(dedupe_requests(requests)))
    return parsed.where("status = 'ok'").select(day.alias("request_day"), *FEATURES)


def _counted_values(rows: DataFrame, count: str, *keys: str) -> DataFrame:
    """How often each value of each feature occurs; copies are added up before the shuffle."""
    long = rows.unpivot(list(keys), FEATURES, "feature", "value")
    return long.groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias(count))


def _running_counts(points: DataFrame) -> DataFrame:
    """The sent values of ``points`` with running counts over all ranges: ``learned_up_to`` of
    the training values and ``sent_up_to`` of the same day's, both with the value itself, and
    ``learned_equal``, the training values equal to it. ``points`` carry their range."""
    in_range = Window.partitionBy("range", "feature").orderBy("value")
    in_day = Window.partitionBy("range", "feature", "request_day").orderBy("value")
    equal = in_range.rangeBetween(Window.currentRow, Window.currentRow)
    local = points.withColumns(
        {
            "learned_up_to": F.sum("learned").over(in_range),
            "learned_equal": F.sum("learned").over(equal),
            "sent_up_to": F.sum("sent").over(in_day),
        }
    )

    def before(total: str, *keys: str) -> DataFrame:
        """What the ranges before each range hold: one row for each range and key."""
        totals = points.groupBy("range", *keys).agg(F.sum(total).alias("n"))
        earlier = Window.partitionBy(*keys).orderBy("range")
        return totals.select("range", *keys, (F.sum("n").over(earlier) - F.col("n")).alias(f"{total}_before"))

    return (
        local.where("request_day is not null")
        .join(before("learned", "feature"), ["range", "feature"])
        .join(before("sent", "feature", "request_day"), ["range", "feature", "request_day"])
        .withColumn("learned_up_to", F.col("learned_up_to") + F.col("learned_before"))
        .withColumn("sent_up_to", F.col("sent_up_to") + F.col("sent_before"))
    )


def request_feature_drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """One row for each day and feature: the requests, how many lie outside the training
    range, and ``ks_distance``, the largest difference of the cumulative shares.

    Days without usable requests have no row. An empty ``training`` is an error.
    """
    shared_root(requests.sparkSession)  # names the checkpoint folder of a local session
    none = F.lit(0).cast("long")
    sent = _counted_values(usable_requests(requests), "sent", "request_day").withColumn("learned", none)
    learned = _counted_values(training.select(*FEATURES), "learned").withColumns(
        {"request_day": F.lit(None).cast("date"), "sent": none}
    )
    points = (
        sent.unionByName(learned)
        .repartitionByRange("feature", "value")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    n_learned = points.where(F.col("feature") == FEATURES[0]).agg(F.sum("learned")).first()[0]
    if not n_learned:
        raise ValueError("there are no training rows to compare the requests with")
    day_total = points.where("sent > 0").groupBy("request_day", "feature").agg(F.sum("sent").alias("n_requests"))
    counted = _running_counts(points).join(day_total, ["request_day", "feature"])
    sent_below, learned_below = F.col("sent_up_to") - F.col("sent"), F.col("learned_up_to") - F.col("learned_equal")
    # The shares differ most at a value that was sent, or just below one.
    distance = F.greatest(
        F.abs(F.col("sent_up_to") / F.col("n_requests") - F.col("learned_up_to") / F.lit(n_learned)),
        F.abs(sent_below / F.col("n_requests") - learned_below / F.lit(n_learned)),
    )
    return counted.groupBy("request_day", "feature").agg(
        F.first("n_requests").alias("n_requests"),
        F.sum(F.when(F.col("learned_up_to") == 0, F.col("sent")).otherwise(0)).alias("n_below"),
        F.sum(F.when(learned_below == n_learned, F.col("sent")).otherwise(0)).alias("n_above"),
        F.max(distance).alias("ks_distance"),
    )


def request_feature_drift_sql(training_sql: str) -> str:
    """DuckDB SQL for :func:`request_feature_drift` over a query for the training rows."""
    return f"""
WITH learned AS (
  SELECT feature, value FROM (SELECT vol_moving_avg, adj_close_rolling_med FROM ({training_sql}))
  UNPIVOT (value FOR feature IN (vol_moving_avg, adj_close_rolling_med))
),
known AS (
  SELECT feature, value, sum(count(*)) OVER (PARTITION BY feature ORDER BY value) AS up_to,
    sum(count(*)) OVER (PARTITION BY feature) AS total
  FROM learned GROUP BY feature, value
),
days AS (SELECT DISTINCT request_id, CAST(received_at AS TIMESTAMP)::DATE AS request_day FROM volume_requests),
sent AS (
  SELECT request_day, feature, value FROM (
    SELECT request_day, vol_moving_avg, adj_close_rolling_med FROM ({PARSE_REQUEST_FEATURES_SQL}) JOIN days USING (request_id)
    WHERE vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL)
  UNPIVOT (value FOR feature IN (vol_moving_avg, adj_close_rolling_med))
),
points AS (
  SELECT request_day, feature, value, count(*) AS n,
    sum(count(*)) OVER (PARTITION BY request_day, feature ORDER BY value) AS up_to,
    sum(count(*)) OVER (PARTITION BY request_day, feature) AS total
  FROM sent GROUP BY request_day, feature, value
),
compared AS (
  SELECT p.*, (SELECT max(total) FROM known) AS learned,
    coalesce(k.up_to, 0) AS known_up_to, coalesce(b.up_to, 0) AS known_below
  FROM points p ASOF LEFT JOIN known k ON p.feature = k.feature AND p.value >= k.value
  ASOF LEFT JOIN known b ON p.feature = b.feature AND p.value > b.value
)
SELECT request_day, feature, CAST(sum(n) AS BIGINT) AS n_requests,
  CAST(coalesce(sum(n) FILTER (WHERE known_up_to = 0), 0) AS BIGINT) AS n_below,
  CAST(coalesce(sum(n) FILTER (WHERE known_below = learned), 0) AS BIGINT) AS n_above,
  max(greatest(abs(up_to / total - known_up_to / learned), abs((up_to - n) / total - known_below / learned))) AS ks_distance
FROM compared GROUP BY request_day, feature
"""
