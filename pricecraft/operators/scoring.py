"""Answering volume prediction requests.

A request carries the two predictors as text. Each distinct request gets
exactly one reply: a status, the model's prediction for valid requests and
a JSON reply body. Everything after the model load is one narrow stage
(parse, assemble, score, format) apart from the de-duplication of requests
logged twice, so the same function serves a table and a stream.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.functions.parsing import decimal_or_null
from pricecraft.operators.datasets import FEATURES

# Reply body for a request without two usable predictors, spelled as the
# service has always sent it.
INVALID_REPLY_TEXT = "ERORR! You must provide both 'vol_moving_avg' and 'adj_close_rolling_med'"

REQUEST_COLUMNS = [
    "request_id",
    "client_id",
    "sent_at",
    "received_at",
    "vol_moving_avg",
    "adj_close_rolling_med",
]


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One record per request_id; records sharing it are identical copies.
    Planned as an aggregate with a map-side partial step."""
    return requests.dropDuplicates(["request_id"])


def parse_request_features(requests: DataFrame) -> DataFrame:
    """Each predictor text as a finite double, or NULL when unusable."""
    return requests.withColumns({c: decimal_or_null(c) for c in FEATURES})


def request_status(parsed: DataFrame) -> DataFrame:
    """'ok' when both parsed predictors are present, else 'invalid'."""
    ok = F.col(FEATURES[0]).isNotNull() & F.col(FEATURES[1]).isNotNull()
    return parsed.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("invalid")))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Status of each distinct request."""
    return request_status(parse_request_features(dedupe_requests(requests))).select("request_id", "status")


def reply_json() -> F.Column:
    """The reply body: the echoed predictors and the predicted volume, or the
    error text for an invalid request."""
    answered = F.to_json(
        F.struct(
            F.struct(*[F.col(c).alias(c) for c in FEATURES]).alias("predictors"),
            F.struct(F.col("prediction").alias("Volume")).alias("response"),
        )
    )
    refused = F.to_json(F.struct(F.lit(INVALID_REPLY_TEXT).alias("response")))
    return F.when(F.col("status") == "ok", answered).otherwise(refused)


def answer_requests(model: PipelineModel, requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """One reply per request: status, prediction (NULL unless valid) and the
    JSON reply. Invalid predictors are assembled as NaN and their prediction
    masked, so a bad request never fails the job."""
    rows = dedupe_requests(requests) if dedupe else requests
    parsed = request_status(parse_request_features(rows))
    scored = model.transform(parsed)
    masked = scored.withColumn("prediction", F.when(F.col("status") == "ok", F.col("prediction")))
    return masked.select("request_id", "status", "prediction", reply_json().alias("reply"))


# Seconds between sending and arrival after which a request counts as late.
DEFAULT_LATE_AFTER_SECONDS = 60


def request_latency_by_client(requests: DataFrame, late_after_seconds: int = DEFAULT_LATE_AFTER_SECONDS) -> DataFrame:
    """Per client, over its distinct requests: how many there are, how many
    lack a send time, how many were sent after they arrived (clock skew), how
    many arrived more than ``late_after_seconds`` after sending, and the mean
    and largest delay in seconds over requests with a consistent pair of
    times. One aggregate, combined map-side, so a client sending a large
    share of all requests is summed in pieces before the shuffle."""
    unique = dedupe_requests(requests)
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    consistent = F.col("sent_at").isNotNull() & (F.col("sent_at") <= F.col("received_at"))
    return unique.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("sent_at").isNull(), 1)).alias("n_missing_sent_at"),
        F.count(F.when(F.col("sent_at") > F.col("received_at"), 1)).alias("n_sent_after_arrival"),
        F.count(F.when(consistent & (delay > F.lit(float(late_after_seconds))), 1)).alias("n_late"),
        F.avg(F.when(consistent, delay)).alias("mean_delay_seconds"),
        F.max(F.when(consistent, delay)).alias("max_delay_seconds"),
    )


def score_features(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The model's volume for rows that already carry both features."""
    return model.transform(rows).select(*rows.columns, "prediction")


# Reference SQL (DuckDB dialect) for the request steps over volume_requests.
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _parsed_sql(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, {_DECIMAL}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


PARSE_REQUEST_FEATURES_SQL = f"""
SELECT DISTINCT request_id,
  {_parsed_sql('vol_moving_avg')} AS vol_moving_avg,
  {_parsed_sql('adj_close_rolling_med')} AS adj_close_rolling_med
FROM volume_requests
"""

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id,
  CASE WHEN vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL
       THEN 'ok' ELSE 'invalid' END AS status
FROM ({PARSE_REQUEST_FEATURES_SQL})
"""

DEDUPE_REQUESTS_SQL = """
SELECT DISTINCT request_id, client_id, sent_at, received_at, vol_moving_avg, adj_close_rolling_med
FROM volume_requests
"""

REQUEST_LATENCY_BY_CLIENT_SQL = f"""
WITH r AS ({DEDUPE_REQUESTS_SQL}),
d AS (
  SELECT client_id, sent_at, received_at,
    CASE WHEN sent_at IS NOT NULL AND sent_at <= received_at
         THEN (epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0 END AS delay
  FROM r
)
SELECT client_id, count(*) AS n_requests,
  count(*) FILTER (WHERE sent_at IS NULL) AS n_missing_sent_at,
  count(*) FILTER (WHERE sent_at > received_at) AS n_sent_after_arrival,
  count(*) FILTER (WHERE delay > {DEFAULT_LATE_AFTER_SECONDS}) AS n_late,
  avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM d GROUP BY client_id
"""
