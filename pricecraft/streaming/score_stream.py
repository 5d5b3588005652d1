"""Answer volume prediction requests as they arrive, as a restartable
Structured Streaming job.

The saved model is loaded once when the job starts. A request is answered
however late it lands, and once however often it is logged: each micro-batch
leaves out the requests that earlier batches answered. Copies of a request
share their arrival time, so only replies of the arrival days in the batch are
read for that. Replies are partitioned by arrival day and batch, and a batch
that is repeated after a failure replaces its own partitions, so a stop and
restart neither loses nor repeats a reply.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricecraft.operators.scoring import answer_requests, dedupe_requests
from pricecraft.sources.tables import VOLUME_REQUESTS_SCHEMA, nullable
from pricecraft.streaming.ingest_stream import NO_FILE_EXPIRES

REPLY_SCHEMA = "request_id long, status string, prediction double, reply string, arrival_day date, batch long"


def read_request_stream(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Requests as a stream of Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(nullable(VOLUME_REQUESTS_SCHEMA)).option("pathGlobFilter", file_glob)
    reader = reader.option("maxFileAge", NO_FILE_EXPIRES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def write_replies(model: PipelineModel, requests: DataFrame, batch: int, replies_path: str) -> None:
    """Answer the requests of one micro-batch that no earlier batch answered.

    The first batch finds no replies yet. Running a batch again gives the
    same table.
    """
    fresh = dedupe_requests(requests).withColumn("arrival_day", F.to_date("received_at"))
    if batch > 0:
        days = fresh.select("arrival_day").distinct()
        answered = requests.sparkSession.read.schema(REPLY_SCHEMA).parquet(replies_path).where(F.col("batch") < batch)
        known = answered.join(F.broadcast(days), "arrival_day", "left_semi").select("request_id")
        fresh = fresh.join(known, "request_id", "left_anti")
    days_of = fresh.select("request_id", "arrival_day")
    replies = answer_requests(model, fresh, dedupe=False).join(days_of, "request_id").withColumn("batch", F.lit(batch))
    replies.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "arrival_day", "batch"
    ).parquet(replies_path)


def start_score_stream(
    model: PipelineModel,
    requests: DataFrame,
    replies_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    writer = requests.writeStream.foreachBatch(
        lambda rows, batch: write_replies(model, rows, batch, replies_path)
    ).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_score_stream(
    spark: SparkSession,
    model_path: str,
    landing_dir: str,
    replies_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load the saved model, answer every request landed and not yet
    answered, and return the replies table."""
    model = PipelineModel.load(model_path)
    requests = read_request_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    start_score_stream(model, requests, replies_path, checkpoint_path).awaitTermination()
    return spark.read.schema(REPLY_SCHEMA).parquet(replies_path).drop("arrival_day", "batch")
