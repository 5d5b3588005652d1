"""Ingest price lines as they land, as a restartable Structured Streaming job.

Two streaming queries read the same landing folder: one appends accepted
bars to the bars table (partitioned by security type), the other appends
rejected lines to the quarantine. Each uses Spark's file sink, whose commit
log in the output folder and offset log in the checkpoint folder make every
input file take effect exactly once across stops and restarts. The listing
metadata is a static table joined to each micro-batch. Cleaning is the
batch ingest's own code, so the stream's tables equal a batch ingest of the
same lines whatever the batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricecraft.operators.ingest import clean_bars, quarantined_lines
from pricecraft.sources.tables import PRICE_ROWS_SCHEMA, nullable


@dataclass(frozen=True)
class IngestStreamPaths:
    bars: str
    quarantine: str
    checkpoints: str


# A file that lands with an old modification time is read all the same.
NO_FILE_EXPIRES = "36500d"


def read_landing_lines(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Price lines as a stream of Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(nullable(PRICE_ROWS_SCHEMA)).option("pathGlobFilter", file_glob)
    reader = reader.option("maxFileAge", NO_FILE_EXPIRES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_ingest_stream(
    lines: DataFrame,
    meta: DataFrame,
    paths: IngestStreamPaths,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the bars and quarantine queries over a streaming ``lines``.

    With ``available_now`` each query processes what has landed and stops;
    otherwise it runs every ``processing_time``.
    """
    outputs = [
        ("bars", clean_bars(lines, meta), paths.bars, ["sec_type"]),
        ("quarantine", quarantined_lines(lines), paths.quarantine, []),
    ]
    started = []
    for name, df, path, partition_by in outputs:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{paths.checkpoints}/{name}")
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        started.append(writer.start())
    return started


def run_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    meta: DataFrame,
    paths: IngestStreamPaths,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landed file not yet processed, then return the bars
    table. Calling it again after more files land adds only those files."""
    lines = read_landing_lines(spark, landing_dir, file_glob, max_files_per_trigger)
    for query in start_ingest_stream(lines, meta, paths):
        query.awaitTermination()
    return spark.read.parquet(paths.bars)
