"""The feature table of an older job, which paired features with rows by position.

That job stored the price lines of a security type in parts of whole files and
computed the features of all lines, symbol after symbol. It then gave the i-th
row of every part the i-th feature of them all, so most rows carry another
row's features. This module rebuilds that table and says beside each row where
its features came from, to explain models and reports that were built on it.

Lines are numbered by a sort over many tasks, and histories are computed in
pieces, so no task holds a whole file, symbol or part. Only features up to the
longest part's length were ever used, so no others are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.operators.features import DEFAULT_WINDOW, FEATURE_COLUMNS, frame_features, in_pieces
from pricecraft.operators.ingest import attach_security_name, distinct_lines, parse_price_lines
from pricecraft.plans.workspace import shared_root

# Parts that the older job stored, by security type.
STORED_PARTS = {"stocks": 100, "etfs": 30}

# Lines of a symbol's history that one task computes.
PIECE_ROWS = 10_000

POSITIONAL_COLUMNS = [
    "sec_type",
    "part",
    "place",
    "src_path",
    "line_no",
    "symbol",
    "security_name",
    "date",
    "adj_close",
    "volume",
    *FEATURE_COLUMNS,
    "feature_path",
    "feature_line_no",
]


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their place, from 0, in the ``order`` of their security type.

    Spark sorts the rows over many tasks. A row's place is its place in its own
    sorted range plus the sizes of the ranges before, and only those sizes, one
    for each range and type, are summed in one task. The sorted rows are
    checkpointed, since a repeated sort may cut its ranges elsewhere.
    """
    shared_root(rows.sparkSession)  # names the checkpoint folder of a local session
    placed = (
        rows.orderBy("sec_type", *order)
        .withColumns({"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
        .checkpoint()
    )
    ranges = placed.groupBy("sec_type", "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("sec_type").orderBy("_range")) - F.col("_n")
    shifts = ranges.select("sec_type", "_range", (before - F.col("_first")).alias("_shift"))
    return (
        placed.join(F.broadcast(shifts), ["sec_type", "_range"])
        .withColumn(name, F.col("_id") + F.col("_shift"))
        .drop("_range", "_id", "_shift")
    )


def _parts(stored: DataFrame, parts: dict[str, int]) -> DataFrame:
    """The part of each file and the number of the part's first row."""
    files = numbered(stored.groupBy("sec_type", "src_path").agg(F.min("row_no").alias("first_row")), ["src_path"], "file_no")
    totals = files.groupBy("sec_type").agg(F.count(F.lit(1)).alias("n_files"))
    n_parts = F.coalesce(*[F.when(F.col("sec_type") == kind, F.lit(n)) for kind, n in parts.items()], F.lit(1))
    dealt = files.join(F.broadcast(totals), "sec_type").withColumns({"n_parts": n_parts}).withColumn(
        "part", F.expr("((file_no + 1) * n_parts - 1) div n_files")
    )
    starts = dealt.groupBy("sec_type", "part").agg(F.min("first_row").alias("part_start"))
    return dealt.join(starts, ["sec_type", "part"]).select("sec_type", "src_path", "part", "part_start")


def positional_features(
    lines: DataFrame,
    meta: DataFrame,
    n: int = DEFAULT_WINDOW,
    parts: dict[str, int] | None = None,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Every price line with the features that the older job gave it.

    ``parts`` is the number of stored parts of each security type; other types
    have one. Files go to parts in the order of their paths, in even numbers;
    with fewer files than parts, each file is a part of its own. As in that
    job, symbols follow the older suffix rule, so colliding files share one
    history; frames run in the order of paths and line numbers, whatever the
    dates; and a symbol listed twice has each line twice. A line delivered
    twice counts once. ``place`` is the row's place in its ``part``, and
    ``feature_path`` and ``feature_line_no`` name the line whose features it has.
    """
    rows = attach_security_name(parse_price_lines(distinct_lines(lines), legacy_symbols=True), meta).select(
        "sec_type", "src_path", "line_no", "symbol", "security_name", "date", "adj_close", "volume"
    )
    stored = numbered(rows, ["src_path", "line_no", "security_name"], "row_no")
    placed = stored.join(_parts(stored, STORED_PARTS | (parts or {})), ["sec_type", "src_path"]).withColumn(
        "place", F.col("row_no") - F.col("part_start")
    )
    longest = placed.groupBy("sec_type").agg(F.max("place").alias("last_place"))
    by_symbol = numbered(stored, ["symbol", "row_no"], "value_no")
    # A shuffle by security type would send nearly all rows to one task.
    used = by_symbol.join(F.broadcast(longest), "sec_type").where(F.col("value_no") <= F.col("last_place"))
    piece = F.floor(F.col("value_no") / piece_rows)
    values = in_pieces(used, ["value_no"], piece, n, frame_features(n, F.lit(True))).select(
        "sec_type",
        F.col("value_no").alias("place"),
        *FEATURE_COLUMNS,
        F.col("src_path").alias("feature_path"),
        F.col("line_no").alias("feature_line_no"),
    )
    return placed.join(values, ["sec_type", "place"], "left").select(*POSITIONAL_COLUMNS)
