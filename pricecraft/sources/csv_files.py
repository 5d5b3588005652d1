"""Price and listing CSV files: staging them from tables and reading them back.

Price history arrives as one CSV file per symbol under a ``stocks`` or
``etfs`` folder, the file stem being the symbol; the listing metadata is one
CSV file. Reading binds columns by header name, never by position: a price
file whose header lists columns in another order fails the read instead of
silently swapping values.

Writing one file per symbol is done by the tasks themselves: lines are
shuffled by file and sorted by line number, and each task streams its files
out through Arrow's file system layer (local, HDFS, S3 or GCS by URI),
writing to a temporary name first so that a retried or speculative task
never leaves a half-written file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pricecraft.operators.ingest import distinct_lines
from pricecraft.plans.workspace import new_run_dir

# Header of a price file, in file order, and the table column each holds.
PRICE_CSV_COLUMNS = [
    ("Date", "date"),
    ("Open", "open"),
    ("High", "high"),
    ("Low", "low"),
    ("Close", "close"),
    ("Adj Close", "adj_close"),
    ("Volume", "volume"),
]

# Date and volume are kept as text; prices are doubles.
PRICE_CSV_SCHEMA = StructType(
    [
        StructField(header, StringType() if column in ("date", "volume") else DoubleType())
        for header, column in PRICE_CSV_COLUMNS
    ]
)

# Header of the listing metadata file, in file order, and the table column
# each holds.
SYMBOL_CSV_COLUMNS = [
    ("Nasdaq Traded", "nasdaq_traded"),
    ("Symbol", "symbol"),
    ("Security Name", "security_name"),
    ("Listing Exchange", "listing_exchange"),
    ("Market Category", "market_category"),
    ("ETF", "etf"),
    ("Round Lot Size", "round_lot_size"),
    ("Test Issue", "test_issue"),
    ("Financial Status", "financial_status"),
    ("CQS Symbol", "cqs_symbol"),
    ("NASDAQ Symbol", "nasdaq_symbol"),
    ("NextShares", "next_shares"),
]

_STAGED_SCHEMA = "src_path string, n_lines long"


def _price_file_writer(root: str):
    """The task function that writes price files under ``root``.

    Everything it uses is defined inside it or comes from the standard
    library, numpy and pyarrow, so Spark ships it to the executors by value
    and they need no copy of this package.
    """
    header = [h for h, _ in PRICE_CSV_COLUMNS]
    columns = [c for _, c in PRICE_CSV_COLUMNS]

    def write_files(batches):
        import io
        import uuid

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyarrow import csv, fs

        filesystem, base = fs.FileSystem.from_uri(root)

        def as_written(column):
            """NaN and empty text become NULL, an empty field."""
            missing = pc.is_nan(column) if pa.types.is_floating(column.type) else pc.equal(column, "")
            return pc.if_else(missing, None, column)

        def append(buffer, rows):
            """Text is quoted only if some of it has to be."""
            part = io.BytesIO()
            try:
                csv.write_csv(rows, part, csv.WriteOptions(include_header=False, quoting_style="none"))
            except pa.ArrowInvalid:
                part = io.BytesIO()
                csv.write_csv(rows, part, csv.WriteOptions(include_header=False, quoting_style="needed"))
            buffer.write(part.getbuffer())

        def write(relative, body):
            # Write under a temporary name and move, so a retried task never
            # leaves a half-written file.
            target = f"{base}/{relative}"
            filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
            temporary = f"{target}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temporary) as out:
                out.write(body)
            filesystem.move(temporary, target)

        current, buffer, count = None, None, 0
        written = []
        for batch in batches:
            paths = batch.column("src_path").to_numpy(zero_copy_only=False)
            rows = pa.RecordBatch.from_arrays([as_written(batch.column(c)) for c in columns], header)
            starts = [0, *(np.flatnonzero(paths[1:] != paths[:-1]) + 1).tolist(), len(paths)]
            for start, end in zip(starts[:-1], starts[1:]):
                if start == end:
                    continue
                if paths[start] != current:
                    if current is not None:
                        write(current, buffer.getvalue())
                        written.append((current, count))
                    current, buffer, count = paths[start], io.BytesIO(), 0
                    buffer.write(",".join(header).encode() + b"\n")
                append(buffer, rows.slice(start, end - start))
                count += end - start
        if current is not None:
            write(current, buffer.getvalue())
            written.append((current, count))
        names, counts = [path for path, _ in written], [n for _, n in written]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts, pa.int64())], ["src_path", "n_lines"])

    return write_files


def stage_price_csv(lines: DataFrame, root: str) -> DataFrame:
    """Write each file's distinct lines, in line order, as a CSV file at its
    ``src_path`` under ``root``; returns (src_path, n_lines) per file written.

    Lines are shuffled by file, so each file is written whole by one task;
    the result is lazy, and the files are written when it is evaluated. One
    shuffle and one sort serve both to find repeated lines and to write.
    """
    by_file = lines.select("src_path", "line_no", *[c for _, c in PRICE_CSV_COLUMNS]).repartition("src_path")
    rows = distinct_lines(by_file).sortWithinPartitions("src_path", "line_no")
    return rows.mapInArrow(_price_file_writer(root.rstrip("/")), _STAGED_SCHEMA)


def _relative_path(root: str) -> F.Column:
    """A scanned file's path relative to ``root``, percent-decoding the
    file URI (a literal '+' is kept, not read as a blank)."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root_path = root.split("://", 1)[-1].removeprefix("file:").rstrip("/")
    return F.regexp_extract(path, _escape(root_path) + r"/(.*)$", 1)


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


# Spark's readers skip files whose names start with one of these, though a symbol may.
HIDDEN_NAMES = "[._]*.csv"
# What the copies of such files are called instead: a character before the name.
COPY_MARK = "+"
# Folders between the root and the price files, at most.
MAX_DEPTH = 2


def _hidden_files(spark: SparkSession, root: str) -> list[str]:
    """Paths, relative to ``root``, of the price files that Spark's readers would skip."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(root)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = store.makeQualified(folder).toUri().getPath().rstrip("/")
    found = []
    for depth in range(MAX_DEPTH + 1):
        pattern = "/".join(["*"] * depth + [HIDDEN_NAMES])
        found += [status.getPath().toUri().getPath() for status in store.globStatus(hadoop.Path(folder, pattern)) or []]
    return [path.removeprefix(f"{base}/") for path in found]


def _file_copier(source: str, target: str):
    """The task function that copies files from ``source`` to ``target`` under names that Spark reads."""
    mark = COPY_MARK

    def copy(batches):
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(source)
        _, copies = fs.FileSystem.from_uri(target)
        for batch in batches:
            for path in batch["path"]:
                folder, _, name = f"/{path}".rpartition("/")
                filesystem.create_dir(f"{copies}{folder}", recursive=True)
                filesystem.copy_file(f"{base}/{path}", f"{copies}{folder}/{mark}{name}")
            yield batch

    return copy


def _uri(spark: SparkSession, path: str) -> str:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = store.makeQualified(folder).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def read_price_csv(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Read every ``*.csv`` file under ``root``, whatever its name, as price lines.

    See :func:`_read_visible_csv` for the columns. Files whose names start
    with ``.`` or ``_`` are copied first, by tasks, into a folder of this run,
    because Spark's readers skip them.
    """
    lines = _read_visible_csv(spark, root, prefix)
    hidden = _hidden_files(spark, root)
    if not hidden:
        return lines
    copies = new_run_dir(spark, "hidden-names")
    paths = spark.createDataFrame([(path,) for path in hidden], "path string")
    paths.mapInPandas(_file_copier(_uri(spark, root), _uri(spark, copies)), "path string").count()
    original = F.regexp_replace("src_path", rf"(^|/)[{COPY_MARK}]([^/]*)$", "$1$2")
    return lines.unionByName(_read_visible_csv(spark, copies, prefix).withColumn("src_path", original))


def _read_visible_csv(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """The price lines of all files under ``root`` that Spark's readers see.

    ``src_path`` is ``prefix`` plus the file's path relative to ``root``;
    ``line_no`` is the line's position among the file's data lines, from 1,
    recovered from the scan order within each file block. Empty text reads
    as NULL.
    """
    raw = (
        spark.read.schema(PRICE_CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(root)
    )
    positioned = raw.select(
        "*",
        F.concat(F.lit(prefix), _relative_path(root)).alias("src_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    in_file = Window.partitionBy("src_path").orderBy("_block", "_pos")
    return positioned.select(
        "src_path",
        F.row_number().over(in_file).cast("int").alias("line_no"),
        *[F.col(f"`{h}`").alias(c) for h, c in PRICE_CSV_COLUMNS],
    )


def stage_symbol_csv(meta: DataFrame, path: str) -> None:
    """Write the listing metadata as one CSV file (in folder ``path``) with
    the listing file's header names. Blanks at either end are kept and
    quotes are doubled. NULL is written as an empty field, which is also how
    the reader sees empty text, so empty text reads back as NULL."""
    (
        meta.select(*[F.col(c).alias(h) for h, c in SYMBOL_CSV_COLUMNS])
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Cannot occur in a field, so that quoted empty text is not taken for a missing value.
NO_TEXT = "\0"


def read_symbol_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a listing CSV file, choosing columns by header name.

    Every field is read as text (no value such as 'NA' is taken for a
    missing one); ``columns`` are header names, by default the symbol and
    security name, returned under their table names.
    """
    wanted = columns or ["Symbol", "Security Name"]
    names = dict(SYMBOL_CSV_COLUMNS)
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", NO_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(*[F.col(f"`{h}`").alias(names.get(h, h)) for h in wanted])


# Reference SQL (DuckDB dialect) for what the round trips read back.

PRICE_CSV_ROUNDTRIP_SQL = """
WITH lines AS (SELECT DISTINCT * FROM price_rows)
SELECT src_path,
  CAST(row_number() OVER (PARTITION BY src_path ORDER BY line_no) AS INTEGER) AS line_no,
  NULLIF(date, '') AS date,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
  NULLIF(volume, '') AS volume
FROM lines
"""

SYMBOL_META_CSV_ROUNDTRIP_SQL = "SELECT symbol, security_name FROM symbol_meta"
