"""Rolling per-symbol features: the trailing n-row mean of volume and the
exact trailing n-row median of adjusted close.

Plan
----
A window by symbol over all rows would send every row of a symbol to one
task, so a long or often restated history, or a file that was landed many
times over, would stall the job. Copies of a bar are therefore counted first,
which happens before the shuffle, and histories are cut into pieces of a few
years:

1. ``groupBy(all columns).count()`` leaves the distinct bars.
2. Only the first ``n`` copies of a bar have frames of their own, since from
   the ``n``-th on a frame holds nothing but copies. So at most ``n`` copies
   are written out.
3. A window by symbol and piece gives the features of every row with ``n - 1``
   rows before it in its piece.
4. The first ``n - 1`` rows of a piece also need the last ones of the pieces
   before. The two ends of all pieces, a small share of the rows, go through a
   second window by symbol.
5. Further copies share the features of the ``n``-th. A bar with more than
   ``split_rows`` of them is written out in groups that are spread over tasks.

Means come from running totals, so a longer window costs no more. Everything
stays in JVM expressions: no Python UDF and no collect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WINDOW = 30

# Trailing copies of one bar expanded by a single task before the expansion
# is split into chunks over several tasks.
DEFAULT_SPLIT_ROWS = 1 << 16

# Calendar years of a symbol's history that one task computes.
DEFAULT_PIECE_YEARS = 5

# Tie order within a day, after trade_date; fully tied rows are identical.
TIE_ORDER = ["volume", "adj_close", "open", "high", "low", "close", "security_name"]

FEATURE_COLUMNS = ["vol_moving_avg", "adj_close_rolling_med"]

_SUM_TYPE = "decimal(38,0)"


def order_columns(df: DataFrame) -> list[str]:
    """The total row order within a symbol: the day, the tie columns, then any
    other column, so that rows equal in the order are identical."""
    keys = ["trade_date"] + [c for c in TIE_ORDER if c in df.columns]
    rest = [c for c in df.columns if c not in keys and c not in ("sec_type", "symbol")]
    return keys + rest


def in_pieces(
    rows: DataFrame, order: list[str], piece: Column, n: int, add: Callable[[DataFrame, Window], DataFrame]
) -> DataFrame:
    """``add(rows, window)`` by symbol, with no task that holds a whole history.

    ``add`` adds columns that depend on the row itself and up to ``n - 1``
    rows before it in ``window``, which has no frame. ``piece`` cuts a symbol's
    rows, in ``order``, into pieces. An end of a piece that has fewer rows than
    that is the whole piece, so the rows before any piece's first rows are
    always among the ends.
    """
    in_order = [F.col(c).asc_nulls_last() for c in order]
    by_piece = Window.partitionBy("sec_type", "symbol", "_piece").orderBy(*in_order)
    by_symbol = Window.partitionBy("sec_type", "symbol").orderBy(*in_order)
    placed = rows.withColumn("_piece", piece).withColumn("_place", F.row_number().over(by_piece))
    inner = add(placed, by_piece).where(F.col("_place") >= n)
    is_last = F.lead(F.lit(True), n - 1).over(by_piece).isNull() if n > 1 else F.lit(False)
    ends = placed.withColumn("_last", is_last).where((F.col("_place") < n) | F.col("_last")).drop("_last")
    first = add(ends, by_symbol).where(F.col("_place") < n)
    return inner.unionByName(first).drop("_piece", "_place")


def _bars_in_pieces(
    bars: DataFrame, distinct: DataFrame, n: int, piece_years: int, add: Callable[[DataFrame, Window], DataFrame]
) -> DataFrame:
    """:func:`in_pieces` of some years over the first copies of bars."""
    order = [*order_columns(bars), "copy_no"]
    return in_pieces(_first_copies(distinct, n), order, F.floor(F.year("trade_date") / piece_years), n, add)


def frame_features(n: int, has_frame: Column) -> Callable[[DataFrame, Window], DataFrame]:
    """What adds the exact features to rows where ``has_frame`` holds, for :func:`in_pieces`."""
    volume = F.col("volume").cast(_SUM_TYPE)

    def add(rows: DataFrame, order: Window) -> DataFrame:
        so_far, frame = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1 - n, 0)
        running = rows.withColumns(
            {
                "_rows": F.row_number().over(order),
                "_sum": F.sum(volume).over(so_far),
                "_known": F.count("volume").over(so_far),
                "_prices": F.collect_list("adj_close").over(frame),
            }
        )
        before = {name: F.coalesce(F.lag(name, n).over(order), F.lit(0)) for name in ("_sum", "_known")}
        running = running.withColumns({f"{name}_before": value for name, value in before.items()})
        full = has_frame & (F.col("_rows") >= n)
        total = F.coalesce("_sum", F.lit(0)) - F.col("_sum_before")
        mean = F.when(full & (F.col("_known") - F.col("_known_before") == n), total.cast("double") / F.lit(float(n)))
        # The list leaves out missing prices.
        ordered = F.sort_array("_prices")
        middle = (F.element_at(ordered, (n - 1) // 2 + 1) + F.element_at(ordered, n // 2 + 1)) / 2
        median = F.when(full & (F.size("_prices") == n), middle)
        return running.withColumns(dict(zip(FEATURE_COLUMNS, (mean, median)))).select(*rows.columns, *FEATURE_COLUMNS)

    return add


def _distinct_bars(bars: DataFrame) -> DataFrame:
    """Each different bar once, with the number of its copies as ``_n``."""
    return bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("_n"))


def _first_copies(distinct: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` copies of each bar, numbered by ``copy_no``."""
    return distinct.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.least(F.col("_n"), F.lit(n)).cast("int"))))


def _all_copies(framed: DataFrame, distinct: DataFrame, n: int, split_rows: int, alone: dict[str, Column]) -> DataFrame:
    """``framed`` with the copies past the ``n``-th written out too.

    ``alone`` are the features in a frame that holds only copies of the bar.
    """
    further = F.col("_n") - F.lit(n)
    few = F.when((F.col("copy_no") == n) & (further <= split_rows), further + 1).otherwise(1)
    near = framed.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), few.cast("int"))))
    group = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((further - 1) / F.lit(split_rows))))
    groups = distinct.where(further > split_rows).withColumn("_group", group).repartition("sec_type", "symbol", "_group")
    size = F.least(F.lit(split_rows), further - F.col("_group") * split_rows).cast("int")
    # The features come out of the repeated values: a filter on them then leaves the counting of bars
    # as it is for ``framed``, so bars are read, parsed and counted once for both.
    values = F.struct(*[F.when(F.col("trade_date").isNotNull(), value).alias(name) for name, value in alone.items()])
    far = groups.withColumn("_copy", F.explode(F.array_repeat(values, size))).withColumns(
        {"copy_no": F.lit(n)} | {name: F.col(f"_copy.{name}") for name in alone}
    )
    columns = [c for c in framed.columns if c != "_n"]
    return near.select(*columns).unionByName(far.select(*columns))


def rolling_features(
    bars: DataFrame,
    n: int = DEFAULT_WINDOW,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    copy_numbers: bool = False,
    piece_years: int = DEFAULT_PIECE_YEARS,
) -> DataFrame:
    """Add ``vol_moving_avg`` and ``adj_close_rolling_med`` to every bar.

    A row's frame is itself and the ``n - 1`` dated rows before it within its
    (sec_type, symbol). The mean counts every volume (the -1 sentinel
    included) and is NULL if the frame has fewer than ``n`` rows or a NULL
    volume; the median is the mean of the two middle values (the middle value
    for odd ``n``) and is NULL if the frame is short or holds a NULL price.
    Rows without a trade_date get NULL features and are in no frame.
    Every input row and column is kept.

    Identical bars see different frames (the k-th copy's frame holds k
    copies), so with ``copy_numbers`` a ``copy_no`` column numbers the copies
    of each bar in order; copies past the n-th share the n-th's features and
    its number. The last copy of a bar is the one with the largest number.
    """
    if n < 1:
        raise ValueError("window length must be at least 1")
    distinct = _distinct_bars(bars)
    framed = _bars_in_pieces(bars, distinct, n, piece_years, frame_features(n, F.col("trade_date").isNotNull()))
    alone = dict(zip(FEATURE_COLUMNS, (F.col("volume").cast("double"), F.col("adj_close"))))
    columns = [*bars.columns, *FEATURE_COLUMNS, "copy_no", "_n"]
    featured = _all_copies(framed.select(*columns), distinct, n, split_rows, alone)
    return featured if copy_numbers else featured.drop("copy_no")


def approx_rolling_median(
    bars: DataFrame,
    n: int = DEFAULT_WINDOW,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    piece_years: int = DEFAULT_PIECE_YEARS,
) -> DataFrame:
    """Trailing n-row median of adjusted close by ``percentile_approx`` over a
    row frame: no sorted array per row and no averaging, at the cost of
    returning the lower middle value (within one rank of the exact median).
    NULL exactly where the exact median is NULL. Copies are counted first and
    histories are cut into pieces, as for :func:`rolling_features`."""
    distinct = _distinct_bars(bars)

    def add(rows: DataFrame, order: Window) -> DataFrame:
        frame = order.rowsBetween(1 - n, 0)
        full = F.col("trade_date").isNotNull() & (F.count("adj_close").over(frame) == n)
        return rows.withColumn("approx_median", F.when(full, F.percentile_approx("adj_close", 0.5).over(frame)))

    framed = _bars_in_pieces(bars, distinct, n, piece_years, add)
    return _all_copies(framed, distinct, n, split_rows, {"approx_median": F.col("adj_close")}).drop("copy_no")


def last_bars(bars: DataFrame, n: int = DEFAULT_WINDOW) -> DataFrame:
    """The last ``n`` dated rows of each symbol, all that its latest features depend on.

    Every task keeps only its own last rows before the shuffle.
    """
    dated = bars.where(F.col("trade_date").isNotNull())
    latest_first = Window.partitionBy("sec_type", "symbol").orderBy(*[F.col(c).desc_nulls_first() for c in order_columns(dated)])
    return dated.withColumn("_rank", F.row_number().over(latest_first)).where(F.col("_rank") <= n).drop("_rank")


def nulls_last_key(df: DataFrame) -> Column:
    """A struct whose ascending order is the row order with NULLs last."""
    parts = []
    for c in order_columns(df):
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def latest_features(features: DataFrame) -> DataFrame:
    """Each symbol's last dated row in the feature order, as the inputs a
    caller sends to score the next day. Give it features with ``copy_no``
    (see :func:`rolling_features`) so that, when the last bar has copies, the
    last copy's features are taken. An aggregate, not a window, so the
    work is combined map-side and a long history never sits in one task."""
    dated = features.where(F.col("trade_date").isNotNull())
    payload = F.struct("trade_date", "volume", *FEATURE_COLUMNS)
    base = dated.drop(*FEATURE_COLUMNS)
    last = dated.groupBy("sec_type", "symbol").agg(F.max_by(payload, nulls_last_key(base)).alias("_last"))
    return last.select("sec_type", "symbol", "_last.*")


def feature_coverage(features: DataFrame) -> DataFrame:
    """Per symbol: rows, dated rows, and rows with each feature."""
    return features.groupBy("sec_type", "symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("trade_date").alias("n_dated"),
        F.count("vol_moving_avg").alias("n_with_mean"),
        F.count("adj_close_rolling_med").alias("n_with_median"),
    )


# Reference SQL (DuckDB dialect) for the features over the clean bars, with
# the window length as a format field. ``{bars}`` is a query for the bars.
ROLLING_FEATURES_SQL_TEMPLATE = """
WITH bars AS ({bars}),
dated AS (
  SELECT *,
    count(*) OVER w AS n_frame,
    count(volume) OVER w AS n_vol,
    count(adj_close) OVER w AS n_adj,
    avg(volume) OVER w AS mean_vol,
    list_sort(list(adj_close) OVER w) AS prices,
    row_number() OVER w AS row_pos
  FROM bars WHERE trade_date IS NOT NULL
  WINDOW w AS (PARTITION BY sec_type, symbol
               ORDER BY trade_date, volume, adj_close, open, high, low, close, security_name
               ROWS BETWEEN {before} PRECEDING AND CURRENT ROW)
)
SELECT sec_type, symbol, security_name, trade_date, open, high, low, close, adj_close, volume,
  CASE WHEN n_frame = {n} AND n_vol = {n} THEN mean_vol END AS vol_moving_avg,
  CASE WHEN n_frame = {n} AND n_adj = {n}
       THEN (prices[{lo}] + prices[{hi}]) / 2 END AS adj_close_rolling_med{position}
FROM dated
UNION ALL
SELECT sec_type, symbol, security_name, trade_date, open, high, low, close, adj_close, volume,
  CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE){no_position}
FROM bars WHERE trade_date IS NULL
"""


def rolling_features_sql(bars_sql: str, n: int = DEFAULT_WINDOW, with_position: bool = False) -> str:
    """DuckDB SQL for :func:`rolling_features` over the bars query ``bars_sql``;
    ``with_position`` adds each dated row's position in its symbol's order."""
    return ROLLING_FEATURES_SQL_TEMPLATE.format(
        bars=bars_sql,
        n=n,
        before=n - 1,
        lo=(n - 1) // 2 + 1,
        hi=n // 2 + 1,
        position=", row_pos" if with_position else "",
        no_position=", CAST(NULL AS BIGINT)" if with_position else "",
    )


def feature_coverage_sql(features_sql: str) -> str:
    """DuckDB SQL for :func:`feature_coverage` over a feature query."""
    return f"""
SELECT sec_type, symbol, count(*) AS n_rows, count(trade_date) AS n_dated,
  count(vol_moving_avg) AS n_with_mean, count(adj_close_rolling_med) AS n_with_median
FROM ({features_sql}) GROUP BY sec_type, symbol
"""


def latest_features_sql(bars_sql: str, n: int = DEFAULT_WINDOW) -> str:
    """DuckDB SQL for :func:`latest_features` over the bars query ``bars_sql``:
    the row at the last position of each symbol's order."""
    return f"""
SELECT sec_type, symbol, trade_date, volume, vol_moving_avg, adj_close_rolling_med FROM (
  SELECT *, row_number() OVER (PARTITION BY sec_type, symbol ORDER BY row_pos DESC) AS from_last
  FROM ({rolling_features_sql(bars_sql, n, with_position=True)}) WHERE trade_date IS NOT NULL
) WHERE from_last = 1
"""
