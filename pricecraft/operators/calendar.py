"""Trading calendars: the days on which a security's history has holes, and bars of whole weeks and months.

Tables with one row for each calendar day are small, however many securities
there are; only they are ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.functions.parsing import nan_to_null
from pricecraft.operators.restatements import DAY_KEY, SETTLED_BARS_SQL
from pricecraft.plans.workspace import shared_root

SECURITY = ["sec_type", "symbol"]
PERIODS = ["week", "month"]
PERIOD_COLUMNS = ["period", *SECURITY, "period_start", "n_days", "open", "high", "low", "close", "adj_close", "volume"]


def market_days(days: DataFrame, lives: DataFrame) -> DataFrame:
    """The calendar days with any bar, numbered: ``markets`` counts the market days up to each, itself
    included, and ``is_market`` tells whether it is one.

    On a market day at least half of the securities that are active have a bar.
    """
    traded = days.groupBy("trade_date").agg(F.count(F.lit(1)).alias("traded"))
    begun = lives.groupBy(F.col("first_day").alias("trade_date")).agg(F.count(F.lit(1)).alias("begun"))
    ended = lives.groupBy(F.col("last_day").alias("trade_date")).agg(F.count(F.lit(1)).alias("ended"))
    # Every first and last day has a bar, so it is among the traded days.
    counts = traded.join(begun, "trade_date", "left").join(ended, "trade_date", "left").na.fill(0)
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    active = F.sum("begun").over(so_far) - F.sum("ended").over(so_far) + F.col("ended")
    marked = counts.select("trade_date", (2 * F.col("traded") >= active).alias("is_market"))
    return marked.withColumn("markets", F.sum(F.col("is_market").cast("int")).over(so_far))


def missing_trade_days(dated: DataFrame) -> DataFrame:
    """The longest runs of market days that a security's history skips between its first and last day.

    ``dated`` are price lines with a valid day. Bars on other days than market days neither end nor fill a run.
    """
    days = dated.select(*DAY_KEY).distinct()
    lives = days.groupBy(*SECURITY).agg(F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"))
    shared_root(dated.sparkSession)  # names the checkpoint folder of a local session
    calendar = market_days(days, lives).checkpoint()
    numbered = days.join(calendar, "trade_date")
    own = numbered.where("is_market").select(*SECURITY, F.col("markets").alias("place"))
    # The places just before the first day and just behind the last one count as present.
    before_first = F.min(F.col("markets") - F.col("is_market").cast("int"))
    edges = numbered.groupBy(*SECURITY).agg(F.array(before_first, F.max("markets") + 1).alias("edges"))
    present = own.union(edges.select(*SECURITY, F.explode("edges")))
    in_order = Window.partitionBy(*SECURITY).orderBy("place")
    gaps = present.withColumn("previous", F.lag("place").over(in_order)).where("place > previous + 1")
    markets = calendar.where("is_market")
    first = markets.select(F.col("trade_date").alias("gap_from"), (F.col("markets") - 1).alias("previous"))
    last = markets.select(F.col("trade_date").alias("gap_to"), (F.col("markets") + 1).alias("place"))
    n_days = (F.col("place") - F.col("previous") - 1).alias("n_days")
    return gaps.join(first, "previous").join(last, "place").select(*SECURITY, "gap_from", "gap_to", n_days)


def period_bars(settled: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars from one bar for each security and day.

    The open is the first known one of the period and the closes are the last
    known ones; a price that no day knows is NULL. Volumes of missing days
    (-1) do not count. Days are added up before the shuffle.
    """
    starts = {period: F.date_trunc(period, "trade_date").cast("date") for period in PERIODS}
    periods = F.array(*[F.struct(F.lit(p).alias("period"), start.alias("period_start")) for p, start in starts.items()])
    days = settled.withColumns({c: nan_to_null(c) for c in ("open", "high", "low", "close", "adj_close")})

    def known(price: str) -> Column:
        return F.when(F.col(price).isNotNull(), F.col("trade_date"))

    traded = F.when(F.col("volume") >= 0, F.col("volume").cast("decimal(28,0)"))
    return (
        days.withColumn("_period", F.explode(periods))
        .select("*", "_period.*")
        .groupBy("period", *SECURITY, "period_start")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.min_by("open", known("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", known("close")).alias("close"),
            F.max_by("adj_close", known("adj_close")).alias("adj_close"),
            F.sum(traded).cast("decimal(38,0)").alias("volume"),
        )
        .select(*PERIOD_COLUMNS)
    )


# Reference SQL (DuckDB dialect).

MISSING_TRADE_DAYS_SQL = f"""
WITH days AS (SELECT sec_type, symbol, trade_date FROM ({SETTLED_BARS_SQL})),
lives AS (SELECT sec_type, symbol, min(trade_date) AS first_day, max(trade_date) AS last_day FROM days GROUP BY ALL),
markets AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS place
  FROM (SELECT trade_date, count(*) AS traded FROM days GROUP BY trade_date) d
  WHERE 2 * traded >= (SELECT count(*) FROM lives WHERE d.trade_date BETWEEN first_day AND last_day)
),
missing AS (
  SELECT l.sec_type, l.symbol, m.trade_date, m.place
  FROM lives l JOIN markets m ON m.trade_date BETWEEN l.first_day AND l.last_day
  ANTI JOIN days d ON d.sec_type = l.sec_type AND d.symbol = l.symbol AND d.trade_date = m.trade_date
)
SELECT sec_type, symbol, min(trade_date) AS gap_from, max(trade_date) AS gap_to, count(*) AS n_days
FROM (SELECT *, place - row_number() OVER (PARTITION BY sec_type, symbol ORDER BY place) AS run FROM missing)
GROUP BY sec_type, symbol, run
"""

_KNOWN = {c: f"CASE WHEN NOT isnan({c}) THEN {c} END" for c in ("open", "high", "low", "close", "adj_close")}

PERIOD_BARS_SQL = " UNION ALL ".join(
    f"""
SELECT '{period}' AS period, sec_type, symbol, CAST(date_trunc('{period}', trade_date) AS DATE) AS period_start, count(*) AS n_days,
  arg_min({_KNOWN["open"]}, trade_date) AS open, max({_KNOWN["high"]}) AS high, min({_KNOWN["low"]}) AS low,
  arg_max({_KNOWN["close"]}, trade_date) AS close, arg_max({_KNOWN["adj_close"]}, trade_date) AS adj_close,
  CAST(sum(volume) FILTER (WHERE volume >= 0) AS DECIMAL(38,0)) AS volume
FROM ({SETTLED_BARS_SQL}) GROUP BY ALL
"""
    for period in PERIODS
)
