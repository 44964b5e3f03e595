"""Price events on five-minute bars: 24-hour changes, surges and the bars around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import millis_to_ts
from candlewick.sources.candles import DEDUP_CANDLES_CTE, dedup_candles


def pct_change(candles: DataFrame, n: int = 288, interval: str = "5m") -> DataFrame:
    """Change of close over the previous ``n`` rows per symbol (288 five-minute rows = 24 h).

    Candles are de-duplicated; a null close takes the last earlier non-null close
    (as a forward fill would); the lag counts rows, so missing bars are not
    inserted.  Null for the first ``n`` rows, for null closes, and when the
    earlier close is 0.
    """
    rows = dedup_candles(candles, interval, ["close"]).select(
        "symbol", "open_time", millis_to_ts("open_time").alias("ts"), "close")
    w = Window.partitionBy("symbol").orderBy("open_time")
    filled = rows.withColumn(
        "close", F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = F.lag("close", n).over(w)
    change = F.when(earlier != 0, F.col("close") / earlier - F.lit(1.0))
    return filled.select("symbol", "ts", "close", change.alias("price_change"))


def surge_events(changes: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Bars whose 24-hour change is at least ``threshold``."""
    return changes.where(F.col("price_change") >= F.lit(threshold))


def first_surge_per_day(surges: DataFrame) -> DataFrame:
    """The earliest surge of each UTC day per symbol, with date and time of day."""
    day = surges.withColumn("date", F.to_date("ts"))
    first = day.groupBy("symbol", "date").agg(
        F.min_by(F.struct("ts", "close", "price_change"), F.col("ts")).alias("e"))
    return first.select(
        "symbol", "date", F.col("e.ts").alias("ts"),
        F.date_format("e.ts", "HH:mm:ss").alias("time_of_day"),
        F.col("e.close").alias("close"), F.col("e.price_change").alias("price_change"))


def event_windows(events: DataFrame, bars: DataFrame, before_hours: int = 24,
                  after_hours: int = 24) -> DataFrame:
    """Bars within ``[t - before, t]`` (side ``before``) and ``(t, t + after]`` (``after``).

    An interval join written as an equi-join: each event is copied to the UTC
    days its range touches, joined to the bars of the same (symbol, day), and the
    exact range is applied as a filter.  Each event meets only a few days of
    bars, so no pair explosion happens even for a hot symbol.
    """
    lo = F.col("event_ts") - F.make_dt_interval(hours=F.lit(before_hours))
    hi = F.col("event_ts") + F.make_dt_interval(hours=F.lit(after_hours))
    ev = events.select("symbol", F.col("ts").alias("event_ts")).withColumn(
        "day", F.explode(F.sequence(F.to_date(lo), F.to_date(hi))))
    b = bars.select("symbol", "ts", "close").withColumn("day", F.to_date("ts"))
    joined = ev.join(b, ["symbol", "day"]).where((F.col("ts") >= lo) & (F.col("ts") <= hi))
    side = F.when(F.col("ts") <= F.col("event_ts"), F.lit("before")).otherwise(F.lit("after"))
    return joined.select("symbol", "event_ts", "ts", side.alias("side"), "close")



# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

CHANGES_CTE = DEDUP_CANDLES_CTE + """,
filled AS (
  SELECT symbol, open_time, epoch_ms(open_time) AS ts,
    last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY open_time
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
  FROM candles_dedup WHERE "interval" = '5m'
),
changes AS (
  SELECT symbol, ts, close,
    close / nullif(lag(close, 288) OVER (PARTITION BY symbol ORDER BY open_time), 0) - 1 AS price_change
  FROM filled
),
surges AS (SELECT * FROM changes WHERE price_change >= 0.05),
firsts AS (
  SELECT symbol, date, ts, strftime(ts, '%H:%M:%S') AS time_of_day, close, price_change FROM (
    SELECT *, CAST(ts AS DATE) AS date,
      row_number() OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts) AS rk FROM surges) WHERE rk = 1
)"""

PCT_CHANGE_24H_SQL = "WITH " + CHANGES_CTE + "\nSELECT * FROM changes"
SURGE_EVENTS_SQL = "WITH " + CHANGES_CTE + "\nSELECT * FROM surges"
FIRST_SURGE_PER_DAY_SQL = "WITH " + CHANGES_CTE + "\nSELECT * FROM firsts"
SURGE_EVENT_WINDOWS_SQL = "WITH " + CHANGES_CTE + """
SELECT e.symbol, e.ts AS event_ts, c.ts, CASE WHEN c.ts <= e.ts THEN 'before' ELSE 'after' END AS side, c.close
FROM firsts e JOIN changes c ON c.symbol = e.symbol
  AND c.ts >= e.ts - INTERVAL 24 hour AND c.ts <= e.ts + INTERVAL 24 hour"""
