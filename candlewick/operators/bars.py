"""Bars: resampling candles and quotes, and bar-level reports.

Resampling is a hash aggregation on (symbol, bucket).  Buckets are UTC,
left-closed and labelled by their start; empty buckets are absent.  Because the
group key contains the bucket, a hot symbol spreads over as many groups as it
has buckets, and the partial aggregate runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import (
    BAR_SIZES_MICROS, bar_start, first_value_by, last_value_by, millis_to_ts,
)
from candlewick.session import shared_dir
from candlewick.sources.candles import DEDUP_CANDLES_CTE, dedup_candles
from candlewick.sources.exchange import CLEAN_QUOTES_CTE


def hourly_bars(candles: DataFrame, interval: str = "5m", size: str = "1h") -> DataFrame:
    """Last non-null close and summed volume per symbol and bar (default hourly).

    Candles are de-duplicated first and restricted to one source interval.  A bar
    needs at least one non-null close; its volume sums the non-null volumes of
    all kept rows (0 if none).
    """
    rows = dedup_candles(candles, interval, ["close", "volume"]).withColumn(
        "ts", bar_start(millis_to_ts("open_time"), size))
    bars = rows.groupBy("symbol", "ts").agg(
        last_value_by("close", "open_time").alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
    )
    return bars.where(F.col("close").isNotNull())


def resample_ohlcv(candles: DataFrame, interval: str = "5m", size: str = "1h") -> DataFrame:
    """Full OHLCV bars of a coarser size from de-duplicated candles of one interval.

    open is the first non-null open, close/close_time/ignore the last non-null
    values, high/low the extremes, and the volume and trade columns are sums
    (0 if all null).  A bar missing open, high, low, close, close_time or ignore
    is dropped.
    """
    rows = dedup_candles(candles, interval).withColumn(
        "ts", bar_start(millis_to_ts("open_time"), size))
    zero = F.lit(0.0)
    bars = rows.groupBy("symbol", "ts").agg(
        first_value_by("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_value_by("close", "open_time").alias("close"),
        F.coalesce(F.sum("volume"), zero).alias("volume"),
        last_value_by("close_time", "open_time").alias("close_time"),
        F.coalesce(F.sum("quote_asset_volume"), zero).alias("quote_asset_volume"),
        F.coalesce(F.sum("number_of_trades"), F.lit(0).cast("long")).alias("number_of_trades"),
        F.coalesce(F.sum("taker_buy_base_asset_volume"), zero).alias("taker_buy_base_asset_volume"),
        F.coalesce(F.sum("taker_buy_quote_asset_volume"), zero).alias("taker_buy_quote_asset_volume"),
        last_value_by("ignore", "open_time").alias("ignore"),
    )
    required = ["open", "high", "low", "close", "close_time", "ignore"]
    keep = F.lit(True)
    for c in required:
        keep = keep & F.col(c).isNotNull()
    return bars.where(keep)


def quote_bars(clean_quotes: DataFrame, size: str = "1h") -> DataFrame:
    """Open/high/low/close and poll count of clean quotes per symbol and bar."""
    rows = clean_quotes.withColumn("bar", bar_start("ts", size))
    return rows.groupBy("symbol", F.col("bar").alias("ts")).agg(
        F.min_by("price", "ts").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "ts").alias("close"),
        F.count(F.lit(1)).alias("polls"),
    )


def latest_bars(candles: DataFrame, interval: str = "1h", n: int | None = None,
                as_of=None, offset: int = 0) -> DataFrame:
    """The last ``n`` de-duplicated candles per symbol at or before ``as_of``.

    Rows are ranked newest first; ranks ``offset+1 .. offset+n`` are kept and
    renumbered from 1 as ``rank_from_end``.  ``n`` defaults to 240, or 5 for
    one-minute candles.

    The search goes backward in time.  Its first pass reads twice the time that so many
    bars take.  Each further one reaches back eight times as far, for those symbols alone
    that have too few bars so far and older candles.  Of what lies before only the symbol
    names are read.
    """
    if n is None:
        n = 5 if interval == "1m" else 240
    spark, need = candles.sparkSession, offset + n
    shared_dir(spark)
    candles = candles.where(F.col("interval") == interval)
    if as_of is None:
        high = candles.agg(F.max("open_time")).first()[0]
    else:
        high = spark.range(1).select(F.unix_millis(F.lit(as_of).cast("timestamp"))).first()[0]
    found = spark.createDataFrame([], "symbol string, open_time long, close double, volume double")
    newest = Window.partitionBy("symbol").orderBy(F.desc("open_time"))
    span = 2 * need * BAR_SIZES_MICROS[interval] // 1000
    asked = None
    while high is not None:
        low = high - span
        part = candles.where((F.col("open_time") > low) & (F.col("open_time") <= high))
        part = part if asked is None else part.join(asked, "symbol", "left_semi")
        bars = dedup_candles(part, None, ["close", "volume"]).select(*found.columns)
        found = found.unionByName(bars.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= need).drop("rank")).checkpoint()
        full = found.groupBy("symbol").count().where(F.col("count") >= need)
        asked = candles.where(F.col("open_time") <= low).select("symbol").join(full, "symbol", "left_anti").distinct().checkpoint()
        high, span = None if asked.isEmpty() else low, 8 * span
    ranked = found.withColumn("rank", F.row_number().over(newest)).where(F.col("rank").between(offset + 1, need))
    return ranked.select("symbol", millis_to_ts("open_time").alias("ts"), "close", "volume",
                         (F.col("rank") - offset).cast("int").alias("rank_from_end"))


def daily_mean_close(bars: DataFrame) -> DataFrame:
    """Mean close per symbol and UTC date, every date of each symbol's range present.

    Empty days inside a symbol's range get a null mean and 0 bars.  The calendar
    per symbol is generated from its first and last date (a few thousand rows at
    most), then left-joined to the daily aggregate.
    """
    daily = bars.groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.avg("close").alias("mean_close"), F.count(F.lit(1)).alias("bars"))
    span = daily.groupBy("symbol").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    calendar = span.select("symbol", F.explode(F.sequence("d0", "d1")).alias("date"))
    return calendar.join(daily, ["symbol", "date"], "left").select(
        "symbol", "date", "mean_close", F.coalesce("bars", F.lit(0).cast("long")).alias("bars"))


def price_range(bars: DataFrame) -> DataFrame:
    """Chart range of close per symbol: 0.9 x minimum and 1.1 x maximum."""
    return bars.groupBy("symbol").agg(
        F.min("close").alias("min_close"), F.max("close").alias("max_close")
    ).select("symbol", "min_close", "max_close",
             (F.col("min_close") * 0.9).alias("lower"), (F.col("max_close") * 1.1).alias("upper"))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

# Hourly bars of 5-minute candles: last non-null close, summed volume.  WITH clause.
HOURLY_BARS_CTE = DEDUP_CANDLES_CTE + """,
hourly AS (
  SELECT symbol, epoch_ms(open_time // 3600000 * 3600000) AS ts,
    arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
    coalesce(sum(volume), 0) AS volume
  FROM candles_dedup WHERE "interval" = '5m'
  GROUP BY ALL HAVING count(close) > 0
)"""

HOURLY_BARS_SQL = "WITH " + HOURLY_BARS_CTE + "\nSELECT symbol, ts, close, volume FROM hourly"

RESAMPLE_OHLCV_SQL = "WITH " + DEDUP_CANDLES_CTE + """
SELECT * FROM (
  SELECT symbol, epoch_ms(open_time // 3600000 * 3600000) AS ts,
    arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low,
    arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
    coalesce(sum(volume), 0) AS volume,
    arg_max(close_time, open_time) FILTER (WHERE close_time IS NOT NULL) AS close_time,
    coalesce(sum(quote_asset_volume), 0) AS quote_asset_volume,
    CAST(coalesce(sum(number_of_trades), 0) AS BIGINT) AS number_of_trades,
    coalesce(sum(taker_buy_base_asset_volume), 0) AS taker_buy_base_asset_volume,
    coalesce(sum(taker_buy_quote_asset_volume), 0) AS taker_buy_quote_asset_volume,
    arg_max("ignore", open_time) FILTER (WHERE "ignore" IS NOT NULL) AS "ignore"
  FROM candles_dedup WHERE "interval" = '5m' GROUP BY ALL)
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND close_time IS NOT NULL AND "ignore" IS NOT NULL"""

QUOTE_BARS_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT symbol, time_bucket(INTERVAL 1 hour, ts) AS ts, arg_min(price, ts) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, ts) AS close, count(*) AS polls
FROM quotes_clean GROUP BY ALL"""

LATEST_BARS_SQL = "WITH " + DEDUP_CANDLES_CTE + """
SELECT symbol, epoch_ms(open_time) AS ts, close, volume, CAST(rk AS INTEGER) AS rank_from_end FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS rk
  FROM candles_dedup WHERE "interval" = '1h') WHERE rk <= 240"""

DAILY_MEAN_CLOSE_SQL = "WITH " + HOURLY_BARS_CTE + """,
daily AS (SELECT symbol, CAST(ts AS DATE) AS date, avg(close) AS mean_close, count(*) AS bars
          FROM hourly GROUP BY ALL),
span AS (SELECT symbol, min(date) AS d0, max(date) AS d1 FROM daily GROUP BY ALL),
cal AS (SELECT symbol, CAST(unnest(generate_series(d0, d1, INTERVAL 1 day)) AS DATE) AS date FROM span)
SELECT c.symbol, c.date, d.mean_close, coalesce(d.bars, 0) AS bars
FROM cal c LEFT JOIN daily d USING (symbol, date)"""

PRICE_RANGE_SQL = "WITH " + HOURLY_BARS_CTE + """
SELECT symbol, min(close) AS min_close, max(close) AS max_close, min(close) * 0.9 AS lower,
  max(close) * 1.1 AS upper FROM hourly GROUP BY ALL"""
