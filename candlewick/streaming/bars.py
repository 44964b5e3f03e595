"""Streaming bars: closed hourly bars from one-minute candles, minute bars from quotes.

Rows arrive in landing order.  A row is late, and ignored, when it lands more
than ``lateness`` after the end of its bar; among on-time rows of one
(symbol, open time) the earliest landing wins.  Because arrival follows landing
time, once the stream has seen a landing time past ``bar end + lateness`` every
on-time row of that bar has arrived: the bar is then emitted, once.  Should files
come out of landing order over several batches, rows of an emitted bar are ignored.

State between micro-batches is the set of winning rows of bars not yet closed,
so it stays bounded by ``lateness`` plus one bar of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_to_micros, last_value_by, millis_to_ts, nan_to_null, parse_decimal,
)
from candlewick.sources.exchange import CLEAN_QUOTES_CTE
from candlewick.sources.tables import CANDLES, QUOTES
from candlewick.streaming.common import VersionedState, last_committed_batch, read_stream, run_available

PENDING_CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("open_time", T.LongType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("bar", T.TimestampType()),
])
PROGRESS = T.StructType([T.StructField("seen", T.TimestampType())])
BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.DoubleType()),
])


def on_time_candles(candles: DataFrame, interval: str = "1m", lateness_minutes: float = 10) -> DataFrame:
    """Candles of one interval that landed no later than bar end + lateness."""
    rows = candles.where(F.col("interval") == interval).select(
        "symbol", "open_time", nan_to_null("close").alias("close"), nan_to_null("volume").alias("volume"),
        "received_at", floor_to_micros(millis_to_ts("open_time"), MICROS_PER_HOUR).alias("bar"))
    deadline = F.col("bar") + F.make_dt_interval(secs=F.lit(3600.0 + lateness_minutes * 60.0))
    return rows.where(F.col("received_at") <= deadline)


def first_landed(rows: DataFrame) -> DataFrame:
    """Per (symbol, open_time) the earliest landing, ties to the larger close."""
    order = F.struct(F.col("received_at"), F.col("close").isNull().alias("no_close"),
                     (-F.col("close")).alias("neg_close"))
    cols = [c for c in rows.columns if c not in ("symbol", "open_time")]
    return (rows.groupBy("symbol", "open_time")
            .agg(F.min_by(F.struct(*cols), order).alias("w")).select("symbol", "open_time", "w.*"))


def bars_of(rows: DataFrame) -> DataFrame:
    """Hourly bars of winning rows: last non-null close, summed volume."""
    bars = rows.groupBy("symbol", F.col("bar").alias("ts")).agg(
        last_value_by("close", "open_time").alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"))
    return bars.where(F.col("close").isNotNull())


class ClosedBars:
    """``foreachBatch`` handler that emits each closed hourly bar once."""

    def __init__(self, spark: SparkSession, root: str, lateness_minutes: float = 10):
        self.state = VersionedState(spark, root)
        self.lateness = lateness_minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        pending = self.state.read("pending", batch_id, PENDING_CANDLES)
        seen = self.state.read("progress", batch_id, PROGRESS)
        closes = F.col("bar") + F.make_dt_interval(secs=F.lit(3600.0 + self.lateness * 60.0))
        # Bars that closed in an earlier batch were emitted then.
        fresh = on_time_candles(batch, "1m", self.lateness).where(
            F.coalesce(closes >= seen.agg(F.max("seen")).scalar(), F.lit(True)))
        winners = first_landed(pending.unionByName(fresh.select(*PENDING_CANDLES.fieldNames())))
        progress = seen.unionByName(batch.select(F.col("received_at").alias("seen"))).agg(
            F.max("seen").alias("seen"))
        progress = self.state.write("progress", batch_id, progress)
        horizon = progress.select("seen").scalar()
        winners = self.state.write("merged", batch_id, winners)
        closed = winners.where(closes < horizon)
        self.state.emit(batch_id, bars_of(closed))
        self.state.write("pending", batch_id, winners.where(~(closes < horizon)))

    def result(self, last_batch: int) -> DataFrame:
        """Bars emitted so far plus the bars still open at the end of the input."""
        emitted = self.state.output(BAR_SCHEMA)
        if last_batch < 0:
            return emitted
        pending = self.state.read("pending", last_batch + 1, PENDING_CANDLES)
        return emitted.unionByName(bars_of(pending))


def stream_closed_bars(spark: SparkSession, source: str, root: str, lateness_minutes: float = 10,
                       files_per_batch: int | None = None) -> DataFrame:
    """Run the closed-bar stream over the candle files at ``source`` (all available data)."""
    stream = read_stream(spark, CANDLES, source, files_per_batch)
    handler = ClosedBars(spark, root, lateness_minutes)
    last = run_available(stream, handler, f"{root}/checkpoint")
    if last < 0:
        last = last_committed_batch(spark, f"{root}/checkpoint")
    return handler.result(last)


# ---------------------------------------------------------------- quote bars

PENDING_QUOTES = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("bar", T.TimestampType()),
])
QUOTE_BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("polls", T.LongType()),
])


def on_time_quotes(quotes: DataFrame, lateness_minutes: float = 5) -> DataFrame:
    rows = quotes.select("symbol", "ts", parse_decimal("price").alias("price"), "received_at",
                         floor_to_micros("ts", MICROS_PER_MINUTE).alias("bar"))
    deadline = F.col("bar") + F.make_dt_interval(secs=F.lit(60.0 + lateness_minutes * 60.0))
    return rows.where(F.col("price").isNotNull() & (F.col("received_at") <= deadline))


def first_quotes(rows: DataFrame) -> DataFrame:
    order = F.struct(F.col("received_at"), F.col("price"))
    return (rows.groupBy("symbol", "ts").agg(F.min_by(F.struct("price", "received_at", "bar"), order).alias("w"))
            .select("symbol", "ts", "w.*"))


def quote_bars_of(rows: DataFrame) -> DataFrame:
    return rows.groupBy("symbol", F.col("bar").alias("b")).agg(
        F.min_by("price", "ts").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "ts").alias("close"), F.count(F.lit(1)).alias("polls"),
    ).select("symbol", F.col("b").alias("ts"), "open", "high", "low", "close", "polls")


class QuoteBars:
    """``foreachBatch`` handler that emits each closed one-minute quote bar once."""

    def __init__(self, spark: SparkSession, root: str, lateness_minutes: float = 5):
        self.state = VersionedState(spark, root)
        self.lateness = lateness_minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        pending = self.state.read("pending", batch_id, PENDING_QUOTES)
        seen = self.state.read("progress", batch_id, PROGRESS)
        closes = F.col("bar") + F.make_dt_interval(secs=F.lit(60.0 + self.lateness * 60.0))
        # Bars that closed in an earlier batch were emitted then.
        fresh = on_time_quotes(batch, self.lateness).where(
            F.coalesce(closes >= seen.agg(F.max("seen")).scalar(), F.lit(True)))
        winners = first_quotes(pending.unionByName(fresh.select(*PENDING_QUOTES.fieldNames())))
        progress = seen.unionByName(batch.select(F.col("received_at").alias("seen"))).agg(
            F.max("seen").alias("seen"))
        progress = self.state.write("progress", batch_id, progress)
        horizon = progress.select("seen").scalar()
        winners = self.state.write("merged", batch_id, winners)
        self.state.emit(batch_id, quote_bars_of(winners.where(closes < horizon)))
        self.state.write("pending", batch_id, winners.where(~(closes < horizon)))

    def result(self, last_batch: int) -> DataFrame:
        emitted = self.state.output(QUOTE_BAR_SCHEMA)
        if last_batch < 0:
            return emitted
        pending = self.state.read("pending", last_batch + 1, PENDING_QUOTES)
        return emitted.unionByName(quote_bars_of(pending))


def stream_quote_bars(spark: SparkSession, source: str, root: str, lateness_minutes: float = 5,
                      files_per_batch: int | None = None) -> DataFrame:
    """Run the quote-bar stream over the quote files at ``source`` (all available data)."""
    stream = read_stream(spark, QUOTES, source, files_per_batch)
    handler = QuoteBars(spark, root, lateness_minutes)
    last = run_available(stream, handler, f"{root}/checkpoint")
    if last < 0:
        last = last_committed_batch(spark, f"{root}/checkpoint")
    return handler.result(last)


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

# Hourly bars of on-time one-minute candles, earliest landing per open time.
CLOSED_BARS_CTE = """
minute_rows AS (
  SELECT symbol, open_time, CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
    CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE volume END AS volume,
    timezone('UTC', received_at) AS received_at, epoch_ms(open_time // 3600000 * 3600000) AS bar
  FROM candles WHERE "interval" = '1m'
),
minute_won AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time
                                 ORDER BY received_at, close IS NULL, close DESC) AS rk
    FROM minute_rows WHERE received_at <= bar + INTERVAL 70 minute) WHERE rk = 1
),
hourly AS (
  SELECT symbol, bar AS ts, arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
    coalesce(sum(volume), 0) AS volume
  FROM minute_won GROUP BY ALL HAVING count(close) > 0
)"""

STREAM_CLOSED_BARS_SQL = "WITH " + CLOSED_BARS_CTE + "\nSELECT symbol, ts, close, volume FROM hourly"

STREAM_QUOTE_BARS_SQL = "WITH " + CLEAN_QUOTES_CTE.replace(
    "FROM quotes_priced WHERE price IS NOT NULL", "FROM quotes_priced WHERE price IS NOT NULL AND "
    "received_at <= time_bucket(INTERVAL 1 minute, ts) + INTERVAL 6 minute") + """
SELECT symbol, time_bucket(INTERVAL 1 minute, ts) AS ts, arg_min(price, ts) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, ts) AS close, count(*) AS polls
FROM quotes_clean GROUP BY ALL"""
