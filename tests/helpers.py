"""Small builders for hand-made test rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def hours(n):
    return dt.timedelta(hours=n)


def bars_frame(spark, closes, symbol="AAAUSDT", volumes=None, start=T0):
    """Hourly bars (symbol, ts, close, volume) one hour apart."""
    volumes = volumes or [1.0] * len(closes)
    rows = [(symbol, start + hours(i), float(c) if c is not None else None, float(v))
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, close double, volume double")


def column(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).select(name).collect()]


def close_enough(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


def all_close(xs, ys, rel=1e-9, abs_=1e-9):
    return len(xs) == len(ys) and all(close_enough(a, b, rel, abs_) for a, b in zip(xs, ys))


def candle_rows(spark, rows):
    """Candles from (symbol, interval, open_time, close, volume, received_at) tuples."""
    from candlewick.sources.tables import CANDLES
    full = []
    for sym, itv, ot, close, vol, rec in rows:
        full.append((sym, itv, ot, close, close, close, close, vol, ot + 59_999, 0.0, 1, 0.0, 0.0, 0.0,
                     f"kline_data/{sym}/{itv}/x.zip", rec))
    df = spark.createDataFrame(full, CANDLES)
    return df.withColumn("high", F.col("high")).withColumn("low", F.col("low"))
