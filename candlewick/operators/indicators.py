"""Technical indicators over hourly bars, one symbol at a time.

All indicators are window functions over ``Window.partitionBy("symbol")
.orderBy("ts")``; windows count rows, not hours, and span gaps.  ``full(n, agg)``
is ``agg`` over the last ``n`` rows, null until ``n`` rows exist.

The hourly table has at most one row per symbol and hour, so a symbol's
partition is bounded by the time span (about 8,800 rows a year) however large
the raw candle data is.  Every indicator keeps the same partitioning and order,
so Spark shares one exchange and sorts each partition once per window shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.ewm import add_ewm, add_ewms, span_alpha, sum_columns
from candlewick.functions.segments import keyed_row_number, with_segments
from candlewick.operators.bars import HOURLY_BARS_CTE

KEY = "symbol"
ORDER = "ts"

FEATURES = [
    "close", "volume", "bollinger_upper", "bollinger_lower", "bollinger_width",
    "bollinger_pct_b", "macd", "macd_signal", "macd_hist", "rsi", "rolling_mean_12h",
    "rolling_std_12h", "rolling_mean_36h", "rolling_std_36h", "rolling_mean_96h",
    "rolling_std_96h", "vwma_4h", "vwma_24h", "vwma_96h",
]


def series_window(key=KEY, order=ORDER):
    return Window.partitionBy(key).orderBy(order)


def last_rows(n: int, key=KEY, order=ORDER):
    return series_window(key, order).rowsBetween(-(n - 1), 0)


def full(n: int, agg: Column, key=KEY, order=ORDER) -> Column:
    """``agg`` over the last ``n`` rows, null until ``n`` rows exist."""
    w = last_rows(n, key, order)
    return F.when(F.count(F.lit(1)).over(w) == F.lit(n), agg.over(w))


def prev(c, key=KEY, order=ORDER) -> Column:
    return F.lag(c).over(series_window(key, order))


def ewm_adjusted(bars: DataFrame, value: str = "close", out: str = "ewm", span: float | None = 12,
                 alpha: float | None = None, min_periods: int = 12) -> DataFrame:
    """Adjusted exponentially weighted mean per symbol (pandas ``adjust=True``)."""
    a = alpha if alpha is not None else span_alpha(span)
    return add_ewm(bars, value, out, alpha=a, min_periods=min_periods)


def ewm_recursive(bars: DataFrame, value: str = "close", out: str = "ewm", span: float = 12) -> DataFrame:
    """Recursive mean ``y[t] = (1-a) y[t-1] + a x[t]`` from ``y[1] = x[1]``, no warm-up."""
    return add_ewm(bars, value, out, alpha=span_alpha(span), adjust=False)


def add_bollinger(df: DataFrame, window: int = 20, k: float = 2.0) -> DataFrame:
    mean = full(window, F.avg("close"))
    std = full(window, F.stddev_samp("close"))
    df = df.withColumn("__bb_mean", mean).withColumn("__bb_std", std)
    upper = F.col("__bb_mean") + F.lit(k) * F.col("__bb_std")
    lower = F.col("__bb_mean") - F.lit(k) * F.col("__bb_std")
    df = df.withColumn("bollinger_upper", upper).withColumn("bollinger_lower", lower)
    u, lo = F.col("bollinger_upper"), F.col("bollinger_lower")
    return (df.withColumn("bollinger_width", F.try_divide(u - lo, F.col("__bb_mean")) * 100.0)
            .withColumn("bollinger_pct_b",
                        F.when(u != lo, F.try_divide(F.col("close") - lo, u - lo)))
            .drop("__bb_mean", "__bb_std"))


def add_macd(df: DataFrame, fast: int = 12, slow: int = 26, smooth: int = 9) -> DataFrame:
    """MACD from adjusted EWMs with ``min_periods`` equal to each span."""
    df = add_ewm(df, "close", "__ema_fast", alpha=span_alpha(fast), min_periods=fast)
    df = add_ewm(df, "close", "__ema_slow", alpha=span_alpha(slow), min_periods=slow)
    df = df.withColumn("macd", F.col("__ema_fast") - F.col("__ema_slow"))
    df = add_ewm(df, "macd", "macd_signal", alpha=span_alpha(smooth), min_periods=smooth,
                 skip_nulls=True)
    return df.withColumn("macd_hist", F.col("macd") - F.col("macd_signal")).drop(
        "__ema_fast", "__ema_slow")


def add_macd_recursive(df: DataFrame, fast: int = 12, slow: int = 26, smooth: int = 9) -> DataFrame:
    """MACD from recursive EWMs without warm-up, keeping both averages."""
    df = add_ewm(df, "close", f"ema{fast}", alpha=span_alpha(fast), adjust=False)
    df = add_ewm(df, "close", f"ema{slow}", alpha=span_alpha(slow), adjust=False)
    df = df.withColumn("macd", F.col(f"ema{fast}") - F.col(f"ema{slow}"))
    df = add_ewm(df, "macd", "macd_signal", alpha=span_alpha(smooth), adjust=False)
    return df.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))


def add_rsi(df: DataFrame, period: int = 14) -> DataFrame:
    """RSI with gains and losses smoothed by an adjusted EWM, ``alpha = 1/period``.

    Null where the average loss is 0 (strictly rising closes) and during warm-up;
    the first value is at row ``period + 1``.
    """
    delta = F.col("close") - prev("close")
    df = df.withColumn("__delta", delta)
    d = F.col("__delta")
    df = (df.withColumn("__gain", F.when(d.isNotNull(), F.when(d > 0, d).otherwise(F.lit(0.0))))
          .withColumn("__loss", F.when(d.isNotNull(), F.when(d < 0, -d).otherwise(F.lit(0.0)))))
    a = 1.0 / period
    df = add_ewm(df, "__gain", "__avg_gain", alpha=a, min_periods=period, skip_nulls=True)
    df = add_ewm(df, "__loss", "__avg_loss", alpha=a, min_periods=period, skip_nulls=True)
    g, lo = F.col("__avg_gain"), F.col("__avg_loss")
    rsi = F.when(lo != 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo))
    return df.withColumn("rsi", rsi).drop("__delta", "__gain", "__loss", "__avg_gain", "__avg_loss")


def add_rolling_mean_std(df: DataFrame, windows=(12, 36, 96)) -> DataFrame:
    cols = {}
    for n in windows:
        cols[f"rolling_mean_{n}h"] = full(n, F.avg("close"))
        cols[f"rolling_std_{n}h"] = full(n, F.stddev_samp("close"))
    return df.withColumns(cols)


def add_vwma(df: DataFrame, windows=(4, 24, 96)) -> DataFrame:
    cols = {}
    for n in windows:
        pv = full(n, F.sum(F.col("close") * F.col("volume")))
        v = full(n, F.sum("volume"))
        cols[f"vwma_{n}h"] = F.when(v != 0, F.try_divide(pv, v))
    return df.withColumns(cols)


# Bars that the longest rolling window spans, and the columns from which the
# exponential means go on.
WINDOW_BARS = 96
SUMS = [c for out in ("__ema12", "__ema26", "__avg_gain", "__avg_loss", "macd_signal") for c in sum_columns(out)]


def resumed_feature_table(bars: DataFrame) -> DataFrame:
    """Features of new bars that follow processed ones, with ``SUMS`` and the flag ``is_new``.

    ``bars`` holds, for each symbol, at least its last ``WINDOW_BARS`` processed bars with
    their ``SUMS``, or all if there are fewer, and the new bars with null ``SUMS``.  Windows
    see the processed bars and exponential means go on from their sums, so nothing older is
    needed.  Features of processed bars are incomplete and not meant to be used.
    """
    marked = bars.withColumn("is_new", F.col(SUMS[0]).isNull())
    return _feature_table(marked, keep=True, resume=True)


# Rows of history a segment needs: beyond it the slowest exponential weight
# ((13/14)^1200 < 1e-38), the MACD signal's input and the 96-row windows have
# all settled, so a segment computes the same features as the whole series.
SEGMENT_CONTEXT = 1200


def feature_table(bars: DataFrame, segment_rows: int | None = None) -> DataFrame:
    """The 19 model features per symbol and hour; long series optionally split by time.

    With ``segment_rows`` each symbol's bars are numbered and cut into segments
    of that many rows, each computed in its own window partition with the
    ``SEGMENT_CONTEXT`` rows before it as context, so no task holds a whole
    long series.  Without it the partition is the symbol.
    """
    if segment_rows is None:
        return _feature_table(bars)
    numbered = keyed_row_number(bars.select("symbol", "ts", "close", "volume"), "symbol", [F.col("ts")], "ts")
    seg = with_segments(numbered, SEGMENT_CONTEXT + 1, "rn", segment_rows)
    keyed = seg.withColumnRenamed("symbol", "__symbol").withColumn(
        "symbol", F.concat_ws("#", F.col("__symbol"), F.col("__seg").cast("string")))
    feats = _feature_table(keyed.select("symbol", "ts", "close", "volume", "__symbol", "__ctx"), keep=True)
    return feats.where(~F.col("__ctx")).select(F.col("__symbol").alias("symbol"), "ts", *FEATURES)


def _feature_table(bars: DataFrame, keep: bool = False, resume: bool = False) -> DataFrame:
    """The 19 model features per symbol and hour, in the model's column order.

    The four exponential means over close, gains and losses run as one pass of
    ``add_ewms`` and the MACD signal as a second, so the window operators are
    shared; their inputs are null only before their first value, where the
    row-step form equals the non-null-step form used by ``add_macd``/``add_rsi``.
    """
    df = bars if keep else bars.select("symbol", "ts", "close", "volume")
    df = add_bollinger(df)
    d = F.col("close") - prev("close")
    df = df.withColumns({"__gain": F.when(d.isNotNull(), F.when(d > 0, d).otherwise(F.lit(0.0))),
                         "__loss": F.when(d.isNotNull(), F.when(d < 0, -d).otherwise(F.lit(0.0)))})
    df = add_ewms(df, [("close", "__ema12", span_alpha(12), 12, True),
                       ("close", "__ema26", span_alpha(26), 26, True),
                       ("__gain", "__avg_gain", 1 / 14, 14, True),
                       ("__loss", "__avg_loss", 1 / 14, 14, True)], resume=resume)
    df = df.withColumn("macd", F.col("__ema12") - F.col("__ema26"))
    df = add_ewms(df, [("macd", "macd_signal", span_alpha(9), 9, True)], resume=resume)
    g, lo = F.col("__avg_gain"), F.col("__avg_loss")
    df = df.withColumns({"macd_hist": F.col("macd") - F.col("macd_signal"),
                         "rsi": F.when(lo != 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo))})
    df = add_rolling_mean_std(df)
    df = add_vwma(df)
    extra = [c for c in bars.columns if keep and c not in ("symbol", "ts", "close", "volume")]
    return df.select("symbol", "ts", *FEATURES, *extra)


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)
#
# The statements below restate the indicators independently of the Spark code:
# each exponential mean is an explicit weighted sum over all earlier rows (a
# self-join), not the blocked running sums used above.


def ewm_sql(src: str, value: str, out: str, alpha: float, min_periods: int = 0, adjust: bool = True,
            skip_nulls: bool = False) -> str:
    """A WITH-clause ``out`` (symbol, ts, out) with the EWM of ``src.value``."""
    d = 1.0 - alpha
    order_rows = f"(SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM {src}"
    order_rows += f" WHERE {value} IS NOT NULL)" if skip_nulls else ")"
    if adjust:
        expr = (f"sum(pow({d!r}, a.rn - b.rn) * b.{value}) FILTER (WHERE b.{value} IS NOT NULL) / "
                f"sum(pow({d!r}, a.rn - b.rn)) FILTER (WHERE b.{value} IS NOT NULL)")
    else:
        expr = (f"{alpha!r} * coalesce(sum(pow({d!r}, a.rn - b.rn) * b.{value}) FILTER (WHERE b.rn > 1), 0) "
                f"+ pow({d!r}, a.rn - 1) * max(b.{value}) FILTER (WHERE b.rn = 1)")
    ready = f"count(b.{value}) >= {max(min_periods, 1)}"
    return f"""{out}_rows AS {order_rows},
{out} AS (
  SELECT a.symbol, a.ts, CASE WHEN {ready} THEN {expr} END AS {out}
  FROM {out}_rows a JOIN {out}_rows b ON a.symbol = b.symbol AND b.rn <= a.rn
  GROUP BY a.symbol, a.ts, a.rn
)"""


def _frame(n: int) -> str:
    return f"OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _full(n: int, agg: str) -> str:
    return f"CASE WHEN count(*) {_frame(n)} = {n} THEN {agg} {_frame(n)} END"


BOLLINGER_CTE = f"""
bb_base AS (
  SELECT symbol, ts, close, volume, {_full(20, 'avg(close)')} AS m, {_full(20, 'stddev_samp(close)')} AS s
  FROM hourly
),
bb AS (
  SELECT symbol, ts, close, volume, m + 2 * s AS bollinger_upper, m - 2 * s AS bollinger_lower,
    ((m + 2 * s) - (m - 2 * s)) / nullif(m, 0) * 100 AS bollinger_width,
    CASE WHEN (m + 2 * s) <> (m - 2 * s) THEN (close - (m - 2 * s)) / ((m + 2 * s) - (m - 2 * s)) END
      AS bollinger_pct_b
  FROM bb_base
)"""

BOLLINGER_SQL = "WITH " + HOURLY_BARS_CTE + "," + BOLLINGER_CTE + "\nSELECT * FROM bb"

ROLLING_CTE = """
rolling AS (
  SELECT symbol, ts, close, volume, """ + ",\n    ".join(
    f"{_full(n, 'avg(close)')} AS rolling_mean_{n}h, {_full(n, 'stddev_samp(close)')} AS rolling_std_{n}h"
    for n in (12, 36, 96)) + """
  FROM hourly
)"""

ROLLING_MEAN_STD_SQL = "WITH " + HOURLY_BARS_CTE + "," + ROLLING_CTE + "\nSELECT * FROM rolling"

VWMA_CTE = """
vw AS (
  SELECT symbol, ts, close, volume, """ + ",\n    ".join(
    f"CASE WHEN {_full(n, 'sum(volume)')} <> 0 THEN {_full(n, 'sum(close * volume)')} / "
    f"{_full(n, 'sum(volume)')} END AS vwma_{n}h" for n in (4, 24, 96)) + """
  FROM hourly
)"""

VWMA_SQL = "WITH " + HOURLY_BARS_CTE + "," + VWMA_CTE + "\nSELECT * FROM vw"

EWM_ADJUSTED_SQL = ("WITH " + HOURLY_BARS_CTE + "," + ewm_sql("hourly", "close", "e", 2 / 13, 12)
                    + "\nSELECT h.symbol, h.ts, h.close, h.volume, e.e AS ewm FROM hourly h JOIN e USING (symbol, ts)")

EWM_RECURSIVE_SQL = ("WITH " + HOURLY_BARS_CTE + "," + ewm_sql("hourly", "close", "e", 2 / 13, adjust=False)
                     + "\nSELECT h.symbol, h.ts, h.close, h.volume, e.e AS ewm FROM hourly h JOIN e USING (symbol, ts)")

MACD_CTE = (ewm_sql("hourly", "close", "e12", 2 / 13, 12) + "," + ewm_sql("hourly", "close", "e26", 2 / 27, 26)
            + """,
macd_line AS (
  SELECT h.symbol, h.ts, h.close, h.volume, e12.e12 - e26.e26 AS macd
  FROM hourly h JOIN e12 USING (symbol, ts) JOIN e26 USING (symbol, ts)
),""" + ewm_sql("macd_line", "macd", "sig", 2 / 10, 9, skip_nulls=True) + """,
macd_all AS (
  SELECT m.symbol, m.ts, m.close, m.volume, m.macd, sig.sig AS macd_signal, m.macd - sig.sig AS macd_hist
  FROM macd_line m LEFT JOIN sig USING (symbol, ts)
)""")

MACD_SQL = "WITH " + HOURLY_BARS_CTE + "," + MACD_CTE + "\nSELECT * FROM macd_all"

MACD_RECURSIVE_SQL = ("WITH " + HOURLY_BARS_CTE + "," + ewm_sql("hourly", "close", "r12", 2 / 13, adjust=False)
                      + "," + ewm_sql("hourly", "close", "r26", 2 / 27, adjust=False) + """,
rm AS (
  SELECT h.symbol, h.ts, h.close, h.volume, r12.r12 AS ema12, r26.r26 AS ema26, r12.r12 - r26.r26 AS macd
  FROM hourly h JOIN r12 USING (symbol, ts) JOIN r26 USING (symbol, ts)
),""" + ewm_sql("rm", "macd", "rs", 2 / 10, adjust=False) + """
SELECT rm.symbol, rm.ts, rm.close, rm.volume, ema12, ema26, macd, rs.rs AS macd_signal, macd - rs.rs AS macd_hist
FROM rm JOIN rs USING (symbol, ts)""")

RSI_CTE = """
deltas AS (
  SELECT symbol, ts, close, volume, close - lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS delta
  FROM hourly
),
gl AS (
  SELECT *, CASE WHEN delta IS NULL THEN NULL WHEN delta > 0 THEN delta ELSE 0 END AS gain,
    CASE WHEN delta IS NULL THEN NULL WHEN delta < 0 THEN -delta ELSE 0 END AS loss
  FROM deltas
),""" + ewm_sql("gl", "gain", "ag", 1 / 14, 14, skip_nulls=True) + "," + ewm_sql(
    "gl", "loss", "al", 1 / 14, 14, skip_nulls=True) + """,
rsi_all AS (
  SELECT g.symbol, g.ts, g.close, g.volume,
    CASE WHEN al.al <> 0 THEN 100 - 100 / (1 + ag.ag / al.al) END AS rsi
  FROM gl g LEFT JOIN ag USING (symbol, ts) LEFT JOIN al USING (symbol, ts)
)"""

RSI_SQL = "WITH " + HOURLY_BARS_CTE + "," + RSI_CTE + "\nSELECT * FROM rsi_all"

FEATURE_TABLE_CTE = (HOURLY_BARS_CTE + "," + BOLLINGER_CTE + "," + MACD_CTE + "," + RSI_CTE + ","
                     + ROLLING_CTE + "," + VWMA_CTE + """,
features AS (
  SELECT h.symbol, h.ts, h.close, h.volume, bollinger_upper, bollinger_lower, bollinger_width, bollinger_pct_b,
    macd, macd_signal, macd_hist, rsi, rolling_mean_12h, rolling_std_12h, rolling_mean_36h, rolling_std_36h,
    rolling_mean_96h, rolling_std_96h, vwma_4h, vwma_24h, vwma_96h
  FROM hourly h JOIN bb USING (symbol, ts) JOIN macd_all USING (symbol, ts) JOIN rsi_all USING (symbol, ts)
    JOIN rolling USING (symbol, ts) JOIN vw USING (symbol, ts)
)""")

FEATURE_TABLE_SQL = "WITH " + FEATURE_TABLE_CTE + "\nSELECT * FROM features"
