"""Rule-based buy and sell flags over the hourly feature table.

Comparisons are strict; a comparison with a null operand is false, so every flag
is a non-null boolean.  ``prev(x)`` is ``x`` on the symbol's previous row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.indicators import FEATURE_TABLE_CTE, full, prev, series_window

FAMILIES = ["macd", "rsi", "bollinger", "rolling", "vwma"]


def flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def add_macd_flags(df: DataFrame) -> DataFrame:
    m, s = F.col("macd"), F.col("macd_signal")
    pm, ps = prev("macd"), prev("macd_signal")
    return (df.withColumn("buy_macd", flag((m > s) & (pm < ps)))
            .withColumn("sell_macd", flag((m < s) & (pm > ps))))


def add_rsi_flags(df: DataFrame, lower: float = 40, upper: float = 60, trend_window: int = 14) -> DataFrame:
    df = df.withColumn("rsi_trend", F.col("rsi") - F.lag("rsi", trend_window).over(series_window()))
    r, t = F.col("rsi"), F.col("rsi_trend")
    return (df.withColumn("buy_rsi", flag((r < lower) & (t > 0)))
            .withColumn("sell_rsi", flag((r > upper) & (t < 0))))


def add_bollinger_flags(df: DataFrame, threshold_pct_b_sell: float = 0.8, pct_b_window: int = 3) -> DataFrame:
    """Breakout flags.

    The buy rule compares the previous close with the *current* lower band.  A
    minimum close over a one-row hold window equals the close itself, so the
    hold test adds nothing and is folded in.
    """
    df = df.withColumn("prev_close", prev("close"))
    pct = F.col("bollinger_pct_b")
    w_ok = full(pct_b_window, F.count(pct))
    rolling = F.when(w_ok == F.lit(pct_b_window), full(pct_b_window, F.min(pct)))
    df = df.withColumn("bollinger_pct_b_rolling", rolling)
    c, lo, up = F.col("close"), F.col("bollinger_lower"), F.col("bollinger_upper")
    buy = (c < lo) & (F.col("prev_close") > lo)
    sell = (c > up) & (pct > threshold_pct_b_sell) & (F.col("bollinger_pct_b_rolling") > threshold_pct_b_sell)
    return df.withColumn("buy_bollinger", flag(buy)).withColumn("sell_bollinger", flag(sell))


def add_vwma_flags(df: DataFrame, volume_threshold: float = 1.5, volume_window: int = 20) -> DataFrame:
    df = df.withColumn("volume_mean_20", full(volume_window, F.avg("volume")))
    spike = F.col("volume") > F.lit(volume_threshold) * F.col("volume_mean_20")
    c, v4, v24, v96 = F.col("close"), F.col("vwma_4h"), F.col("vwma_24h"), F.col("vwma_96h")
    buy = spike & (c > v4) & (v4 > v24) & (v24 > v96)
    sell = spike & (c < v4) & (v4 < v24) & (v24 < v96)
    return df.withColumn("buy_vwma", flag(buy)).withColumn("sell_vwma", flag(sell))


def add_rolling_flags(df: DataFrame) -> DataFrame:
    m12, s12 = F.col("rolling_mean_12h"), F.col("rolling_std_12h")
    m36, m96 = F.col("rolling_mean_36h"), F.col("rolling_mean_96h")
    df = df.withColumn("__low", m12 - s12).withColumn("__high", m12 + s12)
    c, pc = F.col("close"), prev("close")
    buy = (c < F.col("__low")) & (pc > prev("__low")) & (m12 > m36) & (m36 > m96)
    sell = (c > F.col("__high")) & (pc < prev("__high")) & (m12 < m36) & (m36 < m96)
    return (df.withColumn("buy_rolling", flag(buy)).withColumn("sell_rolling", flag(sell))
            .drop("__low", "__high"))


def add_all_flags(features: DataFrame) -> DataFrame:
    df = add_macd_flags(features)
    df = add_rsi_flags(df)
    df = add_bollinger_flags(df)
    df = add_vwma_flags(df)
    return add_rolling_flags(df)


def family_flags(features: DataFrame, family: str) -> DataFrame:
    """Flags of one family as columns ``buy`` and ``sell``, with its helper columns."""
    adders = {"macd": add_macd_flags, "rsi": add_rsi_flags, "bollinger": add_bollinger_flags,
              "vwma": add_vwma_flags, "rolling": add_rolling_flags}
    df = adders[family](features)
    return df.withColumnRenamed(f"buy_{family}", "buy").withColumnRenamed(f"sell_{family}", "sell")


def signal_table(features: DataFrame) -> DataFrame:
    """Sparse table of bars where any of the ten flags fired, flags as 0/1 ints."""
    df = add_all_flags(features)
    flags = []
    for fam in FAMILIES:
        flags += [F.col(f"buy_{fam}").cast("int").alias(f"buy_signal_{fam}"),
                  F.col(f"sell_{fam}").cast("int").alias(f"sell_signal_{fam}")]
    out = df.select("symbol", "ts", "close", "volume", *flags, "prev_close", "bollinger_pct_b_rolling")
    any_flag = sum(F.col(f"{side}_signal_{fam}") for fam in FAMILIES for side in ("buy", "sell"))
    return out.where(any_flag > 0)


def stand_in_class(buy: Column, sell: Column) -> Column:
    """Class of a bar from one family's flags: 1 buy, -1 sell, else 0."""
    return F.when(buy, F.lit(1)).when(sell, F.lit(-1)).otherwise(F.lit(0)).cast("int")


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

def _lag(c: str, k: int = 1) -> str:
    return f"lag({c}, {k}) OVER (PARTITION BY symbol ORDER BY ts)"


def _flag(cond: str) -> str:
    return f"coalesce({cond}, false)"


FLAGS_CTE = FEATURE_TABLE_CTE + f""",
flag_base AS (
  SELECT *, {_lag('macd')} AS p_macd, {_lag('macd_signal')} AS p_sig,
    rsi - {_lag('rsi', 14)} AS rsi_trend, {_lag('close')} AS prev_close,
    CASE WHEN count(bollinger_pct_b) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
      THEN min(bollinger_pct_b) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
    END AS bollinger_pct_b_rolling,
    CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
      THEN avg(volume) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
    END AS volume_mean_20,
    rolling_mean_12h - rolling_std_12h AS low_band, rolling_mean_12h + rolling_std_12h AS high_band
  FROM features
),
flags AS (
  SELECT *,
    {_flag('macd > macd_signal AND p_macd < p_sig')} AS buy_macd,
    {_flag('macd < macd_signal AND p_macd > p_sig')} AS sell_macd,
    {_flag('rsi < 40 AND rsi_trend > 0')} AS buy_rsi,
    {_flag('rsi > 60 AND rsi_trend < 0')} AS sell_rsi,
    {_flag('close < bollinger_lower AND prev_close > bollinger_lower')} AS buy_bollinger,
    {_flag('close > bollinger_upper AND bollinger_pct_b > 0.8 AND bollinger_pct_b_rolling > 0.8')}
      AS sell_bollinger,
    {_flag('volume > 1.5 * volume_mean_20 AND close > vwma_4h AND vwma_4h > vwma_24h AND vwma_24h > vwma_96h')}
      AS buy_vwma,
    {_flag('volume > 1.5 * volume_mean_20 AND close < vwma_4h AND vwma_4h < vwma_24h AND vwma_24h < vwma_96h')}
      AS sell_vwma,
    {_flag(f"close < low_band AND prev_close > {_lag('low_band')} AND rolling_mean_12h > rolling_mean_36h AND rolling_mean_36h > rolling_mean_96h")}
      AS buy_rolling,
    {_flag(f"close > high_band AND prev_close < {_lag('high_band')} AND rolling_mean_12h < rolling_mean_36h AND rolling_mean_36h < rolling_mean_96h")}
      AS sell_rolling
  FROM flag_base
)"""

SIGNAL_MACD_SQL = "WITH " + FLAGS_CTE + "\nSELECT symbol, ts, close, buy_macd AS buy, sell_macd AS sell FROM flags"
SIGNAL_RSI_SQL = ("WITH " + FLAGS_CTE
                  + "\nSELECT symbol, ts, close, buy_rsi AS buy, sell_rsi AS sell, rsi, rsi_trend FROM flags")
SIGNAL_BOLLINGER_SQL = ("WITH " + FLAGS_CTE + "\nSELECT symbol, ts, close, buy_bollinger AS buy, "
                        "sell_bollinger AS sell, prev_close, bollinger_pct_b_rolling FROM flags")
SIGNAL_VWMA_SQL = ("WITH " + FLAGS_CTE
                   + "\nSELECT symbol, ts, close, buy_vwma AS buy, sell_vwma AS sell, volume_mean_20 FROM flags")
SIGNAL_ROLLING_SQL = ("WITH " + FLAGS_CTE
                      + "\nSELECT symbol, ts, close, buy_rolling AS buy, sell_rolling AS sell FROM flags")

SIGNAL_TABLE_SQL = "WITH " + FLAGS_CTE + "\nSELECT symbol, ts, close, volume, " + ", ".join(
    f"CAST({side}_{fam} AS INTEGER) AS {side}_signal_{fam}" for fam in FAMILIES for side in ("buy", "sell")
) + ", prev_close, bollinger_pct_b_rolling FROM flags WHERE " + " OR ".join(
    f"{side}_{fam}" for fam in FAMILIES for side in ("buy", "sell"))
