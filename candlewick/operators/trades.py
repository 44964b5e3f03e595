"""Round-trip trades from entry and exit flags, and compounded returns.

A position is entered on a buy flag while flat and left on the next sell flag;
repeated buys while holding and sells while flat are ignored.  Among flag rows
that rule is the same as keeping the first row of each run of equal sides and
dropping a leading sell, after which sides alternate and each buy pairs with the
row after it.  Only flag rows take part in the windows, which are sparse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.signals import FLAGS_CTE


def round_trips(flags: DataFrame, since=None) -> DataFrame:
    """Pair each entry with the next exit per symbol.

    ``flags`` has ``symbol, ts, close, buy, sell``.  A trade still open at the
    end is valued at the symbol's last close with ``is_open`` true.  A trade entered
    at price 0 has no return.
    """
    if since is not None:
        flags = flags.where(F.col("ts") >= F.lit(since))
    last_bar = flags.groupBy("symbol").agg(
        F.max_by(F.struct("ts", "close"), F.col("ts")).alias("last"))
    marks = flags.where(F.col("buy") | F.col("sell")).select(
        "symbol", "ts", "close", F.when(F.col("buy"), F.lit("buy")).otherwise(F.lit("sell")).alias("side"))
    w = Window.partitionBy("symbol").orderBy("ts")
    runs = marks.withColumn("prev_side", F.lag("side").over(w)).where(
        F.col("prev_side").isNull() | (F.col("prev_side") != F.col("side")))
    runs = runs.withColumn("seq", F.row_number().over(w))
    # A leading sell happens while flat and is ignored.
    alternating = runs.where(~((F.col("seq") == 1) & (F.col("side") == "sell")))
    paired = alternating.withColumn("next_ts", F.lead("ts").over(w)).withColumn(
        "next_close", F.lead("close").over(w))
    entries = paired.where(F.col("side") == "buy").join(last_bar, "symbol")
    is_open = F.col("next_ts").isNull()
    exit_ts = F.when(is_open, F.col("last.ts")).otherwise(F.col("next_ts"))
    exit_price = F.when(is_open, F.col("last.close")).otherwise(F.col("next_close"))
    return entries.select(
        "symbol", F.col("ts").alias("entry_ts"), F.col("close").alias("entry_price"),
        exit_ts.alias("exit_ts"), exit_price.alias("exit_price"),
        (F.try_divide(exit_price, F.col("close")) - F.lit(1.0)).alias("ret"), is_open.alias("is_open"))


def compounded_returns(trades: DataFrame, start: float = 1000.0) -> DataFrame:
    """Balance after each trade, reinvesting everything from ``start`` without fees.

    A trade entered at price 0 leaves the balance as it is.
    """
    w = Window.partitionBy("symbol").orderBy("entry_ts")
    ratio = F.try_divide("exit_price", "entry_price")
    df = trades.withColumn("trade_no", F.row_number().over(w).cast("int")).withColumn(
        "balance", F.lit(start) * F.product(F.coalesce(ratio, F.lit(1.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    prev_balance = F.coalesce(F.lag("balance").over(w), F.lit(start))
    last_no = F.max("trade_no").over(Window.partitionBy("symbol"))
    return df.select(
        "symbol", "trade_no", "entry_ts", "exit_ts", "balance",
        (F.col("balance") - prev_balance).alias("profit"),
        (F.col("trade_no") == last_no).alias("is_final"))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

TRADES_CTE = FLAGS_CTE + """,
marks AS (
  SELECT symbol, ts, close, CASE WHEN buy_macd THEN 'buy' ELSE 'sell' END AS side
  FROM flags WHERE buy_macd OR sell_macd
),
runs AS (
  SELECT * FROM (SELECT *, lag(side) OVER (PARTITION BY symbol ORDER BY ts) AS prev_side FROM marks)
  WHERE prev_side IS NULL OR prev_side <> side
),
alternating AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS seq FROM runs)
  WHERE NOT (seq = 1 AND side = 'sell')
),
paired AS (
  SELECT *, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS next_ts,
    lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS next_close FROM alternating
),
last_bar AS (SELECT symbol, max(ts) AS last_ts, arg_max(close, ts) AS last_close FROM flags GROUP BY symbol),
trades AS (
  SELECT p.symbol, p.ts AS entry_ts, p.close AS entry_price, coalesce(p.next_ts, l.last_ts) AS exit_ts,
    coalesce(p.next_close, l.last_close) AS exit_price,
    coalesce(p.next_close, l.last_close) / nullif(p.close, 0) - 1 AS ret, p.next_ts IS NULL AS is_open
  FROM paired p JOIN last_bar l USING (symbol) WHERE p.side = 'buy'
)"""

ROUND_TRIPS_SQL = "WITH " + TRADES_CTE + "\nSELECT * FROM trades"

COMPOUNDED_RETURNS_SQL = "WITH " + TRADES_CTE + """,
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY entry_ts) AS INTEGER) AS trade_no,
    1000 * exp(sum(coalesce(ln(exit_price / nullif(entry_price, 0)), 0)) OVER (PARTITION BY symbol ORDER BY entry_ts)) AS balance
  FROM trades
)
SELECT symbol, trade_no, entry_ts, exit_ts, balance,
  balance - coalesce(lag(balance) OVER (PARTITION BY symbol ORDER BY entry_ts), 1000) AS profit,
  trade_no = max(trade_no) OVER (PARTITION BY symbol) AS is_final
FROM numbered"""
