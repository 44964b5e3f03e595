"""Explicit schemas of the landed tables and a reader for a folder of them.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with an
explicit schema keeps types stable across files and lets the scan prune columns
and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candlewick.session import use_utc

CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("close_time", T.LongType()),
    T.StructField("quote_asset_volume", T.DoubleType()),
    T.StructField("number_of_trades", T.LongType()),
    T.StructField("taker_buy_base_asset_volume", T.DoubleType()),
    T.StructField("taker_buy_quote_asset_volume", T.DoubleType()),
    T.StructField("ignore", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

QUOTES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

KLINE_PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("request_limit", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CANDLE_ARCHIVES = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

COINS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("coin_id", T.LongType()),
    T.StructField("buy_price", T.DoubleType()),
    T.StructField("sell_price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("buy_timestamp", T.LongType()),
    T.StructField("sell_timestamp", T.LongType()),
    T.StructField("status", T.IntegerType()),
])

LEDGER_WRITES = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("tx_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("coin_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])

TRADE_CONFIG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("allow_buy", T.IntegerType()),
    T.StructField("allow_sell", T.IntegerType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("tolerance", T.DoubleType()),
    T.StructField("hold_time", T.DoubleType()),
    T.StructField("max_trade", T.DoubleType()),
])

_FILTER = T.StructType([
    T.StructField("filterType", T.StringType()),
    T.StructField("minQty", T.StringType()),
    T.StructField("maxQty", T.StringType()),
    T.StructField("stepSize", T.StringType()),
    T.StructField("tickSize", T.StringType()),
])

SYMBOL_INFO = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("filters", T.ArrayType(_FILTER)),
    T.StructField("fetched_at", T.TimestampType()),
])

_BALANCE = T.StructType([
    T.StructField("asset", T.StringType()),
    T.StructField("free", T.StringType()),
    T.StructField("locked", T.StringType()),
])

ACCOUNT_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("balances", T.ArrayType(_BALANCE)),
])

SERIES_POINTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

SERIES_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("note", T.StringType()),
])

SCHEMAS = {
    "candles": CANDLES,
    "quotes": QUOTES,
    "kline_payloads": KLINE_PAYLOADS,
    "coins": COINS,
    "transactions": TRANSACTIONS,
    "ledger_writes": LEDGER_WRITES,
    "trade_config": TRADE_CONFIG,
    "symbol_info": SYMBOL_INFO,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "series_points": SERIES_POINTS,
    "series_events": SERIES_EVENTS,
    "candle_archives": CANDLE_ARCHIVES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema (session pinned to UTC)."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).candles``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
