"""Raw exchange candles: cleaning, de-duplication, normalisation and compaction.

Candles land from monthly archives and live fetches, so the same bar can arrive
several times, and a later fetch may revise it.  The rules here:

* ``NaN`` in any double is a missing value (SQL NULL).
* Per ``(symbol, interval, open_time)`` the row received last wins; on equal
  ``received_at`` the larger close wins.

De-duplication is a hash aggregation with ``max_by`` on a struct, so it gets a
map-side partial aggregate and no task ever holds a whole symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import millis_to_ts, nan_to_null
from candlewick.session import shared_dir

DOUBLE_FIELDS = ["open", "high", "low", "close", "volume", "quote_asset_volume",
                 "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "ignore"]
PRICE_FIELDS = ["open", "high", "low", "close"]
VOLUME_FIELDS = ["volume", "quote_asset_volume", "taker_buy_base_asset_volume",
                 "taker_buy_quote_asset_volume"]
CANDLE_KEY = ["symbol", "interval", "open_time"]
TIE_ORDER = ["volume", "open", "high", "low", "close_time", "quote_asset_volume", "number_of_trades",
             "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "ignore", "source_file"]

# Schema of the compacted table as written (partition columns last).
COMPACTED = T.StructType(
    [T.StructField("open_time", T.LongType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "volume"]]
    + [T.StructField("close_time", T.LongType()), T.StructField("quote_asset_volume", T.DoubleType()),
       T.StructField("number_of_trades", T.LongType()),
       T.StructField("taker_buy_base_asset_volume", T.DoubleType()),
       T.StructField("taker_buy_quote_asset_volume", T.DoubleType()),
       T.StructField("ignore", T.DoubleType()), T.StructField("source_file", T.StringType()),
       T.StructField("received_at", T.TimestampType()),
       T.StructField("symbol", T.StringType()), T.StructField("interval", T.StringType()),
       T.StructField("month", T.StringType())]
)
PARTITIONS = ["symbol", "interval", "month"]


def null_nans(df: DataFrame, fields=None) -> DataFrame:
    """Replace NaN by NULL in the given double columns (all doubles by default)."""
    fields = fields or [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.select(*[nan_to_null(c).alias(c) if c in fields else F.col(c) for c in df.columns])


def _winner(columns, order: Column) -> Column:
    return F.max_by(F.struct(*[F.col(c) for c in columns]), order)


def dedup_candles(candles: DataFrame, interval: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """One row per (symbol, interval, open_time): the latest received, ties to larger close.

    ``interval`` restricts the rows first; the filter reaches the Parquet scan.
    ``columns`` limits the value columns kept, so the scan reads only those
    (plus the key and ``received_at``).  Ties beyond (received_at, close) go to
    the larger value of each field of ``TIE_ORDER`` in turn (nulls lose); tied
    rows left after the kept fields agree on every kept field, so a narrow
    de-duplication returns the same values as a full one.
    """
    df = candles if interval is None else candles.where(F.col("interval") == interval)
    if columns is not None:
        keep = ["close"] + [c for c in columns if c not in ("close", "received_at")]
        df = df.select(*CANDLE_KEY, *keep, "received_at")
    df = null_nans(df, [c for c in DOUBLE_FIELDS if c in df.columns])
    cols = [c for c in df.columns if c not in CANDLE_KEY]
    rest = []
    for c in TIE_ORDER:
        if c not in df.columns:
            break
        rest.append(c)
    order = F.struct(F.col("received_at"), F.col("close"), *[F.col(c) for c in rest])
    return (df.groupBy(*CANDLE_KEY).agg(_winner(cols, order).alias("w"))
            .select(*CANDLE_KEY, "w.*"))


def normalize_candles(candles: DataFrame) -> DataFrame:
    """One typed row per input row: symbol, interval, ts from open_time, close, volume.

    No de-duplication: the output has exactly the input's row count.
    """
    return candles.select(
        "symbol", "interval",
        millis_to_ts("open_time").alias("ts"),
        nan_to_null("close").alias("close"),
        nan_to_null("volume").alias("volume"),
    )


def invalid_reason() -> Column:
    """Why a cleaned candle row breaks the bar rules, or NULL if it is valid."""
    missing = F.when(F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()
                     | F.col("close").isNull(), F.lit("missing_price"))
    inverted = F.when(F.col("high") < F.col("low"), F.lit("high_below_low"))
    any_negative = F.lit(False)
    for c in PRICE_FIELDS + VOLUME_FIELDS:
        any_negative = any_negative | F.coalesce(F.col(c) < 0, F.lit(False))
    negative = F.when(any_negative, F.lit("negative_value"))
    return F.coalesce(missing, inverted, negative)


def compact_candles(candles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and de-duplicate raw candles.

    Returns ``(clean, quarantine)``.  ``clean`` has one row per
    (symbol, interval, open_time) among valid rows, with ``ts`` from open_time and
    every other field of the winning row.  ``quarantine`` holds each invalid row
    with its ``reason``.
    """
    cleaned = null_nans(candles, DOUBLE_FIELDS).withColumn("reason", invalid_reason())
    quarantine = cleaned.where(F.col("reason").isNotNull())
    valid = cleaned.where(F.col("reason").isNull()).drop("reason")
    deduped = dedup_candles(valid)
    clean = deduped.select(
        "symbol", "interval", "open_time", millis_to_ts("open_time").alias("ts"),
        *[c for c in candles.columns if c not in CANDLE_KEY],
    )
    return clean, quarantine


def _by_month(clean: DataFrame) -> DataFrame:
    """Rows with the UTC month of their bar, as the stored table is divided."""
    return clean.withColumn("month", F.date_format("ts", "yyyy-MM"))


def _write_months(rows: DataFrame, path: str, replace_all: bool) -> None:
    # One month of one symbol and interval is at most 45,000 rows, so each is one file.
    mode = "static" if replace_all else "dynamic"
    (rows.repartition(*PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(*PARTITIONS).parquet(path))


def write_compacted(clean: DataFrame, quarantine: DataFrame, out_dir: str) -> str:
    """Write the clean table by symbol, interval and month, and the quarantine.

    Both replace what an earlier run wrote, so the table holds exactly the rows of
    this run's input, also after a restart.  Returns the clean path.
    """
    clean_path = f"{out_dir}/candles"
    _write_months(_by_month(clean), clean_path, replace_all=True)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return clean_path


def merge_compacted(landed: DataFrame, clean_path: str) -> DataFrame:
    """Merge newly landed candles into the stored table; returns the invalid ones with their reason.

    Only months with new valid rows are read and written again.  Per symbol, interval and
    open time the row received last wins, as in a rebuild from all rows, so merging the
    same candles twice changes nothing.
    """
    spark = landed.sparkSession
    shared_dir(spark)
    clean, quarantine = compact_candles(landed)
    new = _by_month(clean).checkpoint()
    # One name for each landed file; a filter on them alone prunes the stored files.
    name = F.concat_ws("/", *PARTITIONS)
    months = [r[0] for r in new.select(name).distinct().collect()]
    if months:
        stored = spark.read.schema(COMPACTED).parquet(clean_path).where(name.isin(months))
        both = stored.unionByName(new).drop("ts", "month")
        merged = dedup_candles(both).withColumn("ts", millis_to_ts("open_time"))
        # The rows are written before the files that they come from are replaced.
        _write_months(_by_month(merged).select(*COMPACTED.fieldNames()).checkpoint(), clean_path, replace_all=False)
    return quarantine


def read_compacted(spark, clean_path: str, symbols: list[str] | None = None, interval: str | None = None, since=None) -> DataFrame:
    """Read the compacted candle table back in its published column order.

    With ``symbols``, ``interval`` or ``since`` (a timestamp) only their files are read.
    """
    df = spark.read.schema(COMPACTED).parquet(clean_path)
    if symbols is not None:
        df = df.where(F.col("symbol").isin(symbols))
    if interval is not None:
        df = df.where(F.col("interval") == interval)
    if since is not None:
        since = F.lit(since).cast("timestamp")
        df = df.where((F.col("month") >= F.date_format(since, "yyyy-MM")) & (F.col("ts") >= since))
    order = ["symbol", "interval", "open_time", "ts", "open", "high", "low", "close", "volume",
             "close_time", "quote_asset_volume", "number_of_trades",
             "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "ignore",
             "source_file", "received_at"]
    return df.select(*order)


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

# NaN is recognised by its text form: DuckDB's isnan() can be folded to false
# from Parquet column statistics that omit NaN.
# Cleaned candles (NaN as NULL) de-duplicated per (symbol, interval, open_time):
# latest received_at, ties to the larger close.  Used as a WITH clause.
DEDUP_CANDLES_CTE = """
candles_clean AS (
  SELECT symbol, "interval", open_time,
    CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
    CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan' THEN NULL ELSE high END AS high,
    CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan' THEN NULL ELSE low END AS low,
    CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
    CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE volume END AS volume,
    close_time,
    CASE WHEN lower(CAST(quote_asset_volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE quote_asset_volume END AS quote_asset_volume,
    number_of_trades,
    CASE WHEN lower(CAST(taker_buy_base_asset_volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE taker_buy_base_asset_volume END
      AS taker_buy_base_asset_volume,
    CASE WHEN lower(CAST(taker_buy_quote_asset_volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE taker_buy_quote_asset_volume END
      AS taker_buy_quote_asset_volume,
    CASE WHEN lower(CAST("ignore" AS VARCHAR)) LIKE '%nan' THEN NULL ELSE "ignore" END AS "ignore",
    source_file, timezone('UTC', received_at) AS received_at
  FROM candles
),
candles_dedup AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time
                                 ORDER BY received_at DESC, close DESC NULLS LAST, """ + ", ".join(
    f'"{c}" DESC NULLS LAST' for c in TIE_ORDER) + """) AS rk
    FROM candles_clean) WHERE rk = 1
)"""

# One typed row per raw candle row.
NORMALIZE_CANDLES_SQL = """
SELECT symbol, "interval", epoch_ms(open_time) AS ts,
  CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
  CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE volume END AS volume
FROM candles"""

# Valid candles de-duplicated, with ts; invalid rows excluded.
COMPACT_CANDLES_SQL = """
WITH """ + DEDUP_CANDLES_CTE.replace("FROM candles_clean) WHERE rk = 1", """FROM candles_clean
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND high >= low
      AND coalesce(open, 0) >= 0 AND coalesce(high, 0) >= 0 AND coalesce(low, 0) >= 0
      AND coalesce(close, 0) >= 0 AND coalesce(volume, 0) >= 0 AND coalesce(quote_asset_volume, 0) >= 0
      AND coalesce(taker_buy_base_asset_volume, 0) >= 0 AND coalesce(taker_buy_quote_asset_volume, 0) >= 0
    ) WHERE rk = 1""") + """
SELECT symbol, "interval", open_time, epoch_ms(open_time) AS ts, open, high, low, close, volume, close_time,
  quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, "ignore",
  source_file, received_at
FROM candles_dedup"""
