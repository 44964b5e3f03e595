"""Landed exchange responses: ticker polls, recent-kline bodies, account balances,
symbol metadata and the trading configuration.

The exchange prints numbers as text.  ``parse_decimal`` turns such text into a
double and yields NULL for empty, ``NaN`` or malformed text, so dirty values
never reach arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import millis_to_ts, parse_decimal

# ---------------------------------------------------------------- quotes


def priced_quotes(quotes: DataFrame) -> DataFrame:
    """Ticker polls with a numeric price; null, empty, NaN and malformed prices are dropped."""
    priced = quotes.select("symbol", "ts", parse_decimal("price").alias("price"), "received_at")
    return priced.where(F.col("price").isNotNull())


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """Clean ticker polls: numeric price, one row per (symbol, ts).

    Rows with a null, empty, NaN or malformed price are dropped.  Repeated polls
    of one (symbol, ts) keep the earliest ``received_at``, ties to the smaller
    price.  Grouping on (symbol, ts) spreads even a hot symbol over all tasks.
    """
    winner = F.min_by(F.struct("price", "received_at"), F.struct("received_at", "price"))
    return priced_quotes(quotes).groupBy("symbol", "ts").agg(winner.alias("w")).select("symbol", "ts", "w.*")


# ---------------------------------------------------------------- kline bodies

_BAR_FIELDS = [
    ("open", 1), ("high", 2), ("low", 3), ("close", 4), ("volume", 5),
    ("quote_asset_volume", 7), ("taker_buy_base_asset_volume", 9),
    ("taker_buy_quote_asset_volume", 10),
]


def parse_kline_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse recent-kline response bodies into bar rows.

    Returns ``(bars, quarantine)``.  A body that is not a JSON array of arrays
    (truncated text, an error object) yields no bars and one quarantine row with
    its ``request_id``.  Each 12-item element becomes a bar; a repeated
    ``open_time`` in one body keeps its last occurrence.  ``is_closed`` tells
    whether the bar had closed when the request was made.
    """
    # First the body as an array of raw JSON elements, then each element as an
    # array: a body that is an array still yields its well-formed bars even if
    # some elements are not bars.
    parsed = payloads.withColumn("items", F.from_json("body", "array<string>"))
    quarantine = parsed.where(F.col("items").isNull()).select(
        "request_id", "symbol", "interval", "requested_at",
        F.lit("not_a_bar_array").alias("reason"))
    elements = parsed.where(F.col("items").isNotNull()).select(
        "request_id", "symbol", "interval", "requested_at",
        F.posexplode("items").alias("pos", "raw"))
    elements = elements.withColumn("item", F.from_json("raw", "array<string>")).where(F.size("item") == 12)
    item = F.col("item")
    bars = elements.select(
        "request_id", "symbol", "interval", "requested_at", "pos",
        F.get(item, 0).try_cast("long").alias("open_time"),
        *[parse_decimal(F.get(item, i)).alias(name) for name, i in _BAR_FIELDS],
        F.get(item, 6).try_cast("long").alias("close_time"),
        F.get(item, 8).try_cast("long").alias("number_of_trades"),
    ).where(F.col("open_time").isNotNull())
    # The last occurrence of an open_time within one body wins; the group key
    # includes request_id, so one response is never split or merged with another.
    value_cols = [c for c in bars.columns if c not in ("request_id", "open_time", "pos")]
    last = (bars.groupBy("request_id", "open_time")
            .agg(F.max_by(F.struct(*value_cols), F.col("pos")).alias("w"))
            .select("request_id", "open_time", "w.*"))
    out = last.select(
        "request_id", "symbol", "interval", "open_time", millis_to_ts("open_time").alias("ts"),
        "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume",
        "number_of_trades", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume",
        F.coalesce(millis_to_ts("close_time") < F.col("requested_at"), F.lit(False)).alias("is_closed"),
    )
    return out, quarantine


# ---------------------------------------------------------------- balances


def parse_account_balances(snapshots: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One typed (free, locked) balance per snapshot and asset.

    ``keep_empty`` keeps a snapshot without balances as one row without an asset, so
    that it can still be found as an account's latest.

    An asset listed twice keeps its last entry, as a map keyed by asset would.
    The de-duplication runs inside each row with array functions, so it needs no
    shuffle.
    """
    arr = F.col("balances")
    last_only = F.filter(
        arr,
        lambda b, i: ~F.exists(F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))),
                               lambda o: o["asset"].eqNullSafe(b["asset"])),
    )
    return snapshots.select(
        "snapshot_id", "account_id", "taken_at", F.inline_outer(last_only) if keep_empty else F.inline(last_only)
    ).select(
        "snapshot_id", "account_id", "taken_at", "asset",
        parse_decimal("free").alias("free"), parse_decimal("locked").alias("locked"),
    )


def latest_balances(balances: DataFrame, account_id: int, as_of) -> DataFrame:
    """Balances of the account's latest snapshot taken at or before ``as_of``.

    Expects rows parsed with ``keep_empty``: if the latest snapshot lists nothing, the
    account holds nothing.
    """
    mine = balances.where((F.col("account_id") == F.lit(account_id))
                          & (F.col("taken_at") <= F.lit(as_of)))
    latest = mine.agg(F.max_by("snapshot_id", F.struct("taken_at", "snapshot_id")).alias("sid"))
    return mine.join(latest, mine["snapshot_id"] == latest["sid"], "left_semi").where(F.col("asset").isNotNull())


# ---------------------------------------------------------------- symbol metadata


def parse_lot_rules(symbol_info: DataFrame) -> DataFrame:
    """Minimum order quantity and step size per symbol.

    Both come from the last filter whose type is exactly ``LOT_SIZE``, or are
    NULL.  A symbol fetched several times keeps its latest fetch; on a tie the
    larger ``min_qty`` wins.
    """
    lot = F.try_element_at(F.filter("filters", lambda f: f["filterType"] == F.lit("LOT_SIZE")),
                           F.lit(-1))
    rows = symbol_info.select(
        "symbol", "status", "base_asset", "quote_asset", "fetched_at",
        parse_decimal(lot["minQty"]).alias("min_qty"),
        parse_decimal(lot["stepSize"]).alias("step_size"),
    )
    winner = F.max_by(F.struct("status", "base_asset", "quote_asset", "min_qty", "step_size"),
                      F.struct("fetched_at", "min_qty"))
    return rows.groupBy("symbol").agg(winner.alias("w")).select("symbol", "w.*")


# ---------------------------------------------------------------- configuration


def typed_config(trade_config: DataFrame) -> DataFrame:
    """The active configuration (lowest id) cast to the types the decisions use.

    ``hold_time_s`` is the whole hours times 3600 (fractional hours are ignored);
    ``max_trade`` is its integer part.  No row for an empty table.
    """
    first = trade_config.agg(F.min_by(F.struct(*trade_config.columns), F.col("id")).alias("c"))
    c = F.col("c")
    return first.where(c.isNotNull()).select(
        c["id"].cast("long").alias("id"),
        c["allow_buy"].cast("int").alias("allow_buy"),
        c["allow_sell"].cast("int").alias("allow_sell"),
        c["budget"].cast("double").alias("budget"),
        c["tolerance"].cast("double").alias("tolerance"),
        (c["hold_time"].cast("long") * F.lit(3600)).cast("long").alias("hold_time_s"),
        c["max_trade"].cast("int").alias("max_trade"),
    )


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

# Decimal text to DOUBLE, NULL when malformed (same pattern as DECIMAL_TEXT).
def _sql_decimal(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


# Clean quotes, one per (symbol, ts).  Used as a WITH clause.
CLEAN_QUOTES_CTE = f"""
quotes_priced AS (
  SELECT symbol, timezone('UTC', ts) AS ts, {_sql_decimal('price')} AS price,
         timezone('UTC', received_at) AS received_at
  FROM quotes
),
quotes_clean AS (
  SELECT symbol, ts, price, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, price) AS rk
    FROM quotes_priced WHERE price IS NOT NULL) WHERE rk = 1
)"""

PARSE_QUOTES_SQL = "WITH " + CLEAN_QUOTES_CTE + "\nSELECT symbol, ts, price, received_at FROM quotes_clean"

# Lot rules per symbol.  Used as a WITH clause.
LOT_RULES_CTE = f"""
lot_rows AS (
  SELECT symbol, status, base_asset, quote_asset, timezone('UTC', fetched_at) AS fetched_at,
    list_filter(filters, lambda f: f.filterType = 'LOT_SIZE') AS lots
  FROM symbol_info
),
lot_rules AS (
  SELECT symbol, status, base_asset, quote_asset, min_qty, step_size FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, min_qty DESC NULLS LAST) AS rk
    FROM (SELECT symbol, status, base_asset, quote_asset, fetched_at,
                 {_sql_decimal("lots[-1].minQty")} AS min_qty, {_sql_decimal("lots[-1].stepSize")} AS step_size
          FROM lot_rows)) WHERE rk = 1
)"""

PARSE_LOT_RULES_SQL = "WITH " + LOT_RULES_CTE + "\nSELECT * FROM lot_rules"

# Balances per snapshot and asset, the last entry of an asset winning.
BALANCES_CTE = f"""
balance_items AS (
  SELECT snapshot_id, account_id, timezone('UTC', taken_at) AS taken_at, b.asset AS asset,
         b.free AS free_text, b."locked" AS locked_text, b_pos
  FROM (SELECT snapshot_id, account_id, taken_at, unnest(balances) AS b,
               generate_subscripts(balances, 1) AS b_pos FROM account_snapshots)
),
snapshots_utc AS (
  SELECT snapshot_id, account_id, timezone('UTC', taken_at) AS taken_at FROM account_snapshots
),
balances_parsed AS (
  SELECT snapshot_id, account_id, taken_at, asset,
         {_sql_decimal('free_text')} AS free, {_sql_decimal('locked_text')} AS "locked"
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, asset ORDER BY b_pos DESC) AS rk
        FROM balance_items) WHERE rk = 1
)"""

PARSE_ACCOUNT_BALANCES_SQL = "WITH " + BALANCES_CTE + "\nSELECT * FROM balances_parsed"

# The active configuration, typed.
CONFIG_CTE = """
config_typed AS (
  SELECT CAST(id AS BIGINT) AS id, CAST(allow_buy AS INTEGER) AS allow_buy,
         CAST(allow_sell AS INTEGER) AS allow_sell, CAST(budget AS DOUBLE) AS budget,
         CAST(tolerance AS DOUBLE) AS tolerance, CAST(trunc(hold_time) AS BIGINT) * 3600 AS hold_time_s,
         CAST(trunc(max_trade) AS INTEGER) AS max_trade
  FROM trade_config ORDER BY id LIMIT 1
)"""

TYPED_CONFIG_SQL = "WITH " + CONFIG_CTE + "\nSELECT * FROM config_typed"


def quarantine_report(candle_quarantine: DataFrame, payload_quarantine: DataFrame) -> DataFrame:
    """Rows set aside on ingest, counted per source, symbol, interval, UTC day and reason.

    Candle rows are dated by their open time; response bodies by their request
    time.  A data team reads this to see which feeds deliver broken rows.
    """
    candles = candle_quarantine.select(
        F.lit("candles").alias("source"), "symbol", "interval",
        F.to_date(millis_to_ts("open_time")).alias("date"), "reason")
    bodies = payload_quarantine.select(
        F.lit("kline_payloads").alias("source"), "symbol", "interval", F.to_date("requested_at").alias("date"),
        "reason")
    return candles.unionByName(bodies).groupBy("source", "symbol", "interval", "date", "reason").agg(
        F.count(F.lit(1)).alias("rows"))

# Candle rows failing the bar rules and bodies that are not JSON arrays, counted.
QUARANTINE_REPORT_SQL = """
WITH c AS (
  SELECT symbol, "interval", open_time,
    CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
    CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan' THEN NULL ELSE high END AS high,
    CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan' THEN NULL ELSE low END AS low,
    CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
    CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE volume END AS volume,
    CASE WHEN lower(CAST(quote_asset_volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE quote_asset_volume END AS qv,
    CASE WHEN lower(CAST(taker_buy_base_asset_volume AS VARCHAR)) LIKE '%nan' THEN NULL
         ELSE taker_buy_base_asset_volume END AS tb,
    CASE WHEN lower(CAST(taker_buy_quote_asset_volume AS VARCHAR)) LIKE '%nan' THEN NULL
         ELSE taker_buy_quote_asset_volume END AS tq
  FROM candles
),
reasons AS (
  SELECT 'candles' AS source, symbol, "interval", CAST(epoch_ms(open_time) AS DATE) AS date,
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price'
         WHEN high < low THEN 'high_below_low'
         WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0 OR qv < 0 OR tb < 0 OR tq < 0
           THEN 'negative_value' END AS reason
  FROM c
  UNION ALL
  SELECT 'kline_payloads', symbol, "interval", CAST(timezone('UTC', requested_at) AS DATE), 'not_a_bar_array'
  FROM kline_payloads WHERE NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
)
SELECT source, symbol, "interval", date, reason, count(*) AS "rows" FROM reasons WHERE reason IS NOT NULL
GROUP BY ALL"""


def _sql_item(i: int) -> str:
    return f"json_extract_string(item, '$[{i}]')"


# Bars of response bodies that are JSON arrays; the last occurrence of an open time wins.
PARSE_KLINE_PAYLOADS_SQL = """
WITH bodies AS (
  SELECT request_id, symbol, "interval", timezone('UTC', requested_at) AS requested_at,
    json_extract(body, '$[*]') AS items
  FROM kline_payloads WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
elements AS (
  SELECT request_id, symbol, "interval", requested_at, unnest(items) AS item,
    generate_subscripts(items, 1) AS pos
  FROM bodies
),
bars AS (
  SELECT request_id, symbol, "interval", requested_at, pos,
    TRY_CAST(""" + _sql_item(0) + """ AS BIGINT) AS open_time,
    """ + ",\n    ".join(f"{_sql_decimal(_sql_item(i))} AS {name}" for name, i in _BAR_FIELDS) + """,
    TRY_CAST(""" + _sql_item(6) + """ AS BIGINT) AS close_time,
    TRY_CAST(""" + _sql_item(8) + """ AS BIGINT) AS number_of_trades
  FROM elements WHERE json_type(item) = 'ARRAY' AND json_array_length(item) = 12
)
SELECT request_id, symbol, "interval", open_time, epoch_ms(open_time) AS ts, open, high, low, close, volume,
  close_time, quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume,
  coalesce(epoch_ms(close_time) < requested_at, false) AS is_closed
FROM (SELECT *, row_number() OVER (PARTITION BY request_id, open_time ORDER BY pos DESC) AS rk
      FROM bars WHERE open_time IS NOT NULL) WHERE rk = 1"""
