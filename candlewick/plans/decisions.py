"""Trading decisions as tables: exits, sizing, entry selection and order intents.

Every plan takes an explicit ``as_of`` and returns rows; nothing is sent to an
exchange.  The configuration is one row (``typed_config``); each plan reads it
once on the driver and uses its values as literals.

Inputs:

* ``positions``: ``positions_with_coin`` rows;
* ``quotes``: priced quotes (``priced_quotes``);
* ``config``: ``typed_config`` (one row);
* ``lots``: ``parse_lot_rules``;
* ``balances``: one account's latest balance set (``latest_balances``);
* ``classes``: (symbol, ts, class) per hourly bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import round_half_up
from candlewick.functions.ranking import global_rank
from candlewick.operators.asof import live_prices
from candlewick.operators.bars import latest_bars
from candlewick.operators.signals import FLAGS_CTE, add_macd_flags, stand_in_class
from candlewick.plans.positions import POSITIONS_CTE, open_positions_at
from candlewick.sources.exchange import CONFIG_CTE, LOT_RULES_CTE

def _epoch_s(as_of) -> Column:
    return F.unix_seconds(F.lit(as_of).cast("timestamp"))


class ConfigValues:
    """The active configuration's values as column literals (all null without a row)."""

    def __init__(self, config: DataFrame):
        row = config.first()
        self.values = row.asDict() if row is not None else {}
        self.types = dict(config.dtypes)

    def __call__(self, name: str) -> Column:
        return F.lit(self.values.get(name)).cast(self.types[name])


def cfg(config, name: str) -> Column:
    """One configuration value as a literal; ``config`` is a DataFrame or ``ConfigValues``."""
    values = config if isinstance(config, ConfigValues) else ConfigValues(config)
    return values(name)


def base_asset(symbol) -> Column:
    """Symbol without one trailing ``USDT``."""
    return F.regexp_replace(symbol, "USDT$", "")


def _with_live_price(df: DataFrame, quotes: DataFrame, as_of, on: str = "name") -> DataFrame:
    live = live_prices(quotes, as_of).select(F.col("symbol").alias("__sym"), F.col("price").alias("__price"))
    return df.join(live, df[on] == live["__sym"], "left").drop("__sym")


# ---------------------------------------------------------------- classes


def macd_classes(features: DataFrame) -> DataFrame:
    """Stand-in classes per bar from the MACD crossover flags (1 buy, -1 sell, else 0)."""
    flagged = add_macd_flags(features)
    return flagged.select("symbol", "ts", stand_in_class(F.col("buy_macd"), F.col("sell_macd")).alias("class"))


def latest_classes(classes: DataFrame, as_of=None) -> DataFrame:
    """Each symbol's class at its latest bar at or before ``as_of`` (all bars if None)."""
    if as_of is not None:
        classes = classes.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    latest = classes.groupBy("symbol").agg(F.max_by(F.struct("ts", "class"), F.col("ts")).alias("c"))
    return latest.select("symbol", F.col("c.ts").alias("ts"), F.col("c.class").alias("class"))


def latest_decision(classes: DataFrame, as_of=None) -> DataFrame:
    """Symbols whose latest class is buy or sell."""
    latest = latest_classes(classes, as_of).where(F.col("class") != 0)
    side = F.when(F.col("class") == 1, F.lit("buy")).otherwise(F.lit("sell"))
    return latest.select("symbol", "ts", F.col("class").cast("int").alias("class"), side.alias("side"))


# ---------------------------------------------------------------- sizing


def size_exits(balances: DataFrame, lots: DataFrame) -> DataFrame:
    """Sellable quantity of each non-USDT balance in whole minimum lots.

    ``round(floor(free / min_qty) * min_qty, 6)`` in doubles, so 0.3 with a lot
    of 0.1 gives 0.2.  Null when ``free`` or ``min_qty`` is null or the lot is 0.
    """
    held = balances.where(F.col("asset") != F.lit("USDT")).withColumn(
        "symbol", F.concat(F.col("asset"), F.lit("USDT")))
    lot = lots.select(F.col("symbol").alias("__sym"), "min_qty")
    joined = held.join(lot, held["symbol"] == lot["__sym"], "left")
    m, free = F.col("min_qty"), F.col("free")
    qty = F.when(m != 0, round_half_up(F.floor(free / m) * m, 6))
    return joined.select("account_id", "asset", "symbol", "free", "min_qty", qty.alias("sell_qty"))


def size_entries(lots: DataFrame, quotes: DataFrame, config: DataFrame, as_of) -> DataFrame:
    """Entry quantity per USDT symbol for the configured budget at the live price."""
    config = config if isinstance(config, ConfigValues) else ConfigValues(config)
    usdt = lots.where(F.col("quote_asset") == F.lit("USDT")).select("symbol", "min_qty")
    priced = _with_live_price(usdt, quotes, as_of, on="symbol")
    budget = cfg(config, "budget")
    p, m = F.col("__price"), F.col("min_qty")
    return priced.select("symbol", p.alias("price"), "min_qty", budget.alias("budget"),
                         entry_quantity(budget, p, m).alias("quantity"))


def entry_quantity(budget: Column, price: Column, min_qty: Column) -> Column:
    """Whole minimum lots that the budget buys; null without a price or a lot."""
    return F.when((price != 0) & (min_qty != 0), round_half_up(F.floor(budget / price / min_qty) * min_qty, 6))


# ---------------------------------------------------------------- exits


def stop_loss_exits(positions: DataFrame, candles: DataFrame, quotes: DataFrame, config: DataFrame,
                    as_of) -> DataFrame:
    """Exit when the mean of the last five 1-minute closes is below buy x (1 - tolerance)."""
    opened = open_positions_at(positions, _epoch_s(as_of))
    recent = latest_bars(candles, "1m", 5, as_of).groupBy("symbol").agg(F.avg("close").alias("mean_close"))
    recent = recent.withColumnRenamed("symbol", "__bar_sym")
    joined = opened.join(recent, opened["name"] == recent["__bar_sym"], "inner")
    stop = round_half_up("buy_price", 5) * (F.lit(1.0) - cfg(config, "tolerance"))
    exits = joined.withColumn("stop_price", stop).where(F.col("mean_close") < F.col("stop_price"))
    exits = _with_live_price(exits, quotes, as_of)
    return exits.select("id", "name", F.lit("stop_loss").alias("reason"), "quantity",
                        F.col("__price").alias("price"), "mean_close", "stop_price")


def expiry_exits(positions: DataFrame, quotes: DataFrame, config: DataFrame, balances: DataFrame,
                 lots: DataFrame, as_of) -> DataFrame:
    """Exit positions held longer than the hold time, sized to the whole free balance."""
    now = _epoch_s(as_of)
    opened = open_positions_at(positions, now).withColumn("age_s", (now - F.col("buy_timestamp")).cast("long"))
    exits = opened.where(F.col("age_s") > cfg(config, "hold_time_s"))
    sizes = size_exits(balances, lots).select(F.col("asset").alias("__asset"), "sell_qty")
    exits = exits.join(sizes, base_asset(F.col("name")) == sizes["__asset"], "left")
    exits = _with_live_price(exits, quotes, as_of)
    return exits.select("id", "name", F.lit("expiry").alias("reason"), F.col("sell_qty").alias("quantity"),
                        F.col("__price").alias("price"), "age_s")


def risk_exit_cycle(stop_loss: DataFrame, expiry: DataFrame) -> DataFrame:
    """Stop-loss exits, then expiry exits of other positions: one exit per position."""
    sl = stop_loss.withColumn("age_s", F.lit(None).cast("long"))
    ex = (expiry.join(stop_loss.select("id"), "id", "left_anti")
          .withColumn("mean_close", F.lit(None).cast("double"))
          .withColumn("stop_price", F.lit(None).cast("double")))
    cols = ["id", "name", "reason", "quantity", "price", "mean_close", "stop_price", "age_s"]
    return sl.select(*cols).unionByName(ex.select(*cols))


def signal_exits(positions: DataFrame, classes: DataFrame, quotes: DataFrame, config: DataFrame,
                 as_of) -> DataFrame:
    """Exit open positions whose symbol's latest class is sell, when selling is allowed."""
    opened = open_positions_at(positions, _epoch_s(as_of)).where(cfg(config, "allow_sell") == 1)
    sells = latest_classes(classes, as_of).where(F.col("class") == -1).select(F.col("symbol").alias("__s"))
    held = opened.join(sells, opened["name"] == sells["__s"], "left_semi")
    held = _with_live_price(held, quotes, as_of)
    return held.select("id", "name", F.lit("signal").alias("reason"), "quantity", F.col("__price").alias("price"))


def order_lookups(positions: DataFrame, coins: DataFrame, lots: DataFrame, balances: DataFrame,
                  as_of) -> DataFrame:
    """Coin id, minimum lot and base-asset free balance of each open position."""
    opened = open_positions_at(positions, _epoch_s(as_of)).withColumn("base_asset", base_asset(F.col("name")))
    coin_ids = coins.groupBy(F.col("name").alias("__n")).agg(F.min("id").alias("coin_lookup_id"))
    lot = lots.select(F.col("symbol").alias("__sym"), "min_qty")
    free = balances.select(F.col("asset").alias("__asset"), "free")
    out = (opened.join(coin_ids, opened["name"] == coin_ids["__n"], "left")
           .join(lot, opened["name"] == lot["__sym"], "left")
           .join(free, opened["base_asset"] == free["__asset"], "left"))
    return out.select("id", "name", "base_asset", "coin_lookup_id", "min_qty", "free")


# ---------------------------------------------------------------- entries


def entry_selection(positions: DataFrame, coins: DataFrame, classes: DataFrame, lots: DataFrame,
                    quotes: DataFrame, config: DataFrame, balances: DataFrame, as_of,
                    exited_ids: DataFrame | None = None) -> DataFrame:
    """Unheld buy candidates in universe priority order, within free slots and cash.

    Candidates have latest class 1, are not the symbol of an open position and
    have an active coin; priority ranks them by their lowest active coin id.
    Nothing is bought unless buying is allowed and cash covers one budget.  The
    slots are ``max_trade`` minus open positions, capped at ``floor(cash /
    budget)``; candidates whose size is null or 0 are skipped without using a
    slot.  ``exited_ids`` lists positions closed earlier in the same cycle.
    """
    config = config if isinstance(config, ConfigValues) else ConfigValues(config)
    opened = open_positions_at(positions, _epoch_s(as_of))
    if exited_ids is not None:
        opened = opened.join(exited_ids, "id", "left_anti")
    buys = latest_classes(classes, as_of).where(F.col("class") == 1).select("symbol")
    held = opened.where(F.col("name").isNotNull()).select(F.col("name").alias("symbol"))
    active = coins.where(F.col("status") == 1).groupBy(F.col("name").alias("symbol")).agg(
        F.min("id").alias("coin_id"))
    candidates = buys.join(held, "symbol", "left_anti").join(active, "symbol")
    candidates = global_rank(candidates, [F.col("coin_id"), F.col("symbol")], out="priority")

    cash = balances.where(F.col("asset") == F.lit("USDT")).agg(F.max("free")).scalar()
    budget = cfg(config, "budget")
    open_count = opened.agg(F.count(F.lit(1))).scalar()
    slots = F.least(cfg(config, "max_trade").cast("long") - open_count, F.floor(cash / budget))
    allowed = (cfg(config, "allow_buy") == 1) & (cash >= budget)

    sizes = size_entries(lots, quotes, config, as_of).select("symbol", "price", "quantity")
    sized = candidates.join(sizes, "symbol", "left").where(
        F.col("quantity").isNotNull() & (F.col("quantity") > 0))
    taken = global_rank(sized, [F.col("priority"), F.col("symbol")], out="__take")
    chosen = taken.where(F.coalesce(allowed, F.lit(False)) & (F.col("__take") <= slots))
    return chosen.select("symbol", F.col("priority").cast("int").alias("priority"), "price", "quantity")


def decision_batch(positions: DataFrame, coins: DataFrame, classes: DataFrame, lots: DataFrame,
                   quotes: DataFrame, config: DataFrame, balances: DataFrame, as_of) -> DataFrame:
    """One hourly cycle: signal exits, then entries against the ledger after those exits."""
    config = config if isinstance(config, ConfigValues) else ConfigValues(config)
    sells = signal_exits(positions, classes, quotes, config, as_of)
    buys = entry_selection(positions, coins, classes, lots, quotes, config, balances, as_of,
                           exited_ids=sells.select("id"))
    sell_rows = sells.select(F.lit("sell").alias("side"), F.col("name").alias("symbol"), "id",
                             "quantity", "price", "reason")
    buy_rows = buys.select(F.lit("buy").alias("side"), "symbol", F.lit(None).cast("long").alias("id"),
                           "quantity", "price", F.lit("signal").alias("reason"))
    return sell_rows.unionByName(buy_rows)


def write_intents(intents: DataFrame, out_dir: str, as_of) -> str:
    """Write a cycle's intents into the folder of its ``as_of``.

    The folder is replaced as a whole, so a rerun for the same ``as_of`` never
    duplicates intents, and one that finds none leaves none.
    """
    intents.write.mode("overwrite").parquet(_intent_folder(intents.sparkSession, out_dir, as_of))
    return out_dir


def _intent_folder(spark, out_dir: str, as_of) -> str:
    micros = spark.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp"))).first()[0]
    return f"{out_dir}/as_of={micros}"


def read_intents(spark, out_dir: str, as_of, schema) -> DataFrame:
    """The intents written for one ``as_of``, read back."""
    return spark.read.schema(schema).parquet(_intent_folder(spark, out_dir, as_of)).select(*schema.fieldNames())


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)
# Defaults: as_of is the latest clean quote time, account 1.

DECISIONS_CTE = FLAGS_CTE + "," + POSITIONS_CTE + "," + LOT_RULES_CTE + "," + CONFIG_CTE + """,
as_of_s AS (SELECT CAST(floor(epoch(t)) AS BIGINT) AS s FROM as_of),
open_pos AS (SELECT * FROM positions WHERE status = 1 AND buy_timestamp <= (SELECT s FROM as_of_s)),
acct AS (
  SELECT * FROM balances_parsed WHERE snapshot_id = (
    SELECT arg_max(snapshot_id, (taken_at, snapshot_id)) FROM snapshots_utc
    WHERE account_id = 1 AND taken_at <= (SELECT t FROM as_of))
),
exit_sizes AS (
  SELECT a.account_id, a.asset, a.asset || 'USDT' AS symbol, a.free, l.min_qty,
    CASE WHEN l.min_qty <> 0 THEN floor(floor(a.free / l.min_qty) * l.min_qty * 1000000 + 0.5) / 1000000 END
      AS sell_qty
  FROM acct a LEFT JOIN lot_rules l ON l.symbol = a.asset || 'USDT' WHERE a.asset <> 'USDT'
),
entry_sizes AS (
  SELECT l.symbol, q.price, l.min_qty, (SELECT budget FROM config_typed) AS budget,
    CASE WHEN q.price <> 0 AND l.min_qty <> 0 THEN
      floor(floor((SELECT budget FROM config_typed) / q.price / l.min_qty) * l.min_qty * 1000000 + 0.5) / 1000000
    END AS quantity
  FROM lot_rules l LEFT JOIN live q ON q.symbol = l.symbol WHERE l.quote_asset = 'USDT'
),
minute_bars AS (
  SELECT symbol, close FROM (
    SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS rk
    FROM candles_dedup WHERE "interval" = '1m' AND open_time <= epoch_ms((SELECT t FROM as_of)))
  WHERE rk <= 5
),
stop_loss AS (
  SELECT p.id, p.name, 'stop_loss' AS reason, p.quantity, q.price, m.mean_close,
    floor(p.buy_price * 100000 + 0.5) / 100000 * (1 - (SELECT tolerance FROM config_typed)) AS stop_price
  FROM open_pos p JOIN (SELECT symbol, avg(close) AS mean_close FROM minute_bars GROUP BY symbol) m
    ON m.symbol = p.name
  LEFT JOIN live q ON q.symbol = p.name
  WHERE m.mean_close < floor(p.buy_price * 100000 + 0.5) / 100000 * (1 - (SELECT tolerance FROM config_typed))
),
expiry AS (
  SELECT p.id, p.name, 'expiry' AS reason, e.sell_qty AS quantity, q.price,
    CAST((SELECT s FROM as_of_s) - p.buy_timestamp AS BIGINT) AS age_s
  FROM open_pos p LEFT JOIN exit_sizes e ON e.asset = regexp_replace(p.name, 'USDT$', '')
  LEFT JOIN live q ON q.symbol = p.name
  WHERE (SELECT s FROM as_of_s) - p.buy_timestamp > (SELECT hold_time_s FROM config_typed)
),
latest_class AS (
  SELECT symbol, arg_max(CASE WHEN buy_macd THEN 1 WHEN sell_macd THEN -1 ELSE 0 END, ts) AS class,
    max(ts) AS ts
  FROM flags WHERE ts <= (SELECT t FROM as_of) GROUP BY symbol
),
signal_exit AS (
  SELECT p.id, p.name, 'signal' AS reason, p.quantity, q.price
  FROM open_pos p LEFT JOIN live q ON q.symbol = p.name
  WHERE (SELECT allow_sell FROM config_typed) = 1
    AND p.name IN (SELECT symbol FROM latest_class WHERE class = -1)
),
cash AS (SELECT max(free) AS c FROM acct WHERE asset = 'USDT'),
candidates AS (
  SELECT symbol, CAST(row_number() OVER (ORDER BY coin_id, symbol) AS INTEGER) AS priority FROM (
    SELECT lc.symbol, min(c.id) AS coin_id FROM latest_class lc JOIN coins c ON c.name = lc.symbol AND c.status = 1
    WHERE lc.class = 1 AND lc.symbol NOT IN (SELECT name FROM {held} WHERE name IS NOT NULL)
    GROUP BY lc.symbol)
),
chosen AS (
  SELECT c.symbol, c.priority, s.price, s.quantity,
    row_number() OVER (ORDER BY c.priority) AS take
  FROM candidates c JOIN entry_sizes s USING (symbol) WHERE s.quantity IS NOT NULL AND s.quantity > 0
),
entries AS (
  SELECT symbol, priority, price, quantity FROM chosen
  WHERE (SELECT allow_buy FROM config_typed) = 1 AND (SELECT c FROM cash) >= (SELECT budget FROM config_typed)
    AND take <= least((SELECT max_trade FROM config_typed) - (SELECT count(*) FROM {held}),
                      floor((SELECT c FROM cash) / (SELECT budget FROM config_typed)))
)"""

_PLAIN = DECISIONS_CTE.replace("{held}", "open_pos")
_AFTER_EXITS = DECISIONS_CTE.replace("{held}", "(SELECT * FROM open_pos WHERE id NOT IN (SELECT id FROM signal_exit))")

SIZE_EXITS_SQL = "WITH " + _PLAIN + "\nSELECT * FROM exit_sizes"
SIZE_ENTRIES_SQL = "WITH " + _PLAIN + "\nSELECT * FROM entry_sizes"
ORDER_LOOKUPS_SQL = "WITH " + _PLAIN + """
SELECT p.id, p.name, regexp_replace(p.name, 'USDT$', '') AS base_asset,
  (SELECT min(c.id) FROM coins c WHERE c.name = p.name) AS coin_lookup_id, l.min_qty, a.free
FROM open_pos p LEFT JOIN lot_rules l ON l.symbol = p.name
LEFT JOIN acct a ON a.asset = regexp_replace(p.name, 'USDT$', '')"""
STOP_LOSS_EXITS_SQL = "WITH " + _PLAIN + "\nSELECT * FROM stop_loss"
EXPIRY_EXITS_SQL = "WITH " + _PLAIN + "\nSELECT * FROM expiry"
RISK_EXIT_CYCLE_SQL = "WITH " + _PLAIN + """
SELECT id, name, reason, quantity, price, mean_close, stop_price, CAST(NULL AS BIGINT) AS age_s FROM stop_loss
UNION ALL
SELECT id, name, reason, quantity, price, NULL, NULL, age_s FROM expiry WHERE id NOT IN (SELECT id FROM stop_loss)"""
LATEST_DECISION_SQL = "WITH " + FLAGS_CTE + """,
latest AS (
  SELECT symbol, max(ts) AS ts, arg_max(CASE WHEN buy_macd THEN 1 WHEN sell_macd THEN -1 ELSE 0 END, ts) AS class
  FROM flags GROUP BY symbol
)
SELECT symbol, ts, CAST(class AS INTEGER) AS class, CASE WHEN class = 1 THEN 'buy' ELSE 'sell' END AS side
FROM latest WHERE class <> 0"""
SIGNAL_EXITS_SQL = "WITH " + _PLAIN + "\nSELECT * FROM signal_exit"
ENTRY_SELECTION_SQL = "WITH " + _PLAIN + "\nSELECT * FROM entries"
DECISION_BATCH_SQL = "WITH " + _AFTER_EXITS + """
SELECT 'sell' AS side, name AS symbol, id, quantity, price, reason FROM signal_exit
UNION ALL
SELECT 'buy', symbol, CAST(NULL AS BIGINT), quantity, price, 'signal' FROM entries"""
