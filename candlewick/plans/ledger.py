"""Ledger snapshots: merging the logged write statements, and the coin dimension.

Plain Parquet has no MERGE, so every change produces a new snapshot written
beside the old one; the snapshot being read is never overwritten.

Write-log rules:

* rows with the same ``write_id`` are retried copies and count once;
* ``op`` is compared ignoring case and white space;
* an insert creates an open position, unless the id already exists; an id
  inserted twice keeps its earliest insert (ties: smaller ``write_id``);
* an update closes a position; of several updates the greatest ``ts`` wins
  (ties: greatest ``write_id``); updates of unknown ids are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import norm_token
from candlewick.functions.ranking import global_rank
from candlewick.sources.exchange import LOT_RULES_CTE

LEDGER_COLUMNS = ["id", "coin_id", "buy_price", "sell_price", "quantity", "buy_timestamp",
                  "sell_timestamp", "status"]


def distinct_writes(writes: DataFrame) -> DataFrame:
    """One row per ``write_id`` with a normalised ``op``.

    Copies are identical, so any one may stand for its ``write_id``; an
    aggregate keeps it a partial aggregation before the shuffle.
    """
    cols = [c for c in writes.columns if c != "write_id"]
    one = writes.groupBy("write_id").agg(F.first(F.struct(*cols)).alias("w")).select("write_id", "w.*")
    return one.withColumn("op", norm_token("op"))


def _inserted(writes: DataFrame, with_key: bool = False) -> DataFrame:
    ins = writes.where(F.col("op") == "insert")
    first = ins.groupBy("tx_id").agg(
        F.min_by(F.struct("coin_id", "price", "quantity", "ts", "write_id"),
                 F.struct("ts", "write_id")).alias("i"))
    key = [F.struct(F.col("i.ts").alias("ts"), F.col("i.write_id").alias("write_id")).alias("__ikey")]
    return first.select(
        F.col("tx_id").alias("id"), F.col("i.coin_id").alias("coin_id"), F.col("i.price").alias("buy_price"),
        F.lit(None).cast("double").alias("sell_price"), F.col("i.quantity").alias("quantity"),
        F.col("i.ts").alias("buy_timestamp"), F.lit(None).cast("long").alias("sell_timestamp"),
        F.lit(1).alias("status"), *(key if with_key else []))


def _closing(writes: DataFrame) -> DataFrame:
    upd = writes.where(F.col("op") == "update") if "op" in writes.columns else writes
    last = upd.groupBy("tx_id").agg(
        F.max_by(F.struct("price", "ts", "write_id"), F.struct("ts", "write_id")).alias("u"))
    return last.select(F.col("tx_id").alias("__uid"), F.col("u.price").alias("__sell"),
                       F.col("u.ts").alias("__sell_ts"), F.col("u.write_id").alias("__uwid"))


def open_positions(snapshot: DataFrame, writes: DataFrame) -> DataFrame:
    """Snapshot rows unchanged plus new open positions from logged inserts."""
    new = _inserted(distinct_writes(writes)).join(snapshot.select("id"), "id", "left_anti")
    return snapshot.select(*LEDGER_COLUMNS).unionByName(new.select(*LEDGER_COLUMNS))


def close_positions(snapshot: DataFrame, writes: DataFrame) -> DataFrame:
    """Snapshot rows with the winning logged update applied to each named id."""
    return _apply_updates(snapshot.select(*LEDGER_COLUMNS), _closing(distinct_writes(writes)))


def _apply_updates(ledger: DataFrame, closing: DataFrame) -> DataFrame:
    j = ledger.join(closing, ledger["id"] == closing["__uid"], "left")
    hit = F.col("__uid").isNotNull()
    return j.select(
        "id", "coin_id", "buy_price",
        F.when(hit, F.col("__sell")).otherwise(F.col("sell_price")).alias("sell_price"),
        "quantity", "buy_timestamp",
        F.when(hit, F.col("__sell_ts")).otherwise(F.col("sell_timestamp")).alias("sell_timestamp"),
        F.when(hit, F.lit(0)).otherwise(F.col("status")).cast("int").alias("status"))


def apply_ledger_writes(snapshot: DataFrame, writes: DataFrame) -> DataFrame:
    """The new position table: the log applied in (ts, write_id) order.

    Inserts append new positions; updates close them.  An update of a position
    inserted by the log counts only if it comes after that insert in
    application order, as when statements are replayed one by one.
    """
    w = distinct_writes(writes)
    new = _inserted(w, with_key=True).join(snapshot.select("id"), "id", "left_anti")
    ledger = snapshot.select(*LEDGER_COLUMNS).unionByName(new.select(*LEDGER_COLUMNS))
    targets = snapshot.select("id", F.lit(None).cast("struct<ts:bigint,write_id:bigint>").alias("__ikey")
                              ).unionByName(new.select("id", "__ikey"))
    upd = w.where(F.col("op") == "update")
    upd = upd.join(targets, upd["tx_id"] == targets["id"]).where(
        F.col("__ikey").isNull() | (F.struct("ts", "write_id") > F.col("__ikey"))).drop("id", "__ikey")
    return _apply_updates(ledger, _closing(upd))


def write_snapshot(ledger: DataFrame, out_dir: str, snapshot_name: str) -> str:
    """Write a ledger as a new snapshot folder and return its path.

    Each snapshot has its own folder, so the input snapshot is never overwritten
    and a rerun of the same snapshot name replaces it whole.
    """
    path = f"{out_dir}/{snapshot_name}"
    ledger.write.mode("overwrite").parquet(path)
    return path


def upsert_coins(coins: DataFrame, lots: DataFrame) -> DataFrame:
    """Existing coins unchanged plus newly tradable USDT symbols with status 1.

    New ids continue after the largest existing id, in ascending symbol order.
    Running it again on its own output adds nothing.
    """
    universe = lots.where((F.col("quote_asset") == "USDT") & (F.col("status") == "TRADING")).select(
        F.col("symbol").alias("name"))
    new = universe.join(coins.select("name"), "name", "left_anti").distinct()
    top = coins.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    ranked = global_rank(new, [F.col("name")], out="__r")
    added = ranked.select((top + F.col("__r")).cast("long").alias("id"), "name", F.lit(1).alias("status"))
    return coins.select("id", "name", "status").unionByName(added)


def replace_config(config: DataFrame, **values) -> DataFrame:
    """Configuration with the active row's values replaced by the given ones.

    The active row is the one with the lowest id; other rows pass through.
    """
    lowest = config.agg(F.min("id")).scalar()
    cols = []
    for c in config.columns:
        if c in values and c != "id":
            v = F.lit(values[c]).cast(dict(config.dtypes)[c])
            cols.append(F.when(F.col("id") == lowest, v).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return config.select(*cols)


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

WRITES_CTE = """
writes AS (
  SELECT write_id, any_value(tx_id) AS tx_id, lower(trim(any_value(op))) AS op, any_value(coin_id) AS coin_id,
    any_value(price) AS price, any_value(quantity) AS quantity, any_value(ts) AS ts
  FROM ledger_writes GROUP BY write_id
),
inserts AS (
  SELECT tx_id AS id, arg_min(coin_id, (ts, write_id)) AS coin_id, arg_min(price, (ts, write_id)) AS buy_price,
    arg_min(quantity, (ts, write_id)) AS quantity, min(ts) AS buy_timestamp,
    min((ts, write_id)) AS ikey
  FROM writes WHERE op = 'insert' GROUP BY tx_id
),
new_rows AS (SELECT * FROM inserts WHERE id NOT IN (SELECT id FROM transactions))"""

OPEN_POSITIONS_SQL = "WITH " + WRITES_CTE + """
SELECT id, coin_id, buy_price, sell_price, quantity, buy_timestamp, sell_timestamp, status FROM transactions
UNION ALL
SELECT id, coin_id, buy_price, CAST(NULL AS DOUBLE), quantity, buy_timestamp, CAST(NULL AS BIGINT), 1 FROM new_rows"""

CLOSE_POSITIONS_SQL = "WITH " + WRITES_CTE + """,
last_update AS (
  SELECT tx_id, arg_max(price, (ts, write_id)) AS sell_price, arg_max(ts, (ts, write_id)) AS sell_ts
  FROM writes WHERE op = 'update' GROUP BY tx_id
)
SELECT t.id, t.coin_id, t.buy_price,
  CASE WHEN u.tx_id IS NULL THEN t.sell_price ELSE u.sell_price END AS sell_price,
  t.quantity, t.buy_timestamp, CASE WHEN u.tx_id IS NULL THEN t.sell_timestamp ELSE u.sell_ts END AS sell_timestamp,
  CAST(CASE WHEN u.tx_id IS NULL THEN t.status ELSE 0 END AS INTEGER) AS status
FROM transactions t LEFT JOIN last_update u ON u.tx_id = t.id"""

APPLY_LEDGER_WRITES_SQL = "WITH " + WRITES_CTE + """,
merged AS (
  SELECT id, coin_id, buy_price, sell_price, quantity, buy_timestamp, sell_timestamp, status, NULL AS ikey
  FROM transactions
  UNION ALL
  SELECT id, coin_id, buy_price, CAST(NULL AS DOUBLE), quantity, buy_timestamp, CAST(NULL AS BIGINT), 1, ikey
  FROM new_rows
),
valid_updates AS (
  SELECT w.* FROM writes w JOIN merged m ON m.id = w.tx_id
  WHERE w.op = 'update' AND (m.ikey IS NULL OR (w.ts, w.write_id) > m.ikey)
),
last_update AS (
  SELECT tx_id, arg_max(price, (ts, write_id)) AS sell_price, arg_max(ts, (ts, write_id)) AS sell_ts
  FROM valid_updates GROUP BY tx_id
)
SELECT m.id, m.coin_id, m.buy_price, CASE WHEN u.tx_id IS NULL THEN m.sell_price ELSE u.sell_price END AS sell_price,
  m.quantity, m.buy_timestamp,
  CASE WHEN u.tx_id IS NULL THEN m.sell_timestamp ELSE u.sell_ts END AS sell_timestamp,
  CAST(CASE WHEN u.tx_id IS NULL THEN m.status ELSE 0 END AS INTEGER) AS status
FROM merged m LEFT JOIN last_update u ON u.tx_id = m.id"""

UPSERT_DIMENSIONS_SQL = "WITH " + LOT_RULES_CTE + """,
universe AS (SELECT DISTINCT symbol FROM lot_rules WHERE quote_asset = 'USDT' AND status = 'TRADING'
             AND symbol NOT IN (SELECT name FROM coins))
SELECT id, name, status FROM coins
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM coins) + row_number() OVER (ORDER BY symbol), symbol, 1 FROM universe"""
