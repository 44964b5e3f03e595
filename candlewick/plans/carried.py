"""Decisions for many hours, each made on the ledger that the hours before it leave.

A position is sold once, a bought symbol counts as held until it is sold, and open slots
and cash follow the intents so far.

What the hours share is small, so most of the work needs no order: a ledger position is
sold at the first sell signal of its symbol after its purchase, and that follows from
windows over each symbol's signals and purchases.  Only new purchases depend on each other,
through slots and cash.  One task goes through them hour by hour; it gets the signals other
than hold, one row for each symbol and hour at most, never positions or quotes.
"""

from __future__ import annotations

import math
from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import MICROS_PER_HOUR, floor_to_micros
from candlewick.operators.asof import asof_join
from candlewick.plans.decisions import ConfigValues, cfg, entry_quantity

#: ``record`` is intent, held (bought here and not sold yet) or cash (paid or received since the last balance).
CARRIED = "record string, side string, symbol string, id long, quantity double, price double, reason string, as_of timestamp"


def _next_hour(ts: Column) -> Column:
    return floor_to_micros(ts + F.make_dt_interval(mins=F.lit(59), secs=F.lit(59.999999)), MICROS_PER_HOUR)


def _through_hours(allow_buy: bool, max_trade: int, budget: float):
    """Goes through one account's signals in order of time and returns its intents and what it holds afterwards."""

    def decided(rows: pd.DataFrame) -> pd.DataFrame:
        kinds = {kind: part for kind, part in rows.groupby("kind")}
        none = rows.iloc[:0]
        own = {r.symbol: r.quantity for r in kinds.get("held", none).itertuples()}
        flows = deque(sorted((r.as_of, r.price) for r in kinds.get("cash", none).itertuples()))
        counted: deque = deque()  # flows before the hour in hand that its last balance doesn't know
        total, out = 0.0, []
        signals = rows[rows.kind.isin(["buy", "sell"])].sort_values(["as_of", "coin_id", "symbol"])
        for hour, now in signals.groupby("as_of", sort=True):
            while flows and flows[0][0] < hour:
                counted.append(flows.popleft())
                total += counted[-1][1]
            moved = []
            for r in now[now.kind == "sell"].itertuples():
                if r.symbol in own:
                    quantity = own.pop(r.symbol)
                    out.append(("intent", "sell", r.symbol, None, quantity, r.price, "signal", hour))
                    moved.append((hour, 0.0 if pd.isna(r.price) else quantity * r.price))
            buys = now[now.kind == "buy"]
            if len(buys) and allow_buy and not pd.isna(buys.cash.iloc[0]):
                reported = buys.reported.iloc[0]
                while counted and counted[0][0] < reported:
                    total -= counted.popleft()[1]
                cash = buys.cash.iloc[0] + (total if counted else 0.0)
                slots = min(max_trade - int(buys.opened.iloc[0]) - len(own), math.floor(cash / budget)) if cash >= budget else 0
                for r in buys[~buys.symbol.isin(own)].head(max(slots, 0)).itertuples():
                    own[r.symbol] = r.quantity
                    out.append(("intent", "buy", r.symbol, None, r.quantity, r.price, "signal", hour))
                    moved.append((hour, -r.quantity * r.price))
            flows.extendleft(reversed(moved))
        out += [("held", None, symbol, None, quantity, None, None, None) for symbol, quantity in own.items()]
        out += [("cash", None, None, None, None, amount, None, at) for at, amount in [*counted, *flows]]
        return pd.DataFrame(out, columns=["record", "side", "symbol", "id", "quantity", "price", "reason", "as_of"])

    return decided


def carried_decisions(positions: DataFrame, coins: DataFrame, classes: DataFrame, lots: DataFrame, quotes: DataFrame, config: DataFrame | ConfigValues,
                      balances: DataFrame, account_id: int, sold: DataFrame, carried: DataFrame) -> DataFrame:
    """The decisions at the end of every hour with classes: rows as in ``CARRIED``.

    Each hour acts on the classes of its own bars: its exits come first and free slots at
    once, their proceeds count from the next hour on.  Cash is the latest reported balance
    and what intents moved since.  ``sold`` holds the ids of ledger positions sold by earlier
    calls, ``carried`` the rows other than intents that the last call returned; hours must
    not lie before those of earlier calls.  Positions bought here have no id when sold.
    """
    config = config if isinstance(config, ConfigValues) else ConfigValues(config)
    signals = classes.where(F.col("class") != 0).select("symbol", "class", (F.col("ts") + F.make_dt_interval(hours=F.lit(1))).alias("as_of"))
    signals = asof_join(signals.withColumn("key", F.struct("as_of", "symbol")), quotes, "key", "as_of").select("symbol", "class", "as_of", F.col("quote_price").alias("price"))
    signals = signals.where((F.col("class") == 1) | (cfg(config, "allow_sell") == 1))
    held = positions.where((F.col("status") == 1) & F.col("buy_timestamp").isNotNull()).join(sold, "id", "left_anti")
    held = held.select("id", F.col("name").alias("symbol"), "quantity", F.timestamp_seconds("buy_timestamp").alias("at"))

    # Purchases (0) come before sales (1) and candidates (2) of the same time.
    events = held.where("symbol is not null").select("symbol", "at", F.lit(0).alias("step"), "id", "quantity", F.lit(None).cast("double").alias("price")).unionByName(
        signals.select("symbol", F.col("as_of").alias("at"), F.when(F.col("class") == -1, 1).otherwise(2).alias("step"), F.lit(None).cast("long").alias("id"), F.lit(None).cast("double").alias("quantity"), "price"))
    later = Window.partitionBy("symbol").orderBy(F.desc("at"), F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("symbol").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    sale = F.last(F.when(F.col("step") == 1, F.struct("at", "price")), ignorenulls=True).over(later)
    holding = F.last(F.when(F.col("step") < 2, F.col("step") == 0), ignorenulls=True).over(earlier)
    events = events.withColumn("sale", sale).withColumn("holding", F.coalesce(holding, F.lit(False)))
    exits = events.where("step = 0 and sale is not null").select("symbol", "id", "quantity", F.col("sale.price").alias("price"), F.col("sale.at").alias("as_of"))

    active = coins.where(F.col("status") == 1).groupBy(F.col("name").alias("symbol")).agg(F.min("id").alias("coin_id"))
    lot = lots.where(F.col("quote_asset") == F.lit("USDT")).select("symbol", "min_qty")
    buys = events.where("step = 2 and not holding").join(active, "symbol").join(lot, "symbol").select(
        "symbol", F.col("at").alias("as_of"), "coin_id", "price", entry_quantity(cfg(config, "budget"), F.col("price"), F.col("min_qty")).alias("quantity")).where("quantity > 0")
    account = _account_by_hour(held, exits, balances.where(F.col("account_id") == account_id), buys.select("as_of"))

    rows = buys.join(account, "as_of").withColumn("kind", F.lit("buy"))
    for kind, part in (
        ("sell", signals.where("class = -1").select("symbol", "as_of", "price")),
        ("cash", exits.groupBy("as_of").agg(F.sum(F.coalesce(F.col("quantity") * F.col("price"), F.lit(0.0))).alias("price"))),
        ("cash", carried.where("record = 'cash'").select("as_of", "price")),
        ("held", carried.where("record = 'held'").select("symbol", "quantity")),
    ):
        rows = rows.unionByName(part.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    values = config.values
    fold = _through_hours(values.get("allow_buy") == 1, int(values.get("max_trade") or 0), values.get("budget") or math.inf)
    new = rows.groupBy(F.lit(account_id).alias("account_id")).applyInPandas(fold, CARRIED)
    return new.unionByName(exits.select(F.lit("intent").alias("record"), F.lit("sell").alias("side"), "symbol", "id", "quantity", "price", F.lit("signal").alias("reason"), "as_of"))


def _account_by_hour(held: DataFrame, exits: DataFrame, balances: DataFrame, hours: DataFrame) -> DataFrame:
    """At each full hour of ``hours``: ledger positions still open after its exits, free USDT as last reported, and when that was."""
    bought = held.groupBy(_next_hour(F.col("at")).alias("as_of")).agg(F.count("*").alias("change"))
    left = exits.groupBy("as_of").agg((-F.count("*")).alias("change"))
    change = bought.unionByName(left).groupBy("as_of").agg(F.sum("change").alias("change"))
    cash = balances.groupBy("snapshot_id", "taken_at").agg(F.max(F.when(F.col("asset") == "USDT", F.col("free"))).alias("free"))
    cash = cash.groupBy(_next_hour(F.col("taken_at")).alias("as_of")).agg(F.max_by(F.struct("free", "taken_at"), F.struct("taken_at", "snapshot_id")).alias("latest"))
    hourly = change.join(cash, "as_of", "full").join(hours.distinct(), "as_of", "full")
    # One row per hour of the calendar, whatever the number of positions and snapshots.
    so_far = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last("latest", ignorenulls=True).over(so_far)
    return hourly.select("as_of", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("opened"), latest["free"].alias("cash"), latest["taken_at"].alias("reported"))
