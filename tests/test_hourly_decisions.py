"""Decisions for many hours equal the decision cycle run hour by hour on a ledger kept by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from candlewick.plans import carried, decisions
from candlewick.streaming.decisions import StreamDecisions
from candlewick.streaming.stateful import FEATURE_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
HOURS = 8


def _inputs(spark, rng, max_trade=4):
    symbols = [f"C{i}USDT" for i in range(7)]
    start = int(T0.timestamp())
    positions = [(i, rng.choice(symbols + [None]), 2.0 + i, rng.choice([0, 1, 1]), start + rng.randrange(-3, HOURS) * 3600
                  + rng.choice([0, 1800])) for i in range(6)]
    coins = [(i + 1, s, rng.choice([1, 1, 1, 0])) for i, s in enumerate(symbols)] + [(9, symbols[2], 1)]
    classes = [(s, T0 + dt.timedelta(hours=h), rng.choice([-1, 0, 1, 1])) for s in symbols for h in range(HOURS)
               if rng.random() < 0.8]
    lots = [(s, "USDT", rng.choice([0.1, 0.5, 0.0, None])) if i % 3 else (s, "USDT", 0.1) for i, s in enumerate(symbols)]
    quotes = [(s, T0 + dt.timedelta(minutes=rng.randrange(0, HOURS * 60)), rng.uniform(1, 9), T0)
              for s in symbols[:6] for _ in range(9)]
    # The second snapshot lists nothing: the account is then empty until the third.
    balances = [(1, 1, T0, "USDT", 95.0), (2, 1, T0 + dt.timedelta(hours=3, minutes=30), None, None),
                (3, 1, T0 + dt.timedelta(hours=5), "USDT", 35.0), (4, 2, T0 + dt.timedelta(hours=6), "USDT", 9e9)]
    return {
        "positions": spark.createDataFrame(positions, "id long, name string, quantity double, status int, buy_timestamp long"),
        "coins": spark.createDataFrame(coins, "id long, name string, status int"),
        "classes": spark.createDataFrame(classes, "symbol string, ts timestamp, class int"),
        "lots": spark.createDataFrame(lots, "symbol string, quote_asset string, min_qty double"),
        "quotes": spark.createDataFrame(quotes, "symbol string, ts timestamp, price double, received_at timestamp"),
        "config": spark.createDataFrame([(1, 1, 10.0, max_trade)], "allow_buy int, allow_sell int, budget double, max_trade int"),
        "balances": spark.createDataFrame(balances, "snapshot_id long, account_id long, taken_at timestamp, asset string, free double"),
    }


def _sorted(rows):
    return sorted(((r.side, r.symbol, r.id, r.quantity, r.price) for r in rows), key=str)


def _by_hand(spark, t):
    """Run ``decision_batch`` for every hour; book its intents before the next one."""
    ledger, bought, flows, out = {r.id: r for r in t["positions"].collect()}, {}, [], []
    snapshots = {r.snapshot_id: r for r in t["balances"].where("account_id = 1").collect()}
    for h in range(HOURS):
        bar, as_of = T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h + 1)
        now = as_of.replace(tzinfo=None)
        own = [(1000 + i, s, q, 1, since) for i, (s, (q, since)) in enumerate(sorted(bought.items()))]
        last = max((r for r in snapshots.values() if r.taken_at <= now), key=lambda r: (r.taken_at, r.snapshot_id))
        free = None if last.free is None else last.free + sum(x for at, x in flows if last.taken_at <= at < now)
        one = dict(t, classes=t["classes"].where(f"unix_seconds(ts) = {int(bar.timestamp())}"),
                   positions=spark.createDataFrame([tuple(r) for r in ledger.values()] + own, t["positions"].schema),
                   balances=spark.createDataFrame([("USDT", free)], "asset string, free double"))
        for r in decisions.decision_batch(**one, as_of=as_of).collect():
            out.append((r.side, r.symbol, r.id if r.id is None or r.id < 1000 else None, r.quantity, r.price, now))
            if r.side == "buy":
                bought[r.symbol] = (r.quantity, int(as_of.timestamp()))
            elif r.id < 1000:
                del ledger[r.id]
            else:
                del bought[r.symbol]
            flows.append((now, (r.quantity * r.price if r.price else 0.0) * (-1 if r.side == "buy" else 1)))
    return sorted(out, key=str)


def _sorted(rows):
    return sorted(((r.side, r.symbol, r.id, r.quantity, r.price, r.as_of) for r in rows), key=str)


def _nothing(spark):
    return {"sold": spark.createDataFrame([], "id long"), "carried": spark.createDataFrame([], carried.CARRIED)}


@pytest.mark.parametrize("seed", [3, 4])
def test_equals_cycles_on_a_ledger_kept_by_hand(spark, seed):
    t = _inputs(spark, random.Random(seed))
    got = carried.carried_decisions(**t, account_id=1, **_nothing(spark)).where("record = 'intent'").collect()
    assert _sorted(got) == _by_hand(spark, t)
    assert {r.side for r in got} == {"buy", "sell"}


def test_no_signals_give_no_intents(spark):
    t = _inputs(spark, random.Random(3))
    t["classes"] = t["classes"].where("class = 0")
    assert carried.carried_decisions(**t, account_id=1, **_nothing(spark)).isEmpty()


class CloseAsClass(StreamDecisions):
    """Takes each bar's class from its close instead of a model."""

    def _scored(self, batch, batch_id):
        return batch.select("symbol", "ts", F.col("close").cast("int").alias("class"))


@pytest.mark.parametrize("cuts", [[], [1, 2, 5]])
def test_batches_change_nothing(spark, scratch, cuts):
    t = _inputs(spark, random.Random(3))
    expected = _sorted(carried.carried_decisions(**t, account_id=1, **_nothing(spark)).where("record = 'intent'").collect())
    bars = t["classes"].select("symbol", "ts", F.col("class").cast("double").alias("close"))
    bars = spark.createDataFrame([], FEATURE_SCHEMA).unionByName(bars, allowMissingColumns=True)
    handler = CloseAsClass(spark, scratch, None, None, None, {k: v for k, v in t.items() if k != "classes"} | {"account_id": 1})
    hour = F.floor((F.unix_seconds("ts") - int(T0.timestamp())) / 3600)
    # Each cut goes through an hour: half of its symbols come with the next batch.
    step = hour * 2 + (F.col("symbol") > "C3").cast("int")
    ends = [0, *(2 * c + 1 for c in cuts), 2 * HOURS]
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        for _ in range(2 if i == 1 else 1):  # the second batch is replayed, as after a restart
            handler(bars.where((step >= a) & (step < b)), i)
        handler.last = i
    assert _sorted(handler.result().collect()) == expected


def test_a_lasting_signal_sells_and_buys_once(spark):
    t = _inputs(spark, random.Random(3))
    hours = [T0 + dt.timedelta(hours=h) for h in range(3)]
    t["positions"] = spark.createDataFrame([(1, "C0USDT", 2.0, 1, int(T0.timestamp()))], t["positions"].schema)
    t["coins"] = spark.createDataFrame([(1, "C3USDT", 1)], t["coins"].schema)
    t["classes"] = spark.createDataFrame([(s, h, c) for h in hours for s, c in (("C0USDT", -1), ("C3USDT", 1))], t["classes"].schema)
    t["quotes"] = spark.createDataFrame([(s, T0, 2.0, T0) for s in ("C0USDT", "C3USDT")], t["quotes"].schema)
    got = carried.carried_decisions(**t, account_id=1, **_nothing(spark)).where("record = 'intent'").collect()
    assert sorted((r.side, r.symbol, r.as_of.hour) for r in got) == [("buy", "C3USDT", 1), ("sell", "C0USDT", 1)]
