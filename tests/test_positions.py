"""Ledger valuation, decisions and merges on small hand-made ledgers (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from candlewick.operators.asof import asof_join
from candlewick.plans import decisions, ledger, positions
from candlewick.sources.tables import COINS, LEDGER_WRITES, TRANSACTIONS, TRADE_CONFIG

UTC = dt.timezone.utc
T = dt.datetime(2024, 6, 1, 12, tzinfo=UTC)
TS = int(T.timestamp())


def _coins(spark):
    return spark.createDataFrame([(1, "AUSDT", 1), (2, "BUSDT", 1), (3, "CUSDT", 1), (4, "DUSDT", 1)], COINS)


def test_break_even_is_a_profit_in_the_report_but_failed_on_the_dashboard(spark):
    tx = spark.createDataFrame([(1, 1, 2.0, 2.0, 5.0, TS - 100, TS, 0)], TRANSACTIONS)
    pos = positions.positions_with_coin(tx, _coins(spark))
    r = positions.realized_pnl(pos).collect()[0]
    assert (r.profit, r.is_profit, r.buy_time) == (0.0, 1, "2024-06-01 11:58")
    bal = spark.createDataFrame([("USDT", 12.345)], "asset string, free double")
    s = positions.history_summary(tx, bal).collect()[0]
    assert (s.successful, s.failed, s.completed, s.balance) == (0, 1, 1, 12.35)


def test_half_up_rounding_of_profit(spark):
    tx = spark.createDataFrame([(1, 1, 1.0, 1.02675, 100.0, TS, TS, 0)], TRANSACTIONS)
    r = positions.realized_pnl(positions.positions_with_coin(tx, _coins(spark))).collect()[0]
    assert r.profit == 2.68 and r.profit_percent == 2.68


def test_size_exits_truncates_in_doubles(spark):
    bal = spark.createDataFrame([(9, "ABC", 0.3), (9, "USDT", 5.0)], "account_id long, asset string, free double")
    lots = spark.createDataFrame([("ABCUSDT", 0.1)], "symbol string, min_qty double")
    out = decisions.size_exits(bal, lots).collect()
    assert [(r.asset, r.sell_qty) for r in out] == [("ABC", 0.2)]


def _config(spark, max_trade=3.0, hold=48.0, tol=0.02):
    return spark.createDataFrame([(1, 1, 1, 100.0, tol, hold, max_trade)], TRADE_CONFIG)


def test_expiry_and_stop_are_strict(spark):
    from candlewick.sources.exchange import typed_config
    cfg = typed_config(_config(spark, hold=1.0))
    tx = spark.createDataFrame([(1, 1, 100.0, None, 1.0, TS - 3600, None, 1),
                                (2, 2, 100.0, None, 1.0, TS - 3601, None, 1)], TRANSACTIONS)
    pos = positions.positions_with_coin(tx, _coins(spark))
    quotes = spark.createDataFrame([("AUSDT", T, 1.0)], "symbol string, ts timestamp, price double")
    bal = spark.createDataFrame([], "account_id long, asset string, free double")
    lots = spark.createDataFrame([], "symbol string, min_qty double")
    ids = [r.id for r in decisions.expiry_exits(pos, quotes, cfg, bal, lots, T).collect()]
    assert ids == [2]


def test_entry_selection_example(spark):
    """max_trade 3, A held, buys A, B, C, D and ample cash: B and C."""
    from candlewick.sources.exchange import typed_config
    cfg = typed_config(_config(spark, max_trade=3.0))
    tx = spark.createDataFrame([(1, 1, 1.0, None, 1.0, TS - 10, None, 1)], TRANSACTIONS)
    pos = positions.positions_with_coin(tx, _coins(spark))
    classes = spark.createDataFrame([(s, T, 1) for s in ["AUSDT", "BUSDT", "CUSDT", "DUSDT"]],
                                    "symbol string, ts timestamp, class int")
    lots = spark.createDataFrame([(s, 0.01, "USDT") for s in ["AUSDT", "BUSDT", "CUSDT", "DUSDT"]],
                                 "symbol string, min_qty double, quote_asset string")
    quotes = spark.createDataFrame([(s, T, 2.0) for s in ["AUSDT", "BUSDT", "CUSDT", "DUSDT"]],
                                   "symbol string, ts timestamp, price double")
    bal = spark.createDataFrame([(7, "USDT", 1e6)], "account_id long, asset string, free double")
    chosen = decisions.entry_selection(pos, _coins(spark), classes, lots, quotes, cfg, bal, T)
    assert sorted(r.symbol for r in chosen.collect()) == ["BUSDT", "CUSDT"]


def test_asof_join_matches_brute_force(spark):
    import random
    rng = random.Random(3)
    quotes = [("S", T + dt.timedelta(minutes=rng.randrange(0, 600)), float(i)) for i in range(200)]
    quotes = list({(s, t): (s, t, p) for s, t, p in quotes}.values())
    probes = [(i, "S", T + dt.timedelta(minutes=rng.randrange(-30, 700))) for i in range(60)]
    q = spark.createDataFrame(quotes, "symbol string, ts timestamp, price double")
    p = spark.createDataFrame(probes, "id long, symbol string, t timestamp")
    got = {r.id: (r.quote_ts, r.quote_price) for r in asof_join(p, q, "id", "t").collect()}
    for i, _, t in probes:
        before = [x for x in quotes if x[1] <= t]
        want = max(before, key=lambda x: x[1]) if before else None
        got_ts, got_price = got[i]
        if want is None:
            assert got_ts is None
        else:
            assert got_ts.replace(tzinfo=None) == want[1].astimezone(UTC).replace(tzinfo=None) and got_price == want[2]


def test_ledger_writes_merge(spark):
    snap = spark.createDataFrame([(1, 1, 10.0, None, 1.0, 100, None, 1)], TRANSACTIONS)
    at = dt.datetime(2024, 12, 1, tzinfo=UTC)
    w = [(1, 2, "insert", 2, 5.0, 3.0, 200, at), (1, 2, "insert", 2, 5.0, 3.0, 200, at),
         (2, 1, " UPDATE", None, 11.0, None, 300, at), (3, 1, "update", None, 12.0, None, 250, at),
         (4, 9, "update", None, 1.0, None, 400, at), (5, 2, "Update", None, 6.0, None, 150, at),
         (6, 2, "update", None, 7.0, None, 260, at), (7, 1, "insert", 1, 99.0, 1.0, 50, at)]
    writes = spark.createDataFrame(w, LEDGER_WRITES)
    out = {r.id: r for r in ledger.apply_ledger_writes(snap, writes).collect()}
    assert sorted(out) == [1, 2]
    assert (out[1].sell_price, out[1].sell_timestamp, out[1].status, out[1].buy_price) == (11.0, 300, 0, 10.0)
    # The update at ts 150 precedes the insert at ts 200 and does not count.
    assert (out[2].sell_price, out[2].sell_timestamp, out[2].status) == (7.0, 260, 0)
    opened = {r.id for r in ledger.open_positions(snap, writes).collect()}
    assert opened == {1, 2}
    again = ledger.apply_ledger_writes(ledger.apply_ledger_writes(snap, writes), writes)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, ledger.apply_ledger_writes(snap, writes).collect()))


def test_upsert_coins_is_idempotent(spark):
    coins = spark.createDataFrame([(5, "AUSDT", 1)], COINS)
    lots = spark.createDataFrame([("CUSDT", "TRADING", "USDT"), ("BUSDT", "TRADING", "USDT"), ("AUSDT", "TRADING", "USDT"),
                                  ("XBTC", "TRADING", "BTC"), ("DUSDT", "BREAK", "USDT")],
                                 "symbol string, status string, quote_asset string")
    once = ledger.upsert_coins(coins, lots)
    assert sorted(map(tuple, once.collect())) == [(5, "AUSDT", 1), (6, "BUSDT", 1), (7, "CUSDT", 1)]
    assert ledger.upsert_coins(once, lots).count() == 3
    assert once.where(F.col("status") != 1).count() == 0


def test_live_price_of_repeated_polls_is_the_first_to_land(spark):
    import datetime as dt
    from candlewick.operators.asof import live_prices
    from candlewick.sources.exchange import parse_quotes, priced_quotes
    t = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(seconds=9)
    polls = spark.createDataFrame(
        [("A", t, "3.0", later), ("A", t, "5.0", t), ("A", t, "4.0", t), ("A", t - dt.timedelta(hours=1), "9.0", later),
         ("A", later, "nan", t), ("B", t, "7.0", None), ("B", t, "8.0", None)],
        "symbol string, ts timestamp, price string, received_at timestamp")
    got = {r.symbol: r.price for r in live_prices(priced_quotes(polls), later).collect()}
    assert got == {r.symbol: r.price for r in live_prices(parse_quotes(polls), later).collect()} == {"A": 4.0, "B": 7.0}


def test_missing_prices_of_the_ledger_are_null(spark):
    rows = [(1, 1, 2.0, float("nan"), float("nan"), 0, 1, 0), (2, 9, 2.0, 3.0, 1.0, 0, 1, 0)]
    ledger = spark.createDataFrame(rows, "id long, coin_id long, buy_price double, sell_price double, quantity double, buy_timestamp long, sell_timestamp long, status int")
    coins = spark.createDataFrame([(1, "AUSDT", 1)], "id long, name string, status int")
    got = {r.id: (r.name, r.sell_price, r.quantity) for r in positions.positions_with_coin(ledger, coins).collect()}
    assert got == {1: ("AUSDT", None, None), 2: (None, 3.0, 1.0)}
