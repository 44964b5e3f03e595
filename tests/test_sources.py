"""Parsing of landed exchange responses.  All inputs here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from candlewick.functions.columns import parse_decimal
from candlewick.sources import exchange
from candlewick.sources.tables import ACCOUNT_SNAPSHOTS, KLINE_PAYLOADS, QUOTES, SYMBOL_INFO, TRADE_CONFIG

UTC = dt.timezone.utc
T = dt.datetime(2024, 3, 1, tzinfo=UTC)


def test_decimal_text(spark):
    texts = ["41554.88000000", " 1.5 ", "", "NaN", None, "abc", "1e-3", "\t2\n", "inf"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal("t").alias("v"))
    assert [r.v for r in df.collect()] == [41554.88, 1.5, None, None, None, None, 0.001, 2.0, None]


def test_quotes_keep_the_earliest_landing(spark):
    rows = [("X", T, "1.0", T + dt.timedelta(seconds=5)), ("X", T, "2.0", T + dt.timedelta(seconds=1)),
            ("X", T, "0.5", T + dt.timedelta(seconds=1)), ("X", T + dt.timedelta(seconds=9), "NaN", T),
            ("x", T, " 3 ", T)]
    out = exchange.parse_quotes(spark.createDataFrame(rows, QUOTES)).orderBy("symbol").collect()
    assert [(r.symbol, r.price) for r in out] == [("X", 0.5), ("x", 3.0)]


def test_kline_bodies(spark):
    good = '[[1,"1","2","0.5","1.5","10",3600000,"15",7,"5","7.5","0"],[1,"1","2","0.5","1.6","10",3600000,"15",7,"5","7.5","0"]]'
    rows = [(1, "S", "1h", 240, T, good), (2, "S", "1h", 240, T, '{"code":-1003,"msg":"Too many requests"}'),
            (3, "S", "1h", 240, T, '[[1,"1","2"'), (4, "S", "1h", 240, T, "[]")]
    bars, quarantine = exchange.parse_kline_payloads(spark.createDataFrame(rows, KLINE_PAYLOADS))
    got = bars.collect()
    assert len(got) == 1 and got[0].close == 1.6 and got[0].number_of_trades == 7 and got[0].is_closed
    assert sorted(r.request_id for r in quarantine.collect()) == [2, 3]


def test_balances_last_entry_of_an_asset_wins(spark):
    bal = [("USDT", "10", "0"), ("ABC", "1", "0"), ("ABC", "2", ""), ("abc", "3", "0")]
    df = spark.createDataFrame([(1, 7, T, bal), (2, 7, T, [])], ACCOUNT_SNAPSHOTS)
    out = {r.asset: (r.free, r.locked) for r in exchange.parse_account_balances(df).collect()}
    assert out == {"USDT": (10.0, 0.0), "ABC": (2.0, None), "abc": (3.0, 0.0)}


def test_lot_rules_take_the_last_lot_size_filter_of_the_latest_fetch(spark):
    f1 = [("LOT_SIZE", "0.1", "9", "0.1", None), ("LOT_SIZE", "0.01", "9", "0.01", None)]
    f2 = [("PRICE_FILTER", None, None, None, "0.1")]
    rows = [("AUSDT", "TRADING", "A", "USDT", f1, T), ("AUSDT", "TRADING", "A", "USDT", f2, T - dt.timedelta(days=1)),
            ("BUSDT", "BREAK", "B", "USDT", f2, T)]
    out = {r.symbol: (r.min_qty, r.step_size) for r in exchange.parse_lot_rules(spark.createDataFrame(rows, SYMBOL_INFO)).collect()}
    assert out == {"AUSDT": (0.01, 0.01), "BUSDT": (None, None)}


def test_config_uses_the_lowest_id_and_whole_hours(spark):
    rows = [(2, 0, 1, 50.0, 0.035, 24.5, 3.0), (1, 1, 1, None, 0.02, 48.9, 5.7)]
    out = exchange.typed_config(spark.createDataFrame(rows, TRADE_CONFIG)).collect()
    assert len(out) == 1 and out[0].id == 1 and out[0].hold_time_s == 48 * 3600 and out[0].max_trade == 5
    assert out[0].budget is None
    empty = exchange.typed_config(spark.createDataFrame([], TRADE_CONFIG))
    assert empty.count() == 0
    assert empty.where(F.col("id").isNotNull()).count() == 0


def test_quarantine_report_counts_reasons(spark):
    from candlewick.sources.candles import compact_candles
    from candlewick.sources.tables import CANDLES
    ot = int(T.timestamp() * 1000)
    base = ("S", "5m", ot, 1.0, 2.0, 0.5, 1.5, 1.0, ot + 299_999, 1.0, 1, 0.5, 0.5, 0.0, "f", T)
    bad_low = base[:4] + (0.1, 0.5) + base[6:]          # high below low
    no_close = base[:6] + (None,) + base[7:]            # missing close
    negative = base[:7] + (-1.0,) + base[8:]            # negative volume
    candles = spark.createDataFrame([base, bad_low, no_close, negative, no_close], CANDLES)
    clean, cq = compact_candles(candles)
    assert clean.count() == 1
    rows = [(1, "S", "1h", 240, T, '{"code":-1}')]
    _, pq = exchange.parse_kline_payloads(spark.createDataFrame(rows, KLINE_PAYLOADS))
    got = {(r.source, r.reason): r.rows for r in exchange.quarantine_report(cq, pq).collect()}
    assert got == {("candles", "high_below_low"): 1, ("candles", "missing_price"): 2,
                   ("candles", "negative_value"): 1, ("kline_payloads", "not_a_bar_array"): 1}


def test_kline_body_with_a_stray_element_keeps_its_bars(spark):
    body = '[[1,"1","2","0.5","1.5","10",3600000,"15",7,"5","7.5","0"],"x",[2,"1"]]'
    bars, quarantine = exchange.parse_kline_payloads(
        spark.createDataFrame([(5, "S", "1h", 240, T, body)], KLINE_PAYLOADS))
    assert [r.open_time for r in bars.collect()] == [1] and quarantine.count() == 0
