"""Round trips with known answers."""

from candlewick.operators.trades import compounded_returns, round_trips
from helpers import T0, hours


def test_a_trade_entered_at_price_zero_has_no_return(spark):
    marks = [(0.0, "buy"), (5.0, "sell"), (2.0, "buy"), (3.0, "sell"), (4.0, "buy"), (0.0, None)]
    rows = [("AUSDT", T0 + hours(i), price, side == "buy", side == "sell") for i, (price, side) in enumerate(marks)]
    trades = round_trips(spark.createDataFrame(rows, "symbol string, ts timestamp, close double, buy boolean, sell boolean"))
    got = trades.orderBy("entry_ts").collect()
    assert [(r.entry_price, r.exit_price, r.ret, r.is_open) for r in got] == [(0.0, 5.0, None, False), (2.0, 3.0, 0.5, False), (4.0, 0.0, -1.0, True)]
    assert [(r.trade_no, r.balance, r.profit) for r in compounded_returns(trades).orderBy("trade_no").collect()] == [(1, 1000.0, 0.0), (2, 1500.0, 500.0), (3, 0.0, -1500.0)]
