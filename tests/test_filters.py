"""Optional filters of the reports, on small hand-made rows (made up for the tests)."""

import datetime as dt

from candlewick.plans import positions, series
from candlewick.sources.tables import COINS, SERIES_EVENTS, TRANSACTIONS

UTC = dt.timezone.utc
T = dt.datetime(2024, 7, 1, 12, tzinfo=UTC)
S = int(T.timestamp())


def _positions(spark):
    coins = spark.createDataFrame([(1, "ABCUSDT", 1), (2, "XYZUSDT", 0), (3, "QQQUSDT", None)], COINS)
    tx = spark.createDataFrame([
        (1, 1, 1.0, 2.0, 1.0, S - 9000, S - 100, 0),
        (2, 1, 1.0, None, 1.0, S - 9000, None, 1),
        (3, 2, 2.0, 1.0, 1.0, S - 90000, S - 7200, 0),
        (4, 9, 2.0, 2.5, 1.0, S - 90000, S - 10, 0),
    ], TRANSACTIONS)
    return positions.positions_with_coin(tx, coins), coins


def test_position_filters(spark):
    pos, _ = _positions(spark)

    def ids(**kw):
        return sorted(r.id for r in positions.filter_positions(pos, **kw).collect())

    assert ids() == [1, 2, 3, 4]
    assert ids(symbol="  abcusdt ") == [1, 2]
    assert ids(status=0) == [1, 3, 4] and ids(status=1) == [2]
    assert ids(coin_id=2, status=0) == [3]
    assert ids(last_n_hours=1, as_of_s=S) == [1, 4]
    assert ids(last_n_hours=3, as_of_s=S, symbol="XYZUSDT") == [3]


def test_coin_filters_honour_status_zero_and_skip_null_status(spark):
    _, coins = _positions(spark)
    assert [r.id for r in positions.filter_coins(coins, status=0).collect()] == [2]
    assert sorted(r.id for r in positions.filter_coins(coins, status=1).collect()) == [1]
    assert [r.id for r in positions.filter_coins(coins, name=" qqqusdt").collect()] == [3]


def test_report_text_filter_reads_displayed_values(spark):
    pos, _ = _positions(spark)
    quotes = spark.createDataFrame([("ABCUSDT", T, 1.5)], "symbol string, ts timestamp, price double")
    report = positions.position_report(pos, quotes, T)
    by_text = positions.filter_report(report, text={"sell_price": "2.5"}).collect()
    assert [r.id for r in by_text] == [4]
    assert sorted(r.id for r in positions.filter_report(report, text={"name": "abc"}).collect()) == [1, 2]
    assert [r.id for r in positions.filter_report(report, is_profit=0).collect()] == [3]
    assert [r.id for r in positions.filter_report(report, text={"sell_time": "2024-07-01 11:58"}).collect()] == [1]


def test_recent_typed_events(spark):
    ev = spark.createDataFrame([
        (1, "k", T - dt.timedelta(days=40), "heat", None), (2, "k", T - dt.timedelta(days=3), "Heat ", "note"),
        (3, "k", T - dt.timedelta(days=1), "due", None), (4, "k", T + dt.timedelta(days=1), " HEAT", None),
    ], SERIES_EVENTS)
    assert sorted(r.event_id for r in series.recent_typed_events(ev).collect()) == [1, 2, 4]
    recent = series.recent_typed_events(ev, "heat", T, recent=True).collect()
    assert [(r.event_id, r.event_type) for r in recent] == [(2, "heat")]
