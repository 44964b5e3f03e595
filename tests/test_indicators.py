"""Indicator and signal cases with known answers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from candlewick.operators import bars
from candlewick.operators import indicators as ind
from candlewick.operators import signals as sig
from candlewick.operators.bars import hourly_bars, resample_ohlcv
from helpers import T0, all_close, bars_frame, candle_rows, column

MS = 3_600_000


def test_rolling_std_small_case(spark):
    df = ind.add_rolling_mean_std(bars_frame(spark, [1, 2, 4, 8]), windows=(3,))
    assert all_close(column(df, "rolling_std_3h"), [None, None, 1.5275252316519468, 3.0550504633038935])


def test_rsi_null_when_rising_and_zero_when_falling(spark):
    up = ind.add_rsi(bars_frame(spark, list(range(1, 40))))
    assert all(v is None for v in column(up, "rsi"))
    down = column(ind.add_rsi(bars_frame(spark, list(range(40, 0, -1)))), "rsi")
    assert down[:14] == [None] * 14 and all(v == 0 for v in down[14:])


def test_constant_close_gives_zero_width_and_no_pct_b(spark):
    df = ind.add_bollinger(bars_frame(spark, [5.0] * 25))
    assert column(df, "bollinger_width")[19:] == [0.0] * 6
    assert all(v is None for v in column(df, "bollinger_pct_b"))
    flags = sig.add_bollinger_flags(df)
    assert flags.where(F.col("buy_bollinger") | F.col("sell_bollinger")).count() == 0


def test_vwma_null_with_zero_volume(spark):
    df = ind.add_vwma(bars_frame(spark, [1, 2, 3, 4, 5], volumes=[0, 0, 0, 0, 1]), windows=(4,))
    assert column(df, "vwma_4h") == [None, None, None, None, 5.0]


def test_warm_up_rows_of_a_hole_free_series(spark):
    closes = [100 + 10 * math.sin(i / 5) + i * 0.1 for i in range(130)]
    ft = ind.feature_table(bars_frame(spark, closes)).orderBy("ts").collect()

    def first(col):
        return next(i for i, r in enumerate(ft) if r[col] is not None) + 1

    assert first("rsi") == 15 and first("bollinger_upper") == 20
    assert first("macd") == 26 and first("macd_signal") == 34
    assert max(first(c) for c in ind.FEATURES) == 96


def test_macd_cross_needs_a_strict_previous_order(spark):
    base = spark.createDataFrame(
        [("A", T0.replace(hour=h), 1.0, 1.0, m, 0.0) for h, m in enumerate([-1.0, 0.0, 1.0])]
        + [("B", T0.replace(hour=h), 1.0, 1.0, m, 0.0) for h, m in enumerate([-1.0, 1.0])],
        "symbol string, ts timestamp, close double, volume double, macd double, macd_signal double")
    flags = sig.add_macd_flags(base)
    assert flags.where("symbol = 'A' AND (buy_macd OR sell_macd)").count() == 0
    assert flags.where("symbol = 'B' AND buy_macd").count() == 1


def test_hourly_bars_small_case(spark):
    t = int(T0.timestamp() * 1000)
    rows = [("S", "5m", t + 5 * 60_000, 1.0, 1.0, T0), ("S", "5m", t + 10 * 60_000, None, 2.0, T0),
            ("S", "5m", t + 120 * 60_000, 3.0, 3.0, T0)]
    bars = hourly_bars(candle_rows(spark, rows)).orderBy("ts").collect()
    assert [(r.ts.hour, r.close, r.volume) for r in bars] == [(0, 1.0, 3.0), (2, 3.0, 3.0)]


def test_appending_other_hours_leaves_bars_unchanged(spark):
    t = int(T0.timestamp() * 1000)
    first = [("S", "5m", t + i * 300_000, 10.0 + i, 1.0, T0) for i in range(24)]
    later = [("S", "5m", t + 10 * MS + i * 300_000, 50.0, 2.0, T0) for i in range(12)]
    a = hourly_bars(candle_rows(spark, first)).orderBy("ts").collect()
    b = hourly_bars(candle_rows(spark, first + later)).orderBy("ts").collect()
    assert b[: len(a)] == a and len(b) == len(a) + 1


def test_weekly_bars_start_on_monday(spark):
    t = int(T0.timestamp() * 1000)  # 2024-01-01 is a Monday
    rows = [("S", "5m", t + d * 24 * MS, 1.0 + d, 1.0, T0) for d in range(9)]
    weeks = resample_ohlcv(candle_rows(spark, rows), "5m", "1w").orderBy("ts").collect()
    assert [r.ts.day for r in weeks] == [1, 8]
    assert [r.volume for r in weeks] == [7.0, 2.0]


def test_revised_candle_keeps_the_latest_landing(spark):
    t = int(T0.timestamp() * 1000)
    early, late = T0.replace(minute=1), T0.replace(minute=30)
    rows = [("S", "5m", t, 1.0, 1.0, early), ("S", "5m", t, 2.0, 1.0, late), ("S", "5m", t, 2.0, 1.0, late)]
    bars = hourly_bars(candle_rows(spark, rows)).collect()
    assert [(r.close, r.volume) for r in bars] == [(2.0, 1.0)]


def test_features_do_not_depend_on_partitioning(spark):
    a = bars_frame(spark, [100 + (i * 7919 % 23) for i in range(140)], symbol="AAA")
    b = bars_frame(spark, [50 + (i * 104729 % 17) for i in range(120)], symbol="BBB")
    both = a.unionByName(b)
    one = sorted(map(tuple, ind.feature_table(both.coalesce(1)).collect()))
    many = sorted(map(tuple, ind.feature_table(both.repartition(7)).collect()))
    assert one == many


def test_segmented_features_equal_whole_series_features(spark):
    import random
    rng = random.Random(9)
    price, closes = 100.0, []
    for _ in range(1700):
        price *= 1 + rng.uniform(-0.01, 0.01)
        closes.append(price)
    bars = bars_frame(spark, closes, volumes=[rng.uniform(0.5, 3.0) for _ in closes]).unionByName(
        bars_frame(spark, closes[:300], symbol="BBB"))
    whole = {(r.symbol, r.ts): r for r in ind.feature_table(bars).collect()}
    parts = {(r.symbol, r.ts): r for r in ind.feature_table(bars, segment_rows=400).collect()}
    assert set(whole) == set(parts)
    for k, r in whole.items():
        for f in ind.FEATURES:
            a, b = r[f], parts[k][f]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, f, a, b)


def test_month_and_four_hour_bars(spark):
    from candlewick.operators.bars import latest_bars
    t = int(T0.timestamp() * 1000)
    rows = [("S", "5m", t + d * 24 * MS + h * MS, 1.0 + d, 1.0, T0) for d in (0, 30, 31, 59, 60) for h in (0, 5)]
    months = resample_ohlcv(candle_rows(spark, rows), "5m", "1M").orderBy("ts").collect()
    assert [(r.ts.month, r.open, r.close, r.volume) for r in months] == [(1, 1.0, 31.0, 4.0), (2, 32.0, 60.0, 4.0),
                                                                        (3, 61.0, 61.0, 2.0)]
    four = resample_ohlcv(candle_rows(spark, rows[:2]), "5m", "4h").orderBy("ts").collect()
    assert [r.ts.hour for r in four] == [0, 4]
    hourly = [("S", "1h", t + i * MS, float(i), 1.0, T0) for i in range(10)]
    last = latest_bars(candle_rows(spark, hourly), "1h", n=3, offset=2).orderBy("rank_from_end").collect()
    assert [(r.close, r.rank_from_end) for r in last] == [(7.0, 1), (6.0, 2), (5.0, 3)]


def test_last_bars_of_symbols_with_gaps_are_found_step_by_step(spark, monkeypatch):
    t = int(T0.timestamp() * 1000)
    times = {"EVEN": range(0, 400), "GAPS": [0, 1, 50, 51, 300, 399], "ENDED": range(0, 9), "FEW": [3]}
    rows = [(s, "1h", t + h * MS, float(h), 1.0, T0) for s, hours in times.items() for h in hours]
    rows += [("EVEN", "1h", t + 398 * MS, 9999.0, 1.0, T0 + dt.timedelta(days=1)), ("EVEN", "5m", t + 399 * MS, 0.0, 1.0, T0)]
    read = []
    monkeypatch.setattr(bars, "dedup_candles", lambda df, *a, own=bars.dedup_candles: read.append(df.count()) or own(df, *a))
    found = {}
    for r in bars.latest_bars(candle_rows(spark, rows), "1h", n=3, offset=1).orderBy("symbol", "rank_from_end").collect():
        found.setdefault(r.symbol, []).append(r.close)
    assert found == {"EVEN": [9999.0, 397.0, 396.0], "GAPS": [300.0, 51.0, 50.0], "ENDED": [7.0, 6.0, 5.0]}
    assert read[0] == 10 and sum(read) < 40  # of the even symbol's 401 rows only the newest


def test_last_bars_of_no_candles(spark):
    assert bars.latest_bars(candle_rows(spark, []), "1h").isEmpty()
    assert bars.latest_bars(candle_rows(spark, []), "1m", as_of=T0).isEmpty()
