"""Exponential means: small cases, and the blocked sums against a direct weighted sum."""

import random

from candlewick.functions.ewm import add_ewm, block_rows, span_alpha
from candlewick.operators.indicators import add_rsi
from helpers import all_close, bars_frame, column


def test_adjusted_small_case(spark):
    df = add_ewm(bars_frame(spark, [1, 2, 4, 8]), "close", "e", alpha=span_alpha(3), min_periods=1)
    assert all_close(column(df, "e"), [1.0, 5 / 3, 3.0, 17 / 3])


def test_recursive_small_case(spark):
    df = add_ewm(bars_frame(spark, [1, 2, 4, 8]), "close", "e", alpha=span_alpha(3), adjust=False)
    assert all_close(column(df, "e"), [1.0, 1.5, 2.75, 5.375])


def test_min_periods_gives_nulls(spark):
    df = add_ewm(bars_frame(spark, [1, 2, 4, 8]), "close", "e", alpha=0.5, min_periods=3)
    assert column(df, "e")[:2] == [None, None]


def _direct(xs, alpha, min_periods, skip_nulls):
    d = 1 - alpha
    out, seen = [], 0
    idx = [i for i, x in enumerate(xs) if x is not None] if skip_nulls else None
    for t, x in enumerate(xs):
        seen += x is not None
        if seen < max(min_periods, 1):
            out.append(None)
            continue
        if skip_nulls:
            pos = {i: k for k, i in enumerate(idx)}
            upto = [i for i in idx if i <= t]
            last = pos[upto[-1]]
            num = sum(d ** (last - pos[i]) * xs[i] for i in upto)
            den = sum(d ** (last - pos[i]) for i in upto)
        else:
            num = sum(d ** (t - s) * xs[s] for s in range(t + 1) if xs[s] is not None)
            den = sum(d ** (t - s) for s in range(t + 1) if xs[s] is not None)
        out.append(num / den)
    return out


def test_blocked_sums_match_direct_sums_across_many_blocks(spark):
    rng = random.Random(7)
    alpha = span_alpha(9)
    n = block_rows(alpha) * 3 + 17
    xs = [None, None] + [100 + rng.uniform(-5, 5) for _ in range(n)]
    xs[40] = None  # an interior gap
    df = add_ewm(bars_frame(spark, xs), "close", "e", alpha=alpha, min_periods=9)
    got = column(df, "e")
    assert all_close(got, _direct(xs, alpha, 9, False), rel=1e-12)
    df2 = add_ewm(bars_frame(spark, xs), "close", "e", alpha=alpha, min_periods=9, skip_nulls=True)
    assert all_close(column(df2, "e"), _direct(xs, alpha, 9, True), rel=1e-12)


def test_symbols_do_not_affect_each_other(spark):
    a = bars_frame(spark, [1, 5, 2, 8, 3], symbol="AAA")
    b = bars_frame(spark, [100, 90, 80], symbol="BBB")
    both = add_ewm(a.unionByName(b), "close", "e", alpha=0.3)
    alone = add_ewm(a, "close", "e", alpha=0.3)
    assert column(both.where("symbol = 'AAA'"), "e") == column(alone, "e")


def test_rsi_keeps_its_value_on_a_long_flat_stretch(spark):
    closes = [10.0, 11, 10.5, 12, 11, 13, 12.5, 14, 13, 15, 14, 16, 15.5, 17, 16, 18, 17, 19] + [19.0] * 1300
    found = add_rsi(bars_frame(spark, closes)).orderBy("ts").toPandas()["rsi"]
    assert found[20:].notna().all()
    assert abs(found.iloc[-1] - found[20]) < 1e-6
