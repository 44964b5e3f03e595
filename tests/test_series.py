"""Sensor-series smoothing against pandas rolling means (rows made up for the test)."""

import datetime as dt
import random

import pandas as pd

from candlewick.plans import series
from candlewick.sources.tables import SERIES_POINTS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def _points(spark, n=300, seed=3):
    rng = random.Random(seed)
    rows = []
    for k in ("hall-A/pen-01/heat_prob-0", "hall-A/pen-02/temp"):
        for i in range(n):
            v = None if rng.random() < 0.05 else rng.uniform(0.3, 0.9)
            rows.append((k, T0 + dt.timedelta(minutes=13 * i), v))
    rows.append(rows[10])  # an exact repeat counts once
    return rows, spark.createDataFrame(rows, SERIES_POINTS)


def _pandas_smoothed(rows, key, n):
    df = pd.DataFrame([r for r in set(rows) if r[0] == key and r[2] is not None], columns=["key", "ts", "value"])
    df = df.sort_values(["ts", "value"]).reset_index(drop=True)
    df["s"] = df["value"].rolling(n).mean().fillna(0.0)
    return df


def test_row_mode_alerts(spark):
    rows, df = _points(spark)
    got = sorted((r.ts.replace(tzinfo=None), round(r.value, 12)) for r in series.smoothed_alerts(df, mode="row").collect())
    p = _pandas_smoothed(rows, "hall-A/pen-01/heat_prob-0", 4)
    want = sorted((t.tz_convert(None).to_pydatetime(), round(s, 12)) for t, s in zip(pd.to_datetime(p["ts"], utc=True), p["s"]) if s > 0.55)
    assert got == want and len(want) > 0


def test_daily_values_with_smoothing(spark):
    rows, df = _points(spark)
    key = "hall-A/pen-02/temp"
    p = _pandas_smoothed(rows, key, 12)
    p["ts"] = pd.to_datetime(p["ts"], utc=True).dt.tz_convert(None)
    last = p["ts"].max()
    p["date"] = p["ts"].dt.normalize()
    want = {d + pd.Timedelta(hours=12): g["s"].mean() for d, g in p[p["date"] < last.normalize()].groupby("date")}
    tail = p[(p["ts"] >= last - pd.Timedelta(hours=24)) & (p["ts"] <= last)]
    want[last.normalize() + pd.Timedelta(hours=12)] = tail["s"].mean()
    got = {pd.Timestamp(r.ts.replace(tzinfo=None)): r.value
           for r in series.daily_with_trailing_mean(df, smoothing=12).where(f"key = '{key}'").collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
