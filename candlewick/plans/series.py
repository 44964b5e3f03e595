"""Keyed sensor series: warm-up trimming, daily values, smoothed alerts and resampling.

Series are ``(key, ts, value)`` rows such as ``hall-A/pen-00/temp``.  Exact
repeated rows count once and NaN counts as missing.  Per key, rows are ordered by
``ts`` then ``value``; windows count rows.  Rolling means use the segmented
windows of ``candlewick.functions.segments``, so a key holding a large share of
the readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import MICROS_PER_HOUR, floor_to_micros, nan_to_null, norm_token
from candlewick.functions.segments import keyed_row_number, rolling


def clean_series(points: DataFrame) -> DataFrame:
    """NaN as null, exact repeated rows once."""
    return points.select("key", "ts", nan_to_null("value").alias("value")).distinct()


def _numbered(points: DataFrame) -> DataFrame:
    return keyed_row_number(points, "key", [F.col("ts"), F.col("value")], "ts")


def smoothed(points: DataFrame, n: int, warmup_zero: bool) -> DataFrame:
    """Mean of the last ``n`` non-null values per key.

    During the first ``n - 1`` rows the value is 0 (``warmup_zero``) or null.
    """
    rows = _numbered(clean_series(points).where(F.col("value").isNotNull()))
    out = rolling(rows, "key", n, {"__mean": F.avg("value")})
    full = F.col("__rows_in_frame") == n
    value = F.when(full, F.col("__mean")).otherwise(F.lit(0.0) if warmup_zero else F.lit(None))
    return out.select("key", "ts", "value", value.cast("double").alias("smoothed"))


def trim_warmup(points: DataFrame, hours: float = 24) -> DataFrame:
    """Rows strictly later than ``hours`` after each key's first reading."""
    rows = clean_series(points)
    first = rows.groupBy("key").agg(F.min("ts").alias("__t0"))
    cut = F.col("__t0") + F.make_dt_interval(secs=F.lit(hours * 3600.0))
    return rows.join(first, "key").where(F.col("ts") > cut).select("key", "ts", "value")


def daily_with_trailing_mean(points: DataFrame, smoothing: int | None = None) -> DataFrame:
    """Daily means per key at 12:00 UTC; the last day is the mean of the final 24 hours.

    ``smoothing`` (12 or 4) first replaces values by their mean over that many
    rows, 0 during the first rows.
    """
    if smoothing:
        rows = smoothed(points, smoothing, warmup_zero=True).select("key", "ts", F.col("smoothed").alias("value"))
    else:
        rows = clean_series(points).where(F.col("value").isNotNull())
    last = rows.groupBy("key").agg(F.max("ts").alias("__T"))
    rows = rows.join(last, "key").withColumn("__date", F.to_date("ts"))
    last_date = F.to_date("__T")
    earlier = (rows.where(F.col("__date") < last_date).groupBy("key", "__date")
               .agg(F.avg("value").alias("value")))
    trailing = (rows.where((F.col("ts") >= F.col("__T") - F.make_dt_interval(hours=F.lit(24)))
                           & (F.col("ts") <= F.col("__T")))
                .groupBy("key", F.to_date("__T").alias("__date")).agg(F.avg("value").alias("value")))
    noon = F.col("__date").cast("timestamp") + F.make_dt_interval(hours=F.lit(12))
    return earlier.unionByName(trailing).select("key", noon.alias("ts"), "value")


def _suffix_match(suffix: str):
    last_segment = F.element_at(F.split(F.col("key"), "/"), -1)
    return last_segment.startswith(suffix)


def smoothed_alerts(points: DataFrame, suffix: str = "heat_prob", mode: str = "hourly") -> DataFrame:
    """Alert points of smoothed probability series.

    ``hourly``: 20-row mean (0 during warm-up), averaged per UTC hour, hours
    above 0.7.  ``row``: 4-row mean, rows above 0.55.
    """
    selected = points.where(_suffix_match(suffix))
    if mode == "hourly":
        s = smoothed(selected, 20, warmup_zero=True)
        hourly = s.groupBy("key", floor_to_micros("ts", MICROS_PER_HOUR).alias("ts")).agg(
            F.avg("smoothed").alias("value"))
        return hourly.where(F.col("value") > 0.7)
    if mode == "row":
        s = smoothed(selected, 4, warmup_zero=True)
        return s.where(F.col("smoothed") > 0.55).select("key", "ts", F.col("smoothed").alias("value"))
    raise ValueError(f"unknown mode {mode!r}")


def smoothed_resample(points: DataFrame, n: int = 4, bucket_hours: int = 2) -> DataFrame:
    """``n``-row mean, averaged per ``bucket_hours`` bucket, rounded half to even.

    Every bucket from a key's first to its last row is present; a bucket without
    a smoothed value is null.
    """
    s = smoothed(points, n, warmup_zero=False)
    width = bucket_hours * MICROS_PER_HOUR
    s = s.withColumn("__b", floor_to_micros("ts", width))
    agg = s.groupBy("key", "__b").agg(F.avg("smoothed").alias("__m"))
    span = s.groupBy("key").agg(F.min("__b").alias("__b0"), F.max("__b").alias("__b1"))
    calendar = span.select("key", F.explode(F.sequence(
        "__b0", "__b1", F.make_dt_interval(hours=F.lit(bucket_hours)))).alias("__b"))
    out = calendar.join(agg, ["key", "__b"], "left")
    return out.select("key", F.col("__b").alias("ts"), F.bround("__m", 0).alias("value"))


def recent_typed_events(events: DataFrame, event_type: str = "heat", as_of=None, recent: bool = False,
                        days: int = 31) -> DataFrame:
    """Events of one type (case and surrounding space ignored), optionally the last ``days`` days."""
    rows = events.where(norm_token("event_type") == F.lit(event_type.strip().lower()))
    if recent:
        if as_of is None:
            raise ValueError("recent needs as_of")
        t = F.lit(as_of).cast("timestamp")
        rows = rows.where((F.col("ts") > t - F.make_dt_interval(days=F.lit(days))) & (F.col("ts") <= t))
    return rows.select("event_id", "key", "ts", norm_token("event_type").alias("event_type"))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

SERIES_CTE = """
pts AS (
  SELECT DISTINCT key, timezone('UTC', ts) AS ts,
    CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN NULL ELSE value END AS value
  FROM series_points
),
vals AS (SELECT * FROM pts WHERE value IS NOT NULL)"""


def _smoothed_sql(src: str, n: int, zero: bool) -> str:
    frame = f"OVER (PARTITION BY key ORDER BY ts, value ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    other = "0.0" if zero else "NULL"
    return (f"SELECT key, ts, value, CASE WHEN count(*) {frame} = {n} THEN avg(value) {frame} ELSE {other} END"
            f" AS smoothed FROM {src}")


TRIM_WARMUP_SQL = "WITH " + SERIES_CTE + """
SELECT p.key, p.ts, p.value FROM pts p JOIN (SELECT key, min(ts) AS t0 FROM pts GROUP BY key) f USING (key)
WHERE p.ts > f.t0 + INTERVAL 24 hour"""

DAILY_WITH_TRAILING_MEAN_SQL = "WITH " + SERIES_CTE + """,
lastt AS (SELECT key, max(ts) AS T FROM vals GROUP BY key)
SELECT key, CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 12 hour AS ts, avg(value) AS value
FROM vals JOIN lastt USING (key) WHERE CAST(ts AS DATE) < CAST(T AS DATE) GROUP BY key, CAST(ts AS DATE)
UNION ALL
SELECT key, CAST(CAST(T AS DATE) AS TIMESTAMP) + INTERVAL 12 hour, avg(value)
FROM vals JOIN lastt USING (key) WHERE ts >= T - INTERVAL 24 hour AND ts <= T GROUP BY key, T"""

SMOOTHED_ALERTS_SQL = "WITH " + SERIES_CTE + """,
probs AS (SELECT * FROM vals WHERE starts_with(split_part(key, '/', -1), 'heat_prob')),
sm AS (""" + _smoothed_sql("probs", 20, True) + """)
SELECT key, time_bucket(INTERVAL 1 hour, ts) AS ts, avg(smoothed) AS value FROM sm GROUP BY ALL
HAVING avg(smoothed) > 0.7"""

SMOOTHED_RESAMPLE_SQL = "WITH " + SERIES_CTE + """,
sm AS (""" + _smoothed_sql("vals", 4, False) + """),
b AS (SELECT key, time_bucket(INTERVAL 2 hour, ts) AS b, smoothed FROM sm),
agg AS (SELECT key, b, avg(smoothed) AS m FROM b GROUP BY ALL),
span AS (SELECT key, min(b) AS b0, max(b) AS b1 FROM b GROUP BY key),
cal AS (SELECT key, unnest(generate_series(b0, b1, INTERVAL 2 hour)) AS b FROM span)
SELECT c.key, c.b AS ts, round_even(a.m, 0) AS value FROM cal c LEFT JOIN agg a USING (key, b)"""

RECENT_TYPED_EVENTS_SQL = """
SELECT event_id, key, timezone('UTC', ts) AS ts, lower(trim(event_type)) AS event_type
FROM series_events WHERE lower(trim(event_type)) = 'heat'"""
