"""Row-count windows over long keyed series without one task per key.

``Window.partitionBy(key)`` sends all rows of a key to one task.  For series
whose rows grow with the data (sensor readings, where one key may hold a large
share of all rows) the work is cut into segments instead:

1. **Row numbers per key.**  Rows are counted per (key, hour); a running sum
   over that small table (one row per key and hour) gives each hour's offset;
   a row's number is its position within its (key, hour) plus the offset.
2. **Segments with overlap.**  Row ``r`` belongs to segment ``(r-1) // S``; the
   last ``n-1`` rows of a segment are also copied into the next one as context.
3. **Windows per segment.**  A window over ``(key, segment)`` with the usual
   ``rowsBetween(-(n-1), 0)`` frame sees exactly the rows it would see over the
   whole key; context rows are dropped afterwards.

No task holds more than one key-hour or one segment of ``S + n - 1`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_ROWS = 200_000


def keyed_row_number(df: DataFrame, key: str, order: list, ts: str, out: str = "rn") -> DataFrame:
    """Add ``out``: 1-based row number per ``key`` in ``order`` (ties must be broken by ``order``).

    ``ts`` is the timestamp column that leads ``order``.
    """
    day = F.date_trunc("hour", F.col(ts))
    staged = df.withColumn("__day", day)
    counts = staged.groupBy(key, "__day").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = staged.withColumn("__local", F.row_number().over(Window.partitionBy(key, "__day").orderBy(*order)))
    return (local.join(offsets.select(key, "__day", "__off"), [key, "__day"])
            .withColumn(out, F.col("__local") + F.col("__off")).drop("__day", "__local", "__off"))


def with_segments(numbered: DataFrame, n: int, rn: str = "rn", segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Assign ``__seg`` and copy the ``n - 1`` rows before each segment into it as context.

    A row is context for every later segment whose first row lies fewer than
    ``n`` rows after it, so the context may span several earlier segments.
    """
    seg = F.floor((F.col(rn) - 1) / segment_rows)
    base = numbered.withColumn("__seg", seg).withColumn("__ctx", F.lit(False))
    if n <= 1:
        return base
    last_target = F.floor((F.col(rn) - 1 + (n - 1)) / segment_rows)
    ctx = (numbered.where(last_target > seg)
           .withColumn("__seg", F.explode(F.sequence(seg + 1, last_target)))
           .withColumn("__ctx", F.lit(True)))
    return base.unionByName(ctx)


def rolling(numbered: DataFrame, key: str, n: int, aggs: dict[str, Column], rn: str = "rn",
            segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Add aggregates over the last ``n`` rows per key (frame ``rowsBetween(-(n-1), 0)``).

    ``aggs`` maps output names to aggregate expressions; ``__rows_in_frame``
    holds the number of rows in each row's frame.
    """
    seg = with_segments(numbered, n, rn, segment_rows)
    w = Window.partitionBy(key, "__seg").orderBy(rn).rowsBetween(-(n - 1), 0)
    out = seg.withColumn("__rows_in_frame", F.count(F.lit(1)).over(w))
    for name, agg in aggs.items():
        out = out.withColumn(name, agg.over(w))
    return out.where(~F.col("__ctx")).drop("__seg", "__ctx")
