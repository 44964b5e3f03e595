"""As-of lookups: the latest quote at or before a time.

Two shapes occur:

* one instant for everyone (``live_prices``): an aggregate ``max_by(price, ts)``
  per symbol over quotes at or before the instant, with a partial aggregate
  before the shuffle;
* one instant per row (``asof_join``): a backward as-of join.

The as-of join never emits all pairs of a group.  Quotes and probes are cut into
(symbol, time bucket) slices.  Within a slice, probes and quotes are unioned and
a running ``last(.., ignorenulls)`` finds the latest quote at or before each
probe (quotes sort before probes on equal times, so a quote at the probe time
counts).  Probes with no quote in their own slice take the last quote of the
latest earlier bucket that had one, found with a running window over the small
per-bucket summary (one row per symbol and bucket).  No task ever holds more than
one bucket of one symbol's quotes, so a hot symbol spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import MICROS_PER_HOUR, floor_to_micros


def live_prices(quotes: DataFrame, as_of) -> DataFrame:
    """Latest price per symbol with ``ts <= as_of``: (symbol, price, quote_ts).

    Takes priced quotes, repeated polls included.  Of several polls at the latest time the
    earliest to land counts (``received_at``, if there is one), then the smaller price, as in
    the clean quotes.
    """
    recent = quotes.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    landed = F.col("received_at") if "received_at" in quotes.columns else F.lit(None).cast("timestamp")
    order = F.struct("ts", landed.isNull().alias("no_time"), (-F.unix_micros(landed)).alias("landed"),
                     (-F.col("price")).alias("cheaper"))
    latest = recent.groupBy("symbol").agg(F.max_by(F.struct("ts", "price"), order).alias("q"))
    return latest.select("symbol", F.col("q.price").alias("price"), F.col("q.ts").alias("quote_ts"))


def asof_join(probes: DataFrame, quotes: DataFrame, probe_key: str, probe_ts: str,
              bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Attach ``quote_ts`` and ``quote_price`` of the latest quote at or before each probe.

    ``probes`` must have a unique ``probe_key`` column of any comparable type, ``symbol`` and the
    timestamp ``probe_ts``; ``quotes`` has ``symbol, ts, price``.  Probes with a
    null symbol or time get nulls.  Returns the probe rows with two new columns.
    """
    p = probes.select(F.col(probe_key).alias("__pid"), "symbol", F.col(probe_ts).alias("__t"))
    p = p.withColumn("__b", floor_to_micros("__t", bucket_micros))
    no_key = F.lit(None).cast(p.schema["__pid"].dataType)
    q = quotes.select("symbol", F.col("ts").alias("__t"), "price").withColumn(
        "__b", floor_to_micros("__t", bucket_micros))

    # 1. Within each (symbol, bucket): running last quote, quotes first on ties.
    both = (q.select("symbol", "__b", "__t", F.lit(0).alias("__kind"), no_key.alias("__pid"),
                     F.struct(F.col("__t").alias("ts"), F.col("price")).alias("__q"))
            .unionByName(p.where(F.col("symbol").isNotNull() & F.col("__t").isNotNull()).select(
                "symbol", "__b", "__t", F.lit(1).alias("__kind"), "__pid",
                F.lit(None).cast("struct<ts:timestamp,price:double>").alias("__q"))))
    w = (Window.partitionBy("symbol", "__b").orderBy("__t", "__kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    inside = (both.withColumn("__m", F.last("__q", ignorenulls=True).over(w))
              .where(F.col("__kind") == 1).select("__pid", "symbol", "__b", "__m"))

    # 2. Last quote of the latest earlier bucket, from the per-bucket summary.
    summary = q.groupBy("symbol", "__b").agg(
        F.max_by(F.struct(F.col("__t").alias("ts"), F.col("price")), F.col("__t")).alias("__q"))
    asked = inside.where(F.col("__m").isNull()).select("symbol", "__b").distinct()
    # Requests sort before the summary of their own bucket, so the frame ending
    # one row earlier holds strictly earlier buckets only.
    ladder = (summary.select("symbol", "__b", F.lit(1).alias("__kind"), "__q")
              .unionByName(asked.select("symbol", "__b", F.lit(0).alias("__kind"),
                                        F.lit(None).cast("struct<ts:timestamp,price:double>").alias("__q"))))
    wb = Window.partitionBy("symbol").orderBy("__b", "__kind").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ladder.withColumn("__c", F.last("__q", ignorenulls=True).over(wb))
               .where(F.col("__kind") == 0).select("symbol", "__b", "__c"))

    matched = inside.join(carried, ["symbol", "__b"], "left").select(
        "__pid", F.coalesce("__m", "__c").alias("__hit"))
    out = probes.join(matched, probes[probe_key] == matched["__pid"], "left")
    return out.withColumn("quote_ts", F.col("__hit.ts")).withColumn(
        "quote_price", F.col("__hit.price")).drop("__pid", "__hit")


def asof_max(probes: DataFrame, rows: DataFrame, probe_key: str, probe_ts: str, visible: str, value: str,
             key: str = "symbol", bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Attach ``best``: the largest ``value`` among rows of the key visible at the probe time.

    A row is visible from its timestamp ``visible`` on.  ``value`` is an
    orderable column (typically a struct led by the field to maximise, such as
    ``struct(ts, price)``).  Same slicing as ``asof_join``: a running maximum
    inside each (key, bucket), plus the running maximum of the per-bucket
    maxima of earlier buckets.
    """
    p = probes.select(F.col(probe_key).alias("__pid"), F.col(key).alias("__k"), F.col(probe_ts).alias("__t"))
    p = p.withColumn("__b", floor_to_micros("__t", bucket_micros))
    val = F.col(value) if isinstance(value, str) else value
    r = rows.select(F.col(key).alias("__k"), F.col(visible).alias("__t"), val.alias("__v"))
    r = r.withColumn("__b", floor_to_micros("__t", bucket_micros))
    vtype = r.schema["__v"].dataType.simpleString()
    both = (r.select("__k", "__b", "__t", F.lit(0).alias("__kind"), F.lit(None).cast("long").alias("__pid"), "__v")
            .unionByName(p.where(F.col("__k").isNotNull() & F.col("__t").isNotNull()).select(
                "__k", "__b", "__t", F.lit(1).alias("__kind"), "__pid", F.lit(None).cast(vtype).alias("__v"))))
    w = Window.partitionBy("__k", "__b").orderBy("__t", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("__m", F.max("__v").over(w)).where(F.col("__kind") == 1).select(
        "__pid", "__k", "__b", "__m")
    summary = r.groupBy("__k", "__b").agg(F.max("__v").alias("__v"))
    asked = p.select("__k", "__b").distinct()
    ladder = (summary.select("__k", "__b", F.lit(1).alias("__kind"), "__v")
              .unionByName(asked.select("__k", "__b", F.lit(0).alias("__kind"), F.lit(None).cast(vtype).alias("__v"))))
    wb = Window.partitionBy("__k").orderBy("__b", "__kind").rowsBetween(Window.unboundedPreceding, -1)
    carried = ladder.withColumn("__c", F.max("__v").over(wb)).where(F.col("__kind") == 0).select("__k", "__b", "__c")
    best = inside.join(carried, ["__k", "__b"], "left").select(
        "__pid", F.greatest("__m", "__c").alias("best"))
    return probes.join(best, probes[probe_key] == best["__pid"], "left").drop("__pid")
