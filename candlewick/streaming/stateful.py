"""Stateful streams: features of arriving bars, ledger upserts, exit digests, sensor alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import MICROS_PER_HOUR, floor_to_micros, norm_token, round_half_up
from candlewick.operators.indicators import FEATURE_TABLE_CTE, FEATURES, SUMS, WINDOW_BARS, resumed_feature_table
from candlewick.plans import series
from candlewick.plans.ledger import LEDGER_COLUMNS
from candlewick.sources.tables import LEDGER_WRITES, SERIES_POINTS
from candlewick.streaming.bars import BAR_SCHEMA, CLOSED_BARS_CTE
from candlewick.streaming.common import VersionedState, last_committed_batch, read_stream, run_available

# ---------------------------------------------------------------- features of arriving bars

FEATURE_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType())]
                              + [T.StructField(f, T.DoubleType()) for f in FEATURES])
TAIL_SCHEMA = T.StructType(list(BAR_SCHEMA.fields) + [
    T.StructField(c, T.LongType() if c.endswith("_seen") else T.DoubleType()) for c in SUMS])


class StreamFeatures:
    """Keeps every symbol's features current as closed bars arrive.

    State is each symbol's last ``WINDOW_BARS`` bars, for the rolling windows, with the
    sums from which its exponential means go on.  A batch adds the bars newer than the
    symbol's newest processed one and emits their features; how long a symbol's history
    is makes no difference to its cost.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.state = VersionedState(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tail = self.state.read("tail", batch_id, TAIL_SCHEMA)
        newest = tail.groupBy("symbol").agg(F.max("ts").alias("__newest"))
        fresh = batch.select(*BAR_SCHEMA.fieldNames()).dropDuplicates(["symbol", "ts"])
        fresh = fresh.join(newest, "symbol", "left").where(
            F.col("__newest").isNull() | (F.col("ts") > F.col("__newest"))).drop("__newest")
        rows = self.state.write("merged", batch_id, resumed_feature_table(tail.unionByName(fresh, allowMissingColumns=True)))
        self.state.emit(batch_id, rows.where("is_new").select(*FEATURE_SCHEMA.fieldNames()))
        age = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("ts")))
        kept = rows.withColumn("__age", age).where(F.col("__age") <= WINDOW_BARS)
        self.state.write("tail", batch_id, kept.select(*TAIL_SCHEMA.fieldNames()))

    def result(self) -> DataFrame:
        return self.state.output(FEATURE_SCHEMA)


def stream_features(spark: SparkSession, bars_source: str, root: str) -> DataFrame:
    """Run the feature stream over closed-bar files at ``bars_source``.

    One batch of closed bars may be spread over several files, in no order of time.
    All new files are therefore taken together: read one by one, the bars of a later
    file would look older than those already processed and be left out.
    """
    stream = read_stream(spark, BAR_SCHEMA, bars_source)
    handler = StreamFeatures(spark, root)
    run_available(stream, handler, f"{root}/checkpoint")
    return handler.result()


# ---------------------------------------------------------------- ledger upserts

LEDGER_STATE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("coin_id", T.LongType()),
    T.StructField("buy_price", T.DoubleType()), T.StructField("sell_price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()), T.StructField("buy_timestamp", T.LongType()),
    T.StructField("sell_timestamp", T.LongType()), T.StructField("status", T.IntegerType()),
    T.StructField("ikey_ts", T.LongType()), T.StructField("ikey_wid", T.LongType()),
    T.StructField("ukey_ts", T.LongType()), T.StructField("ukey_wid", T.LongType()),
])
PENDING_UPDATES = T.StructType([
    T.StructField("write_id", T.LongType()), T.StructField("tx_id", T.LongType()),
    T.StructField("price", T.DoubleType()), T.StructField("ts", T.LongType()),
])


class LedgerUpserts:
    """Merges each micro-batch of write statements into the ledger snapshot.

    The ledger state remembers, per position, the key (ts, write_id) of the
    insert that created it (null for snapshot rows) and of the update that
    closed it.  An earlier insert replaces a later one; an update wins over the
    current one when its key is greater; an update of an unknown position, or
    one ordered before its insert, waits in the pending table.  Re-applying a
    write changes nothing, so repeated write ids and replayed batches are
    harmless, and the final ledger does not depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame):
        self.spark = spark
        self.state = VersionedState(spark, root)
        self.snapshot = snapshot

    def _initial(self) -> DataFrame:
        return self.snapshot.select(
            *LEDGER_COLUMNS, *[F.lit(None).cast("long").alias(c) for c in ("ikey_ts", "ikey_wid", "ukey_ts", "ukey_wid")])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ledger = self._initial() if batch_id == 0 else self.state.read("ledger", batch_id, LEDGER_STATE)
        pending = self.state.read("pending", batch_id, PENDING_UPDATES)
        writes = batch.withColumn("op", norm_token("op")).dropDuplicates(["write_id"])

        # Inserts: the earliest (ts, write_id) per id; an id from the snapshot is never replaced.
        ins = writes.where(F.col("op") == "insert").groupBy("tx_id").agg(
            F.min_by(F.struct("coin_id", "price", "quantity", "ts", "write_id"), F.struct("ts", "write_id")).alias("i"))
        cur = ledger.alias("l").join(ins.alias("n"), F.col("l.id") == F.col("n.tx_id"), "full")
        is_new = F.col("l.id").isNull()
        replace = F.col("l.ikey_ts").isNotNull() & F.col("n.tx_id").isNotNull() & (
            F.struct(F.col("n.i.ts"), F.col("n.i.write_id")) < F.struct(F.col("l.ikey_ts"), F.col("l.ikey_wid")))
        take = is_new | replace

        def pick(new, old):
            return F.when(take, new).otherwise(old)

        merged = cur.select(
            F.coalesce(F.col("l.id"), F.col("n.tx_id")).alias("id"),
            pick(F.col("n.i.coin_id"), F.col("l.coin_id")).alias("coin_id"),
            pick(F.col("n.i.price"), F.col("l.buy_price")).alias("buy_price"),
            F.col("l.sell_price").alias("sell_price"),
            pick(F.col("n.i.quantity"), F.col("l.quantity")).alias("quantity"),
            pick(F.col("n.i.ts"), F.col("l.buy_timestamp")).alias("buy_timestamp"),
            F.col("l.sell_timestamp").alias("sell_timestamp"),
            F.when(is_new, F.lit(1)).otherwise(F.col("l.status")).cast("int").alias("status"),
            pick(F.col("n.i.ts"), F.col("l.ikey_ts")).alias("ikey_ts"),
            pick(F.col("n.i.write_id"), F.col("l.ikey_wid")).alias("ikey_wid"),
            F.col("l.ukey_ts").alias("ukey_ts"), F.col("l.ukey_wid").alias("ukey_wid"))

        # Updates: batch updates plus those still waiting.
        upd = writes.where(F.col("op") == "update").select("write_id", "tx_id", "price", "ts").unionByName(pending)
        upd = upd.dropDuplicates(["write_id"])
        known = merged.select(F.col("id").alias("tx_id"), "ikey_ts", "ikey_wid")
        # Valid: the position exists and the update comes after its insert (if logged).
        valid = upd.join(known, "tx_id").where(
            F.col("ikey_ts").isNull()
            | (F.struct("ts", "write_id") > F.struct(F.col("ikey_ts"), F.col("ikey_wid")))).select(
            "write_id", "tx_id", "price", "ts")
        waiting = upd.join(valid.select("write_id"), "write_id", "left_anti")
        best = valid.groupBy("tx_id").agg(F.max_by(F.struct("price", "ts", "write_id"), F.struct("ts", "write_id")).alias("u"))
        m = merged.alias("m").join(best.alias("b"), F.col("m.id") == F.col("b.tx_id"), "left")
        wins = F.col("b.tx_id").isNotNull() & (
            F.col("m.ukey_ts").isNull()
            | (F.struct(F.col("b.u.ts"), F.col("b.u.write_id")) > F.struct(F.col("m.ukey_ts"), F.col("m.ukey_wid"))))
        out = m.select(
            "m.id", "m.coin_id", "m.buy_price",
            F.when(wins, F.col("b.u.price")).otherwise(F.col("m.sell_price")).alias("sell_price"),
            "m.quantity", "m.buy_timestamp",
            F.when(wins, F.col("b.u.ts")).otherwise(F.col("m.sell_timestamp")).alias("sell_timestamp"),
            F.when(wins, F.lit(0)).otherwise(F.col("m.status")).cast("int").alias("status"),
            "m.ikey_ts", "m.ikey_wid",
            F.when(wins, F.col("b.u.ts")).otherwise(F.col("m.ukey_ts")).alias("ukey_ts"),
            F.when(wins, F.col("b.u.write_id")).otherwise(F.col("m.ukey_wid")).alias("ukey_wid"))
        self.state.write("ledger", batch_id, out)
        self.state.write("pending", batch_id, waiting.select(*PENDING_UPDATES.fieldNames()))

    def ledger(self, last_batch: int) -> DataFrame:
        if last_batch < 0:
            return self.snapshot.select(*LEDGER_COLUMNS)
        return self.state.read("ledger", last_batch + 1, LEDGER_STATE).select(*LEDGER_COLUMNS)


def stream_ledger_upserts(spark: SparkSession, snapshot: DataFrame, writes_source: str, root: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Apply the write log at ``writes_source`` to ``snapshot`` as a stream; returns the ledger."""
    stream = read_stream(spark, LEDGER_WRITES, writes_source, files_per_batch)
    handler = LedgerUpserts(spark, root, snapshot)
    last = run_available(stream, handler, f"{root}/checkpoint")
    if last < 0:
        last = last_committed_batch(spark, f"{root}/checkpoint")
    return handler.ledger(last)


# ---------------------------------------------------------------- exit digest

EXIT_STATE = T.StructType([
    T.StructField("tx_id", T.LongType()), T.StructField("write_id", T.LongType()),
    T.StructField("price", T.DoubleType()), T.StructField("ts", T.LongType()),
    T.StructField("logged_at", T.TimestampType()), T.StructField("hour", T.TimestampType()),
])
BUY_STATE = T.StructType([
    T.StructField("tx_id", T.LongType()), T.StructField("buy_price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()), T.StructField("ts", T.LongType()), T.StructField("write_id", T.LongType()),
])
DIGEST_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("exits", T.LongType()),
    T.StructField("total_profit", T.DoubleType()), T.StructField("color", T.StringType()),
])
PROGRESS = T.StructType([T.StructField("seen", T.TimestampType())])


def digest_of(exits: DataFrame, buys: DataFrame) -> DataFrame:
    """Per hour: exit count, rounded total profit and colour."""
    j = exits.join(buys, "tx_id", "left")
    profit = (F.col("price") - F.col("buy_price")) * F.col("quantity")
    agg = j.groupBy("hour").agg(F.count(F.lit(1)).alias("exits"), F.sum(profit).alias("__p"))
    total = F.coalesce(round_half_up("__p", 2), F.lit(0.0))
    return agg.select("hour", "exits", total.alias("total_profit"),
                      F.when(total <= 0, F.lit("danger")).otherwise(F.lit("good")).alias("color"))


class ExitDigest:
    """Hourly digest of exits from the arriving write log.

    An exit is an update write; it is late when logged more than an hour after
    the end of its hour.  Each position counts its first on-time exit only.  An
    hour is emitted once the log has passed its end plus one hour; buy prices
    come from the snapshot or from the position's insert write.
    """

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame):
        self.state = VersionedState(spark, root)
        self.snapshot = snapshot

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        firsts = self.state.read("firsts", batch_id, EXIT_STATE)
        buys = self.state.read("buys", batch_id, BUY_STATE)
        seen = self.state.read("progress", batch_id, PROGRESS)
        writes = batch.withColumn("op", norm_token("op")).dropDuplicates(["write_id"])
        hour = floor_to_micros(F.timestamp_seconds("ts"), MICROS_PER_HOUR)
        fresh = writes.where(F.col("op") == "update").select(
            "tx_id", "write_id", "price", "ts", "logged_at", hour.alias("hour"))
        fresh = fresh.where(F.col("logged_at") <= F.col("hour") + F.make_dt_interval(hours=F.lit(2)))
        allx = firsts.unionByName(fresh)
        firsts = self.state.write("firsts", batch_id, allx.groupBy("tx_id").agg(
            F.min_by(F.struct("write_id", "price", "ts", "logged_at", "hour"),
                     F.struct("logged_at", "write_id")).alias("x")).select("tx_id", "x.*"))
        new_buys = writes.where(F.col("op") == "insert").select(
            "tx_id", F.col("price").alias("buy_price"), "quantity", "ts", "write_id")
        # An id may be inserted more than once, also in different batches; the first insert counts.
        first = F.min_by(F.struct("buy_price", "quantity", "ts", "write_id"), F.struct("ts", "write_id"))
        buys = self.state.write("buys", batch_id, buys.unionByName(new_buys).groupBy("tx_id").agg(
            first.alias("b")).select("tx_id", "b.*"))
        progress = self.state.write("progress", batch_id, seen.unionByName(
            batch.select(F.col("logged_at").alias("seen"))).agg(F.max("seen").alias("seen")))
        horizon = progress.select("seen").scalar()
        closes = F.col("hour") + F.make_dt_interval(hours=F.lit(2))
        # Hours that close in this batch: past the new horizon, not past the previous one.
        prev_horizon = seen.agg(F.max("seen")).scalar()
        newly = (closes < horizon) & F.coalesce(closes >= prev_horizon, F.lit(True))
        self.state.emit(batch_id, digest_of(firsts.where(newly), self._buys(buys)))

    def _buys(self, logged: DataFrame) -> DataFrame:
        snap = self.snapshot.select(F.col("id").alias("tx_id"), "buy_price", "quantity")
        return snap.unionByName(logged.select(*snap.columns).join(snap.select("tx_id"), "tx_id", "left_anti"))

    def result(self, last_batch: int) -> DataFrame:
        emitted = self.state.output(DIGEST_SCHEMA)
        if last_batch < 0:
            return emitted
        firsts = self.state.read("firsts", last_batch + 1, EXIT_STATE)
        seen = self.state.read("progress", last_batch + 1, PROGRESS).agg(F.max("seen")).scalar()
        still_open = ~(F.col("hour") + F.make_dt_interval(hours=F.lit(2)) < seen)
        buys = self._buys(self.state.read("buys", last_batch + 1, BUY_STATE))
        return emitted.unionByName(digest_of(firsts.where(still_open), buys))


def stream_exit_digest(spark: SparkSession, snapshot: DataFrame, writes_source: str, root: str,
                       files_per_batch: int | None = None) -> DataFrame:
    stream = read_stream(spark, LEDGER_WRITES, writes_source, files_per_batch)
    handler = ExitDigest(spark, root, snapshot)
    last = run_available(stream, handler, f"{root}/checkpoint")
    if last < 0:
        last = last_committed_batch(spark, f"{root}/checkpoint")
    return handler.result(last)


# ---------------------------------------------------------------- sensor alerts

ALERT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType()),
])


class SensorAlerts:
    """Hourly heat-probability alerts kept equal to the batch result as readings arrive.

    Readings may arrive in any order.  A reading changes only the smoothed
    values of the windows that contain it, so for every key touched by a batch
    the alerts are recomputed from the hour of its earliest new reading on,
    using the 19 readings before that hour as context (fewer means the key's
    start is in the context, so warm-up rows keep their true positions).  Older
    hours and untouched keys keep their alerts.
    """

    SMOOTH_ROWS = 20

    def __init__(self, spark: SparkSession, root: str, suffix: str = "heat_prob"):
        self.spark = spark
        self.state = VersionedState(spark, root)
        self.suffix = suffix

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        history = self.state.read("points", batch_id, ALERT_SCHEMA)
        alerts = self.state.read("alerts", batch_id, ALERT_SCHEMA)
        last_segment = F.element_at(F.split(F.col("key"), "/"), -1)
        fresh = series.clean_series(batch.select("key", "ts", "value").where(last_segment.startswith(self.suffix)))
        points = self.state.write("points", batch_id, series.clean_series(history.unionByName(fresh)))
        cuts = fresh.groupBy("key").agg(floor_to_micros(F.min("ts"), MICROS_PER_HOUR).alias("__cut"))
        touched = points.join(cuts, "key")
        context = (touched.where((F.col("ts") < F.col("__cut")) & F.col("value").isNotNull())
                   .withColumn("__r", F.row_number().over(
                       Window.partitionBy("key").orderBy(F.col("ts").desc(), F.col("value").desc())))
                   .where(F.col("__r") < self.SMOOTH_ROWS).drop("__r"))
        suffix_rows = touched.where(F.col("ts") >= F.col("__cut"))
        rows = context.unionByName(suffix_rows).drop("__cut")
        redo = series.smoothed_alerts(rows, self.suffix, "hourly").join(cuts, "key").where(
            F.col("ts") >= F.col("__cut")).select("key", "ts", "value")
        kept = alerts.join(cuts, "key", "left").where(
            F.col("__cut").isNull() | (F.col("ts") < F.col("__cut"))).select("key", "ts", "value")
        self.state.write("alerts", batch_id, kept.unionByName(redo))

    def result(self, last_batch: int) -> DataFrame:
        if last_batch < 0:
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        return self.state.read("alerts", last_batch + 1, ALERT_SCHEMA)


def stream_sensor_alerts(spark: SparkSession, source: str, root: str,
                         files_per_batch: int | None = None) -> DataFrame:
    stream = read_stream(spark, SERIES_POINTS, source, files_per_batch)
    handler = SensorAlerts(spark, root)
    last = run_available(stream, handler, f"{root}/checkpoint")
    if last < 0:
        last = last_committed_batch(spark, f"{root}/checkpoint")
    return handler.result(last)


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

# Features of the streamed closed bars: the feature formulas over those bars.
STREAM_FEATURES_SQL = "WITH " + CLOSED_BARS_CTE + FEATURE_TABLE_CTE[FEATURE_TABLE_CTE.index(",\nbb_base AS"):] + """
SELECT * FROM features"""

STREAM_EXIT_DIGEST_SQL = """
WITH writes AS (
  SELECT write_id, any_value(tx_id) AS tx_id, lower(trim(any_value(op))) AS op, any_value(price) AS price,
    any_value(quantity) AS quantity, any_value(ts) AS ts, timezone('UTC', any_value(logged_at)) AS logged_at
  FROM ledger_writes GROUP BY write_id
),
exits AS (
  SELECT * FROM (
    SELECT *, make_timestamp(ts // 3600 * 3600 * 1000000) AS hour,
      row_number() OVER (PARTITION BY tx_id ORDER BY logged_at, write_id) AS rk
    FROM writes WHERE op = 'update'
      AND logged_at <= make_timestamp(ts // 3600 * 3600 * 1000000) + INTERVAL 2 hour) WHERE rk = 1
),
logged_buys AS (
  SELECT tx_id, arg_min(price, (ts, write_id)) AS buy_price, arg_min(quantity, (ts, write_id)) AS quantity
  FROM writes WHERE op = 'insert' GROUP BY tx_id
),
buys AS (
  SELECT id AS tx_id, buy_price, quantity FROM transactions
  UNION ALL SELECT * FROM logged_buys WHERE tx_id NOT IN (SELECT id FROM transactions)
)
SELECT hour, count(*) AS exits,
  coalesce(floor(sum((e.price - b.buy_price) * b.quantity) * 100 + 0.5) / 100, 0) AS total_profit,
  CASE WHEN coalesce(floor(sum((e.price - b.buy_price) * b.quantity) * 100 + 0.5) / 100, 0) <= 0
    THEN 'danger' ELSE 'good' END AS color
FROM exits e LEFT JOIN buys b USING (tx_id) GROUP BY hour"""
