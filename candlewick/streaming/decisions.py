"""Streamed decision cycle: score closed bars as their features arrive, emit intents.

Input is the stream of feature rows (``stream_features`` output).  For each
micro-batch the new rows are scored with the saved model: the window of a bar is
the bar and the 23 complete feature rows before it, taken from the rows already
processed for its symbol (at most 23 per symbol are read back).

Hours are decided in order, each once, on the ledger that earlier intents leave (see
``plans.carried``).  The latest hour waits until a bar of a later one arrives, since the
next batch may hold more of its bars.  So the intents don't depend on how batches are
cut, as long as bars arrive hour by hour; a bar of an hour decided before comes too late.
Intents are written to the batch's output partition, so a replayed batch replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.indicators import FEATURES
from candlewick.plans import carried, datasets, models
from candlewick.streaming.common import VersionedState, last_committed_batch, read_stream, run_available
from candlewick.streaming.stateful import FEATURE_SCHEMA

INTENT_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("id", T.LongType()), T.StructField("quantity", T.DoubleType()),
    T.StructField("price", T.DoubleType()), T.StructField("reason", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
])


CLASS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()), T.StructField("class", T.IntegerType()),
])


class StreamDecisions:
    """``foreachBatch`` handler of the streamed decision cycle."""

    def __init__(self, spark: SparkSession, root: str, model, means, stds, context: dict, window: int = 24):
        self.spark = spark
        self.state = VersionedState(spark, root)
        self.model, self.means, self.stds = model, means, stds
        self.context = context
        self.window = window
        self.last: int | None = None

    def _scored(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """(symbol, ts, class) of the batch's bars that end a full window."""
        history = self.state.read("complete", batch_id, FEATURE_SCHEMA)
        cond = F.lit(True)
        for f in FEATURES:
            cond = cond & F.col(f).isNotNull()
        fresh = batch.select(*FEATURE_SCHEMA.fieldNames()).where(cond)
        # The last window-1 complete rows per symbol are all a new window needs.
        keep = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
        tail = history.withColumn("__r", F.row_number().over(keep)).where(
            F.col("__r") < self.window).drop("__r")
        rows = self.state.write("complete", batch_id, tail.unionByName(fresh).dropDuplicates(["symbol", "ts"]))
        windows = datasets.sliding_windows(rows, self.window, include_current=True).join(
            fresh.select("symbol", "ts"), ["symbol", "ts"], "left_semi")
        if self.model is None:
            return self.spark.createDataFrame([], CLASS_SCHEMA)
        scaled = datasets.apply_fixed_scale(datasets.flatten_windows(windows), self.means, self.stds)
        return models.predict(self.model, scaled).select("symbol", "ts", F.col("prediction").cast("int").alias("class"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        waiting = self.state.read("waiting", batch_id, CLASS_SCHEMA)
        classes = self.state.write("classes", batch_id, waiting.unionByName(self._scored(batch, batch_id)))
        newest = classes.agg(F.max("ts")).first()[0]
        decided = self._decided(batch_id, classes.where(F.col("ts") < F.lit(newest)))
        decided = self.state.write("decided", batch_id, decided)
        self.state.write("waiting", batch_id, classes.where(F.col("ts") == F.lit(newest)))
        self.state.emit(batch_id, decided.where("record = 'intent'").select(*INTENT_SCHEMA.fieldNames()))

    def _decided(self, batch_id: int, classes: DataFrame) -> DataFrame:
        """Intents for the hours of ``classes`` and what they leave, following all batches before ``batch_id``."""
        schema = T.StructType([T.StructField("record", T.StringType()), *INTENT_SCHEMA])
        before = self.state.read("decided", batch_id, schema)
        emitted = self.state.output(INTENT_SCHEMA, before=batch_id)
        passed = emitted.agg(F.max("as_of")).first()[0]
        if passed is not None:
            classes = classes.where(F.col("ts") >= F.lit(passed))
        c = self.context
        return carried.carried_decisions(
            c["positions"], c["coins"], classes, c["lots"], c["quotes"], c["config"], c["balances"], c["account_id"],
            emitted.where("id is not null").select("id"), before)

    def result(self) -> DataFrame:
        """All intents so far, with those of the hour that still waits, which aren't written."""
        if self.last is None:
            return self.state.output(INTENT_SCHEMA)
        waiting = self._decided(self.last + 1, self.state.read("waiting", self.last + 1, CLASS_SCHEMA))
        return self.state.output(INTENT_SCHEMA).unionByName(waiting.where("record = 'intent'").select(*INTENT_SCHEMA.fieldNames()))


def stream_decisions(spark: SparkSession, features_source: str, root: str, model, means, stds,
                     context: dict, files_per_batch: int | None = None) -> DataFrame:
    """Run the decision stream over feature files at ``features_source``."""
    stream = read_stream(spark, FEATURE_SCHEMA, features_source, files_per_batch)
    handler = StreamDecisions(spark, root, model, means, stds, context)
    run_available(stream, handler, f"{root}/checkpoint")
    last = last_committed_batch(spark, f"{root}/checkpoint")
    handler.last = last if last >= 0 else None
    return handler.result()
