"""Offline builds: feature and signal tables, measurement exports, training sets, models.

Builds write below an output folder and can be rerun: a full build replaces the
table, a build of chosen symbols replaces only their partitions; training sets are partitioned by their parameters, so a rerun
replaces only its own parameter partition.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.plans import datasets, models


@F.pandas_udf(T.StringType())
def shortest_text(values: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back as the same double (Python's ``repr``).

    The JVM's double-to-text of this Java version is not always the shortest, so
    this one conversion runs in Python, on Arrow batches.
    """
    return values.map(lambda v: None if v is None or v != v else repr(float(v)))


def measurement_lines(table: DataFrame, fields: list[str], measurement: str, tag: str = "symbol") -> DataFrame:
    """Time-series line protocol: ``MEASUREMENT,symbol=S f1=v1,f2=v2 TIME``.

    Null fields are skipped (``concat_ws`` drops nulls); a row with no non-null
    field gives no line.  Doubles are written as the shortest text that reads
    back as the same double; other types as their text; TIME is epoch
    nanoseconds.
    """
    types = dict(table.dtypes)

    def text(f):
        return shortest_text(F.col(f)) if types[f] == "double" else F.col(f).cast("string")

    parts = [F.when(F.col(f).isNotNull(), F.concat(F.lit(f + "="), text(f))) for f in fields]
    field_text = F.concat_ws(",", *parts)
    nanos = (F.unix_micros("ts") * F.lit(1000)).cast("string")
    line = F.concat(F.lit(measurement + "," + tag + "="), F.col(tag), F.lit(" "), field_text, F.lit(" "), nanos)
    return table.where(field_text != "").select(tag, "ts", line.alias("line"))


def write_lines(lines: DataFrame, out_dir: str, symbols: list[str] | None = None) -> None:
    """Write measurement lines as text files, one folder per symbol (see ``write_by_symbol``)."""
    write_by_symbol(lines.select("symbol", "line"), out_dir, symbols, "text")


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Measurement lines read back with their symbol tag and time."""
    lines = spark.read.text(out_dir).withColumnRenamed("value", "line")
    symbol = F.regexp_extract("line", r"^[^,]*,symbol=([^ ]*) ", 1)
    nanos = F.regexp_extract("line", r" ([0-9]+)$", 1).cast("long")
    return lines.select(symbol.alias("symbol"), F.timestamp_micros(F.floor(nanos / 1000)).alias("ts"), "line")


def write_by_symbol(table: DataFrame, out_dir: str, symbols: list[str] | None = None, form: str = "parquet") -> str:
    """Write a table partitioned by symbol, in place of the one before.

    With ``symbols``, the ones ``table`` was built for, only their partitions are replaced;
    a symbol without rows keeps none.
    """
    mode = "static" if symbols is None else "dynamic"
    (table.write.format(form).mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("symbol").save(out_dir))
    if symbols is not None:
        found = {r.symbol for r in table.select("symbol").distinct().collect()}
        for symbol in sorted(set(symbols) - found):
            table.drop("symbol").limit(0).write.format(form).mode("overwrite").save(f"{out_dir}/symbol={symbol}")
    return out_dir


def write_once(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` and return it read back, for plans that use it several times."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_training_set(samples: DataFrame, stats: DataFrame, out_dir: str, window: int, threshold: float,
                       horizon: int) -> str:
    """Write samples partitioned by (window_size, threshold, horizon, split) and the statistics.

    Dynamic overwrite replaces only this parameter combination's partitions.
    The statistics are stored beside the samples, under the same parameters.
    """
    params = [F.lit(window).cast("int").alias("window_size"), F.lit(threshold).cast("double").alias("threshold"),
              F.lit(horizon).cast("int").alias("horizon")]
    (samples.select("*", *params).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_size", "threshold", "horizon", "split").parquet(f"{out_dir}/samples"))
    (stats.select("*", *params).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_size", "threshold", "horizon").parquet(f"{out_dir}/scaler"))
    return out_dir


PARAMS = [T.StructField("window_size", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
          T.StructField("horizon", T.IntegerType())]
SAMPLES_WRITTEN = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("label", T.IntegerType()), T.StructField("features", T.ArrayType(T.DoubleType())),
    *PARAMS, T.StructField("split", T.StringType())])
SCALER_WRITTEN = T.StructType([
    T.StructField("means", T.ArrayType(T.DoubleType())), T.StructField("stds", T.ArrayType(T.DoubleType())),
    T.StructField("train_rows", T.LongType()), *PARAMS])


def read_training_set(spark: SparkSession, out_dir: str, window: int, threshold: float, horizon: int) -> DataFrame:
    df = spark.read.schema(SAMPLES_WRITTEN).parquet(f"{out_dir}/samples")
    df = df.where((F.col("window_size") == window) & (F.col("threshold") == threshold)
                  & (F.col("horizon") == horizon))
    return df.select("symbol", "ts", F.col("label").cast("int"), "split", "features",
                     F.col("window_size").cast("int"), F.col("threshold").cast("double"),
                     F.col("horizon").cast("int"))


def read_scaler(spark: SparkSession, out_dir: str, window: int, threshold: float, horizon: int) -> DataFrame:
    df = spark.read.schema(SCALER_WRITTEN).parquet(f"{out_dir}/scaler")
    return df.where((F.col("window_size") == window) & (F.col("threshold") == threshold)
                    & (F.col("horizon") == horizon)).select("means", "stds")


BALANCINGS = ("none", "under", "over")
MODELS = ("forest", "boosted")


def balance(train: DataFrame, how: str, seed: int = 42) -> DataFrame:
    if how == "none":
        return train
    if how == "under":
        return datasets.undersample(train, seed)
    if how == "over":
        return datasets.oversample(train, seed).drop("draw")
    raise ValueError(how)


def estimator(kind: str):
    return models.random_forest() if kind == "forest" else models.boosted_trees()


def train_and_evaluate(scaled: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Fit each model on each balancing of the train rows and score the test rows.

    Saves every model, writes each confusion matrix and the metrics table, and
    returns the metrics.  Test rows are never balanced.  The train rows are
    persisted once and reused by all six fits.
    """
    spark = scaled.sparkSession
    train = scaled.where(F.col("split") == "train").persist()
    test = scaled.where(F.col("split") == "test").persist()
    rows = []
    try:
        for how in BALANCINGS:
            fit_rows = balance(train, how, seed)
            if fit_rows.isEmpty():
                # Nothing to learn from: every ratio is undefined and counts as 0.
                rows += [(kind, how, 0.0, 0.0, 0.0) for kind in MODELS]
                continue
            for kind in MODELS:
                model = models.fit(estimator(kind), fit_rows)
                models.save_model(model, f"{out_dir}/models/{kind}_{how}")
                pred = models.predict(model, test)
                matrix = models.confusion_matrix(pred)
                (matrix.withColumn("model", F.lit(kind)).withColumn("balancing", F.lit(how))
                 .write.mode("overwrite").parquet(f"{out_dir}/confusion/{kind}_{how}"))
                m = models.macro_metrics(matrix).first()
                rows.append((kind, how, float(m["f1"]), float(m["precision"]), float(m["recall"])))
    finally:
        train.unpersist()
        test.unpersist()
    metrics = spark.createDataFrame(rows, "model string, balancing string, f1 double, precision double, recall double")
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.schema(metrics.schema).parquet(f"{out_dir}/metrics")
