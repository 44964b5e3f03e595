"""The live decision cycle: recent klines to scored windows to order intents.

Each hour the desk fetches the recent bars of every symbol.  The cycle keeps the
closed bars of the landed responses (one row per symbol and open time, from the
latest response), computes the features, builds the window ending at each bar
(the bar and the 23 complete rows before it), scales it with the stored
training statistics, scores it with the stored model, and runs the decision
cycle with the predicted classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.indicators import FEATURES, feature_table
from candlewick.plans import datasets, models


def closed_payload_bars(payload_bars: DataFrame, interval: str = "1h") -> DataFrame:
    """Closed bars of one interval, one per (symbol, ts), from the latest response."""
    rows = payload_bars.where(F.col("is_closed") & (F.col("interval") == interval))
    latest = rows.groupBy("symbol", "ts").agg(
        F.max_by(F.struct("close", "volume"), F.col("request_id")).alias("b"))
    return latest.select("symbol", "ts", F.col("b.close").alias("close"),
                         F.coalesce(F.col("b.volume"), F.lit(0.0)).alias("volume")).where(F.col("close").isNotNull())


def score_bars(bars: DataFrame, model, means, stds, window: int = 24) -> DataFrame:
    """Predicted class of every bar that ends a full window of complete feature rows."""
    feats = feature_table(bars)
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    rows = feats.where(cond)
    live = datasets.flatten_windows(datasets.sliding_windows(rows, window, include_current=True))
    scaled = datasets.apply_fixed_scale(live, means, stds)
    return models.predict(model, scaled).select("symbol", "ts", F.col("prediction").alias("class"))
