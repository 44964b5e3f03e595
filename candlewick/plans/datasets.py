"""Training data: labels, windows of feature rows, splits, scaling and class balancing.

A sample is the window of the 24 complete feature rows before a bar, flattened
to 456 doubles (oldest bar first, features in model order), labelled by that
bar's forward return.  Windows are built per symbol with a sliding
``collect_list``; the symbol's rows are its hourly bars, bounded by time.

Scaling statistics come from MLlib's ``Summarizer`` (one tree aggregation over
the vectors, never exploding them into rows).  The fitted statistics are two
vectors whose length is fixed by the window layout (24 x 19), so they are read
once on the driver and applied with ``zip_with`` against literal arrays.

Balancing never gathers a class into one task: rows to keep are those below a seeded
hash found from histograms, and draws are numbered with ``global_rank``.
"""

from __future__ import annotations

import functools
from collections import defaultdict

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.ranking import rank_within
from candlewick.operators.indicators import FEATURES
from candlewick.operators.signals import FLAGS_CTE
from candlewick.session import shared_dir

HISTOGRAM_BITS = 10
SAMPLE_COLUMNS = ["symbol", "ts", "label", "split", "features"]


def _forward_return(horizon: int) -> Column:
    ahead = F.lead("close", horizon).over(Window.partitionBy("symbol").orderBy("ts"))
    return F.try_divide(ahead - F.col("close"), F.col("close"))


def _label(ret: Column, threshold: float) -> Column:
    return F.when(ret > threshold, F.lit(1)).when(ret < -threshold, F.lit(-1)).otherwise(F.lit(0)).cast("int")


def forward_labels(bars: DataFrame, horizon: int = 3, threshold: float = 0.02, train: bool = False) -> DataFrame:
    """Label each bar 1 (buy), -1 (sell) or 0 by its return ``horizon`` rows ahead.

    With ``train`` the last ``horizon`` bars of each symbol (no future close) are
    dropped; otherwise they get label 0 and a null return.
    """
    df = bars.select("symbol", "ts", "close", _forward_return(horizon).alias("ret"))
    df = df.withColumn("label", _label(F.col("ret"), threshold))
    if train:
        df = df.where(F.col("ret").isNotNull())
    return df


def complete_feature_rows(features: DataFrame, horizon: int = 3, threshold: float = 0.02) -> DataFrame:
    """Feature rows with all 19 features and the return present, with the label.

    ``features`` has a row for every bar, so returns and labels come from its own closes.
    """
    labelled = features.withColumn("ret", _forward_return(horizon)).withColumn("label", _label(F.col("ret"), threshold))
    cond = F.col("ret").isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return labelled.where(cond).select("symbol", "ts", *FEATURES, "ret", "label")


def sliding_windows(rows: DataFrame, window: int = 24, include_current: bool = False) -> DataFrame:
    """Per symbol, the ``window`` complete rows before each row (or ending at it).

    Training windows (``include_current=False``) hold rows t-w..t-1 and take the
    label of row t; scoring windows end at row t itself.  Rows are adjacent
    even across time gaps.  Only rows with a full window are kept.
    """
    w = Window.partitionBy("symbol").orderBy("ts")
    frame = w.rowsBetween(-(window - 1), 0) if include_current else w.rowsBetween(-window, -1)
    vec = F.array(*[F.col(f) for f in FEATURES])
    # Counted by row number: a plan that needs no values then builds no windows.
    df = rows.withColumn("window", F.collect_list(vec).over(frame)).withColumn("__n", F.row_number().over(w))
    df = df.where(F.col("__n") >= (window if include_current else window + 1))
    cols = ["symbol", "ts"] + (["label"] if "label" in rows.columns else []) + ["window"]
    return df.select(*cols)


def flatten_windows(windows: DataFrame) -> DataFrame:
    """Window of w x 19 values to one vector, ``features[step * 19 + f]``."""
    return windows.withColumn("features", F.flatten("window")).drop("window")


def chronological_split(samples: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Per symbol, the last ``ceil(test_share * n)`` samples by time are test, the rest train."""
    w = Window.partitionBy("symbol").orderBy("ts")
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    rn = F.row_number().over(w)
    n_test = F.ceil(n * F.lit(test_share))
    split = F.when(rn > n - n_test, F.lit("test")).otherwise(F.lit("train"))
    return samples.withColumn("split", split).select(*SAMPLE_COLUMNS)


def training_samples(features: DataFrame, window: int = 24, threshold: float = 0.02,
                     horizon: int = 3, test_share: float = 0.2) -> DataFrame:
    """All unscaled labelled samples of all symbols with their split."""
    rows = complete_feature_rows(features, horizon, threshold)
    return chronological_split(flatten_windows(sliding_windows(rows, window)), test_share)


# ---------------------------------------------------------------- scaling


def fit_scaler(samples: DataFrame) -> DataFrame:
    """Mean and population deviation at each position over train rows (one row).

    A deviation of 0 is replaced by 1, so a constant position scales to 0.
    """
    train = samples.where(F.col("split") == "train").select(array_to_vector("features").alias("v"))
    if train.isEmpty():
        return samples.sparkSession.createDataFrame(
            [], "means array<double>, stds array<double>, train_rows bigint")
    summary = train.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("v")).alias("s"))
    n = F.col("s.count").cast("double")
    mean = vector_to_array(F.col("s.mean"))
    var = vector_to_array(F.col("s.variance"))
    pop_std = F.transform(var, lambda v: F.sqrt(F.greatest(v * (n - 1) / n, F.lit(0.0))))
    stds = F.transform(pop_std, lambda s: F.when(s == 0, F.lit(1.0)).otherwise(s))
    return summary.select(mean.alias("means"), stds.alias("stds"), F.col("s.count").alias("train_rows"))


def apply_scaler(samples: DataFrame, means: Column, stds: Column) -> DataFrame:
    """``features[j] = (x_j - means[j]) / stds[j]``; null where the deviation is 0 or null."""
    centred = F.zip_with("features", means, lambda x, m: x - m)
    scaled = F.zip_with(centred, stds, lambda x, s: F.when(s != 0, x / s))
    return samples.withColumn("features", scaled)


def standard_scale(samples: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Standardise every sample with statistics fitted on the pooled train rows."""
    stats = stats if stats is not None else fit_scaler(samples)
    row = stats.select("means", "stds").first()
    if row is None or row["means"] is None:
        return samples.where(F.lit(False))
    return apply_fixed_scale(samples, row["means"], row["stds"])


def apply_fixed_scale(samples: DataFrame, means, stds) -> DataFrame:
    """Standardise with supplied mean and deviation vectors (Python sequences)."""
    m = F.array(*[F.lit(float(x)) for x in means])
    s = F.array(*[F.lit(None).cast("double") if x is None else F.lit(float(x)) for x in stds])
    return apply_scaler(samples, m, s)


# ---------------------------------------------------------------- balancing


def _seeded_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("symbol"), F.col("ts"))


def _rank_in_label(keys: DataFrame, order) -> DataFrame:
    """0-based rank of rows within their label, without putting a label in one task."""
    return rank_within(keys, "label", order, out="__r").withColumn(
        "__in_label", F.col("__r") - 1).drop("__r")


def _hash_bounds(keys: DataFrame) -> list[tuple[int | None, int, int]]:
    """(label, bound, n): all rows of the label below ``bound`` and ``n`` at it make up the smallest label's count.

    ``keys`` holds (label, hash).  Each pass counts rows by ten more leading bits of the
    hash, and only inside the range that holds a label's last row, so a pass returns at
    most 1,024 counts a label and the number of passes grows with the logarithm of the rows.
    """
    bounds, ranges, least, shift = [], {}, None, 64 - HISTOGRAM_BITS
    inside = F.lit(True)
    while True:
        counts = defaultdict(dict)
        for label, part, n in keys.where(inside).groupBy("label", F.shiftright("hash", shift)).count().collect():
            counts[label][part] = n
        least = least or min((sum(c.values()) for c in counts.values()), default=0)
        ranges = {label: _range_of(parts, ranges[label][1] if ranges else least) for label, parts in counts.items()}
        for label, (part, left) in list(ranges.items()):
            if left == counts[label][part]:
                bounds.append((label, (part + 1) << shift, 0))
            elif shift == 0:
                bounds.append((label, part, left))
            else:
                continue
            del ranges[label]
        if not ranges:
            return bounds
        inside = functools.reduce(Column.__or__, [F.col("label").eqNullSafe(F.lit(label)) & (F.shiftright("hash", shift) == part)
                                                  for label, (part, _) in ranges.items()])
        shift = max(0, shift - HISTOGRAM_BITS)


def _range_of(parts: dict[int, int], wanted: int) -> tuple[int, int]:
    """The part that holds row number ``wanted``, and how many rows are wanted from it."""
    for part in sorted(parts):
        if wanted <= parts[part]:
            return part, wanted
        wanted -= parts[part]
    raise ValueError("fewer rows than wanted")


def undersample(train: DataFrame, seed: int = 42) -> DataFrame:
    """Exactly ``m`` rows of each present label, ``m`` the smallest label count.

    Those with the smallest seeded hashes are chosen: the same seed gives the same rows.
    The largest hash to keep comes from histograms, so rows are neither sorted nor joined.
    """
    shared_dir(train.sparkSession)
    own = _seeded_hash(seed)
    bounds = _hash_bounds(train.select("label", own.alias("hash")).checkpoint())
    if not bounds:
        return train
    of = lambda label, test: F.col("label").eqNullSafe(F.lit(label)) & test
    either = lambda tests: functools.reduce(Column.__or__, tests, F.lit(False))
    chosen = train.where(either(of(label, own < F.lit(bound)) if bound < 1 << 63 else of(label, F.lit(True)) for label, bound, _ in bounds))
    if not any(n for *_, n in bounds):
        return chosen
    # Only repeated rows share a hash, so few are left to choose from.
    place = F.row_number().over(Window.partitionBy("label").orderBy("symbol", "ts"))
    last = train.where(either(of(label, own == F.lit(bound)) for label, bound, n in bounds if n)).withColumn("__place", place)
    return chosen.unionByName(last.where(either(of(label, F.col("__place") <= n) for label, _, n in bounds if n)).drop("__place"))


def oversample(train: DataFrame, seed: int = 42) -> DataFrame:
    """Every row once (``draw`` 0) plus seeded draws with replacement up to ``M`` per label.

    Extra draws are numbered by ``spark.range``; the (at most three) label
    counts are read once on the driver, so each draw number maps to its label
    by a ``CASE`` over the labels' ranges, and to a row index by a seeded hash
    modulo the label's size.  Draws are joined to the indexed rows on
    (label, index).
    """
    spark = train.sparkSession
    counts = sorted((r["label"], r["count"]) for r in train.groupBy("label").count().collect())
    if not counts:
        return train.withColumn("draw", F.lit(0)).select(*SAMPLE_COLUMNS, "draw")
    top = max(c for _, c in counts)
    label_of, size_of, start = None, None, 0
    for label, count in counts:
        extra = top - count
        if extra == 0:
            continue
        inside = (F.col("id") >= start) & (F.col("id") < start + extra)
        label_of = (F.when(inside, F.lit(label)) if label_of is None else label_of.when(inside, F.lit(label)))
        size_of = (F.when(inside, F.lit(count)) if size_of is None else size_of.when(inside, F.lit(count)))
        start += extra
    base = train.withColumn("draw", F.lit(0))
    cols = SAMPLE_COLUMNS + ["draw"]
    if start == 0:
        return base.select(*cols)
    keys = train.select("symbol", "ts", "label")
    indexed = _rank_in_label(keys, [F.col("symbol"), F.col("ts")])
    draws = spark.range(0, start).select(
        label_of.cast("int").alias("label"), F.col("id").alias("__k"),
        F.pmod(F.xxhash64(F.lit(seed), label_of, F.col("id")), size_of).alias("__in_label"))
    picked = draws.join(indexed, ["label", "__in_label"]).select("symbol", "ts", "__k")
    copies = picked.withColumn("draw", F.row_number().over(
        Window.partitionBy("symbol", "ts").orderBy("__k")).cast("int")).drop("__k")
    extra_rows = train.join(copies, ["symbol", "ts"])
    return base.select(*cols).unionByName(extra_rows.select(*cols))


def class_distribution(samples: DataFrame) -> DataFrame:
    """Rows per split and label, plus each split's total with a null label."""
    return (samples.rollup("split", "label").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("split").isNotNull()).select("split", F.col("label").cast("int"), "rows"))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB)

LABELS_CTE = FLAGS_CTE + """,
labels AS (
  SELECT symbol, ts, close,
    (lead(close, 3) OVER (PARTITION BY symbol ORDER BY ts) - close) / nullif(close, 0) AS ret
  FROM hourly
),
labelled AS (
  SELECT *, CAST(CASE WHEN ret > 0.02 THEN 1 WHEN ret < -0.02 THEN -1 ELSE 0 END AS INTEGER) AS label FROM labels
),
complete AS (
  SELECT f.*, l.ret, l.label FROM features f JOIN labelled l USING (symbol, ts)
  WHERE l.ret IS NOT NULL AND """ + " AND ".join(f"f.{c} IS NOT NULL" for c in FEATURES) + """
),
samples AS (
  SELECT symbol, ts, label, CASE WHEN k > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM (
    SELECT *, rn - 24 AS k, count(*) FILTER (WHERE rn > 24) OVER (PARTITION BY symbol) AS n FROM (
      SELECT symbol, ts, label, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM complete))
  WHERE rn > 24
)"""

FORWARD_LABELS_SQL = "WITH " + LABELS_CTE + "\nSELECT symbol, ts, close, ret, label FROM labelled"
COMPLETE_FEATURE_ROWS_SQL = "WITH " + LABELS_CTE + "\nSELECT * FROM complete"
CLASS_DISTRIBUTION_SQL = "WITH " + LABELS_CTE + """
SELECT split, CAST(label AS INTEGER) AS label, count(*) AS "rows" FROM samples GROUP BY split, label
UNION ALL
SELECT split, CAST(NULL AS INTEGER), count(*) FROM samples GROUP BY split"""

_FEATURE_LIST = "[" + ", ".join(FEATURES) + "]"

WINDOWS_CTE = LABELS_CTE + """,
windowed AS (
  SELECT symbol, ts, label,
    list(""" + _FEATURE_LIST + """) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
      AS "window"
  FROM complete
),
full_windows AS (SELECT * FROM windowed WHERE len("window") = 24),
split_samples AS (
  SELECT symbol, ts, label,
    CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ts)
              > count(*) OVER (PARTITION BY symbol) - ceil(0.2 * count(*) OVER (PARTITION BY symbol))
         THEN 'test' ELSE 'train' END AS split,
    flatten("window") AS features
  FROM full_windows
)"""

SLIDING_WINDOWS_SQL = "WITH " + WINDOWS_CTE + '\nSELECT symbol, ts, label, "window" FROM full_windows'
FLATTEN_WINDOWS_SQL = "WITH " + WINDOWS_CTE + '\nSELECT symbol, ts, label, flatten("window") AS features FROM full_windows'
CHRONOLOGICAL_SPLIT_SQL = "WITH " + WINDOWS_CTE + "\nSELECT symbol, ts, label, split, features FROM split_samples"
TRAINING_SAMPLES_SQL = CHRONOLOGICAL_SPLIT_SQL
APPLY_FIXED_SCALE_SQL = CHRONOLOGICAL_SPLIT_SQL

STANDARD_SCALE_SQL = "WITH " + WINDOWS_CTE + """,
cells AS (
  SELECT symbol, ts, split, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM split_samples
),
position_stats AS (
  SELECT j, avg(x) AS m, CASE WHEN stddev_pop(x) = 0 THEN 1 ELSE stddev_pop(x) END AS s
  FROM cells WHERE split = 'train' GROUP BY j
),
scaled AS (
  SELECT c.symbol, c.ts, list((c.x - p.m) / p.s ORDER BY c.j) AS features
  FROM cells c JOIN position_stats p USING (j) GROUP BY c.symbol, c.ts
)
SELECT s.symbol, s.ts, s.label, s.split, sc.features FROM split_samples s JOIN scaled sc USING (symbol, ts)"""
