"""Training samples, scaling, balancing and metric goldens."""

import math
import re

from candlewick.operators.indicators import FEATURES, feature_table
from candlewick.plans import datasets
from helpers import bars_frame, column


def test_forward_labels_small_case(spark):
    df = bars_frame(spark, [100, 1, 1, 102, 1, 1, 103])
    assert column(datasets.forward_labels(df), "label")[:1] == [0]
    for ahead, want in [(102, 0), (103, 1), (97, -1)]:
        lab = datasets.forward_labels(bars_frame(spark, [100, 1, 1, ahead]), train=True)
        assert column(lab, "label") == [want]


def test_windows_exclude_the_labelled_row(spark):
    rows = spark.createDataFrame(
        [("S", i, *[float(i)] * len(FEATURES), 0.0, i % 3 - 1) for i in range(1, 27)],
        "symbol string, ts long, " + ", ".join(f"{f} double" for f in FEATURES) + ", ret double, label int")
    w = datasets.sliding_windows(rows, 24).orderBy("ts").collect()
    assert [r.ts for r in w] == [25, 26]
    assert w[0].window[0][0] == 1.0 and w[0].window[-1][0] == 24.0 and w[0].label == 25 % 3 - 1
    flat = datasets.flatten_windows(datasets.sliding_windows(rows, 24)).orderBy("ts").first()
    assert len(flat.features) == 24 * 19 and flat.features[19] == 2.0


def test_222_bars_give_100_samples_split_80_20(spark):
    closes = [100 + 5 * math.sin(i / 3) + (i % 7) for i in range(222)]
    bars = bars_frame(spark, closes)
    samples = datasets.training_samples(feature_table(bars))
    counts = {r.split: r["count"] for r in samples.groupBy("split").count().collect()}
    assert counts == {"train": 80, "test": 20}


def test_standard_scale_uses_population_std(spark):
    s = spark.createDataFrame([("S", 1, 0, "train", [0.0, 5.0]), ("S", 2, 0, "train", [1.0, 5.0]),
                               ("S", 3, 0, "train", [2.0, 5.0]), ("S", 4, 0, "test", [4.0, 5.0])],
                              "symbol string, ts long, label int, split string, features array<double>")
    stats = datasets.fit_scaler(s).first()
    assert math.isclose(stats.stds[0], 0.816496580927726) and stats.stds[1] == 1.0
    scaled = {r.ts: r.features for r in datasets.standard_scale(s).collect()}
    assert scaled[2] == [0.0, 0.0] and math.isclose(scaled[4][0], 3.0 / 0.816496580927726)


def _train(spark):
    rows = [("S", i, lab, "train", [float(i)]) for i, lab in
            enumerate([0] * 30 + [1] * 7 + [-1] * 4)]
    return spark.createDataFrame(rows, "symbol string, ts long, label int, split string, features array<double>")


def test_undersample_is_exact_and_reproducible(spark):
    train = _train(spark)
    a = datasets.undersample(train, 42)
    counts = {r.label: r["count"] for r in a.groupBy("label").count().collect()}
    assert counts == {0: 4, 1: 4, -1: 4}
    assert sorted(r.ts for r in a.collect()) == sorted(r.ts for r in datasets.undersample(train, 42).collect())


def test_undersample_takes_the_smallest_hashes_without_a_sort(spark):
    sizes = {0: 3000, 1: 1200, -1: 701}
    rows = [("S", i, label, "train", []) for label, n in sizes.items() for i in range(n)]
    train = spark.createDataFrame(rows, "symbol string, ts long, label int, split string, features array<double>")
    hashes = dict(train.where("label = 0").selectExpr("ts", "xxhash64(5, symbol, ts)").collect())
    chosen = datasets.undersample(train, 5)
    for label, n in sizes.items():
        own = sorted(range(n), key=hashes.get)[:701]
        assert sorted(r.ts for r in chosen.where(f"label = {label}").collect()) == sorted(own)
    assert not {"Sort", "Exchange", "Join"} & set(re.findall("[A-Z][a-z]+", chosen._jdf.queryExecution().toString()))


def test_undersample_of_repeated_rows_and_of_none(spark):
    rows = [("S", 1, 0, "train", [])] * 9 + [("S", i, 1, "train", []) for i in range(4)]
    train = spark.createDataFrame(rows, "symbol string, ts long, label int, split string, features array<double>")
    assert {r.label: r["count"] for r in datasets.undersample(train).groupBy("label").count().collect()} == {0: 4, 1: 4}
    assert datasets.undersample(train.limit(0)).count() == 0


def test_oversample_keeps_every_row_and_balances(spark):
    train = _train(spark)
    o = datasets.oversample(train, 1)
    counts = {r.label: r["count"] for r in o.groupBy("label").count().collect()}
    assert counts == {0: 30, 1: 30, -1: 30}
    assert o.where("draw = 0").count() == 41
    assert o.select("symbol", "ts", "draw").distinct().count() == 90


GOLDENS = [
    ([[219, 17533, 109], [257, 303696, 165], [156, 18597, 97]], (0.326, 0.501, 0.339)),
    ([[4792, 8877, 4192], [25946, 253488, 24684], [4767, 9180, 4903]], (0.416, 0.405, 0.454)),
    ([[4825, 8895, 4141], [25321, 254908, 23889], [4809, 9292, 4749]], (0.417, 0.405, 0.453)),
]
