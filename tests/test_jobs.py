"""Jobs that train, score and rebuild, on the small tables."""

from pyspark.sql import functions as F

from candlewick import jobs
from helpers import T0, candle_rows, hours


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rebuilding_chosen_symbols_leaves_the_others(spark, small_dir, scratch):
    full = jobs.build_feature_tables(spark, small_dir, out_dir=scratch)
    before = _rows(full)
    symbol = full.select("symbol").first()[0]
    lines = f"{scratch}/measurements"
    count = spark.read.text(lines).count()
    # No candle has this interval, so the chosen symbol is left without rows.
    emptied = jobs.build_feature_tables(spark, small_dir, interval="none", out_dir=scratch, symbols=[symbol])
    assert _rows(emptied) == [r for r in before if r[0] != symbol]
    assert spark.read.text(lines).count() < count
    assert _rows(jobs.build_feature_tables(spark, small_dir, out_dir=scratch, symbols=[symbol])) == before
    assert spark.read.text(lines).count() == count


def test_scoring_reuses_its_model_and_repeats_its_classes(spark, data_root, scratch):
    source = f"{data_root}/sf0.01"
    first = _rows(jobs.score_windows(spark, source, out_dir=scratch))
    models = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(scratch)
    written = models.agg(F.max("modificationTime")).first()[0]
    assert _rows(jobs.score_windows(spark, source, out_dir=scratch)) == first
    assert models.agg(F.max("modificationTime")).first()[0] == written
    assert first and {r[2] for r in first} <= {-1, 0, 1}


def test_windows_of_small_tables_are_built_by_several_tasks(spark, scratch):
    start = int(T0.timestamp() * 1000)
    rows = [(f"{c * 3}USDT", "5m", start + i * 3_600_000, 10.0 + i % 7, 1.0, T0 + hours(200)) for c in "ABCDEFGH" for i in range(130)]
    candle_rows(spark, rows).write.parquet(f"{scratch}/candles.parquet")
    tasks = jobs.training_samples(spark, scratch).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 8 * 8


def test_live_windows_are_scored_by_several_tasks(spark, data_root, scratch, monkeypatch):
    given = []

    def score(bars, *_):
        given.append(bars)
        return spark.createDataFrame([], "symbol string, ts timestamp, class int")

    monkeypatch.setattr(jobs, "_offline_model", lambda *_: ("model", {"means": [], "stds": []}))
    monkeypatch.setattr(jobs.live, "score_bars", score)
    jobs.hourly_trade_cycle(spark, f"{data_root}/sf0.1", out_dir=scratch)
    assert given[0].groupBy(F.spark_partition_id()).count().count() > 2


def test_boosted_trees_predict_every_test_sample(spark, data_root, scratch):
    source = f"{data_root}/sf0.01"
    got = jobs.train_boosted_trees(spark, source, out_dir=scratch)
    want = jobs.training_samples(spark, source).where("split = 'test'").select("symbol", "ts", "label")
    assert _rows(got.select("symbol", "ts", "label")) == _rows(want) != []
    assert got.where("prediction is null or prediction not in (-1, 0, 1)").isEmpty()


def test_macd_flags_on_recursive_means(spark, small_dir):
    got = {(r.symbol, r.ts): (r.buy, r.sell) for r in jobs.signal_macd(spark, small_dir, recursive=True).collect()}
    before = {}
    for r in jobs.macd_recursive(spark, small_dir).orderBy("symbol", "ts").collect():
        gap, last = r.macd - r.macd_signal, before.get(r.symbol)
        assert got[r.symbol, r.ts] == (last is not None and gap > 0 > last, last is not None and gap < 0 < last)
        before[r.symbol] = gap
    assert got
