"""The stored candle table: merging new months and reading chosen symbols (candles made up for the test)."""

import datetime as dt
import os

from candlewick import jobs
from candlewick.sources import candles as candle_src
from helpers import T0, candle_rows

MS = 300_000
DAY = 86_400_000
START = int(T0.timestamp() * 1000)


def _rows(symbol, first_day, close, landed, n=30):
    return [(symbol, "5m", START + first_day * DAY + i * MS, close + i, 1.0, T0 + dt.timedelta(days=landed)) for i in range(n)]


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merging_equals_a_rebuild_and_leaves_other_months_alone(spark, scratch):
    old = _rows("AAAUSDT", 0, 1.0, 1) + _rows("AAAUSDT", 40, 2.0, 50) + _rows("BBBUSDT", 0, 3.0, 1)
    # A revision, an older version that loses, new bars, a new symbol, and an invalid row.
    new = (_rows("AAAUSDT", 40, 9.0, 60, n=10) + _rows("AAAUSDT", 40, 7.0, 20, n=20) + _rows("AAAUSDT", 41, 5.0, 60)
           + _rows("CCCUSDT", 0, 4.0, 60) + [("BBBUSDT", "5m", START, None, 1.0, T0 + dt.timedelta(days=60))])
    path = candle_src.write_compacted(*candle_src.compact_candles(candle_rows(spark, old)), scratch)
    before = _files(path)
    assert candle_src.merge_compacted(candle_rows(spark, new), path).count() == 1
    after = _files(path)
    rebuilt = sorted(map(tuple, candle_src.compact_candles(candle_rows(spark, old + new))[0].collect()), key=str)
    assert sorted(map(tuple, candle_src.read_compacted(spark, path).collect()), key=str) == rebuilt
    touched = "symbol=AAAUSDT/interval=5m/month=2024-02"
    assert {f for f in before if touched not in f} == {f for f in before if after.get(f) == before[f]}
    candle_src.merge_compacted(candle_rows(spark, new), path)
    assert sorted(map(tuple, candle_src.read_compacted(spark, path).collect()), key=str) == rebuilt


def test_features_of_chosen_symbols_read_their_files_only(spark, scratch):
    rows = [r for k, s in enumerate(("AAAUSDT", "BBBUSDT", "CCCUSDT")) for r in _rows(s, 0, 1.0 + k, 1, n=900)]
    path = candle_src.write_compacted(*candle_src.compact_candles(candle_rows(spark, rows)), scratch)
    features = jobs.stored_features(spark, scratch, ["BBBUSDT"])
    assert features.count() == 75 and {r.symbol for r in features.select("symbol").distinct().collect()} == {"BBBUSDT"}
    plan = features._jdf.queryExecution().toString()
    pruned = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "= BBBUSDT" in pruned and "= 5m" in pruned
    read = candle_src.read_compacted(spark, path, ["BBBUSDT"], "5m", T0 + dt.timedelta(days=40))
    assert read.isEmpty()


def test_a_folder_of_unpacked_files_is_merged(spark, scratch):
    candle_src.write_compacted(*candle_src.compact_candles(candle_rows(spark, _rows("AAAUSDT", 0, 1.0, 1))), scratch)
    folder = f"{scratch}/new/kline_data/AAAUSDT/5m"
    os.makedirs(folder)
    line = f"{START},5,6,4,5.5,2,{START + MS - 1},11,3,1,5.5,0"
    with open(f"{folder}/AAAUSDT-5m-2024-01.csv", "w") as f:
        f.write(f"{line}\r\n\n{line[:40]}\n")
    with open(f"{folder}/AAAUSDT-5m-2024-02.zip", "wb") as f:
        f.write(b"PK broken")
    name = "kline_data/AAAUSDT/5m/AAAUSDT-5m-2024-01.zip"
    landings = spark.createDataFrame([(name, T0 + dt.timedelta(days=9))], "path string, landed_at timestamp")
    rows = jobs.update_candle_store(spark, scratch, f"{scratch}/new", landings).orderBy("open_time").collect()
    assert len(rows) == 30 and (rows[0].close, rows[0].source_file, rows[1].close) == (5.5, name, 2.0)
    assert [r.reason for r in spark.read.parquet(f"{scratch}/quarantine_lines").collect()] == ["field_count"]
    assert spark.read.parquet(f"{scratch}/quarantine_files").count() == 1
