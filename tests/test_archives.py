"""Candle CSV files and zip archives read back exactly (files written by the test)."""

import datetime
import io
import os
import zipfile

from candlewick import jobs
from candlewick.sources.archives import read_candle_archives, read_candle_csv
from candlewick.sources.candles import compact_candles

ROWS = [
    (1714521600000, 10.0, 11.0, 9.5, 10.5, 3.0, 1714521899999, 31.5, 7, 1.5, 15.75, 0.0),
    (1714521900000, 10.5, 10.9, 10.1, 10.2, 1.0, 1714522199999, 10.2, 3, 0.5, 5.1, 0.0),
    (1714522200000, 10.2, 10.4, 10.0, 10.3, 0.0, 1714522499999, 0.0, 0, 0.0, 0.0, 0.0),
]


def _csv_text(rows):
    return "".join(",".join(str(v) for v in r) + "\n" for r in rows)


def test_csv_files_round_trip(spark, scratch):
    folder = os.path.join(scratch, "kline_data", "ABCUSDT", "5m")
    os.makedirs(folder)
    with open(os.path.join(folder, "ABCUSDT-5m-2024-05.csv"), "w") as fh:
        fh.write(_csv_text(ROWS))
    got = read_candle_csv(spark, os.path.join(scratch, "kline_data", "*", "5m", "*.csv")).orderBy("open_time").collect()
    assert [(r.symbol, r.interval) for r in got] == [("ABCUSDT", "5m")] * 3
    assert [tuple(r[2:14]) for r in got] == ROWS
    assert all(r.source_file.endswith("ABCUSDT-5m-2024-05.csv") and r.received_at is not None for r in got)


def test_zip_archives_round_trip_and_compact(spark, scratch):
    for sym, rows in (("ABCUSDT", ROWS), ("XYZUSDT", ROWS[:1])):
        folder = os.path.join(scratch, "kline_data", sym, "5m")
        os.makedirs(folder)
        with zipfile.ZipFile(os.path.join(folder, f"{sym}-5m-2024-05.zip"), "w") as z:
            z.writestr(f"{sym}-5m-2024-05.csv", _csv_text(rows))
    got = read_candle_archives(spark, os.path.join(scratch, "kline_data", "*", "5m", "*.zip"))
    rows = sorted((r.symbol, *r[2:14]) for r in got.collect())
    assert rows == sorted([("ABCUSDT", *r) for r in ROWS] + [("XYZUSDT", *ROWS[0])])
    clean, quarantine = compact_candles(got)
    assert clean.count() == 4 and quarantine.count() == 0


def test_broken_archives_and_cells_go_to_quarantine(spark, scratch):
    # Deliberately damaged files, made up for this test.
    def put(name, text, cut=None):
        with zipfile.ZipFile(os.path.join(scratch, f"{name}.zip"), "w") as z:
            z.writestr(f"{name}.csv", text)
        if cut:
            with open(os.path.join(scratch, f"{name}.zip"), "r+b") as fh:
                fh.truncate(cut)

    put("GOODUSDT-5m-2024-05", _csv_text(ROWS))
    put("CUTUSDT-5m-2024-05", _csv_text(ROWS), cut=60)
    put("TEXTUSDT-5m-2024-05", _csv_text(ROWS[:2]) + "open_time,open\n")
    put("NONEUSDT-5m-2024-05", "")
    clean, quarantine = compact_candles(read_candle_archives(spark, scratch))
    assert {r.symbol: r["count"] for r in clean.groupBy("symbol").count().collect()} == {"GOODUSDT": 3, "TEXTUSDT": 2}
    assert sorted(r.symbol for r in quarantine.collect()) == ["CUTUSDT", "TEXTUSDT"]


def test_a_folder_of_csv_and_zip_files_becomes_the_candle_table(spark, scratch):
    source = os.path.join(scratch, "kline_data")
    os.makedirs(os.path.join(source, "ABCUSDT", "ABCUSDT-5m-2024-05.csv"))
    for part, rows in enumerate((ROWS[:2], ROWS[1:])):  # a file in two parts that share a row
        with open(os.path.join(source, "ABCUSDT", "ABCUSDT-5m-2024-05.csv", f"part-{part}.csv"), "w") as fh:
            fh.write(_csv_text(rows))
    os.makedirs(os.path.join(source, "XYZUSDT"))
    with zipfile.ZipFile(os.path.join(source, "XYZUSDT", "XYZUSDT-1h-2024-05.zip"), "w") as z:
        z.writestr("XYZUSDT-1h-2024-05.csv", _csv_text(ROWS[:1]))
    got = jobs.import_candle_files(spark, source, out_dir=os.path.join(scratch, "out")).collect()
    assert sorted((r.symbol, r.interval, r.open_time, r.close) for r in got) == sorted(
        [("ABCUSDT", "5m", r[0], r[4]) for r in ROWS] + [("XYZUSDT", "1h", ROWS[0][0], ROWS[0][4])])


def test_landed_archives_become_the_candle_table(spark, scratch):
    """Archives made up for the test: a corrected month, a broken later download, cut and blank lines."""
    def packed(text):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("month.csv", text)
        return out.getvalue()

    path = "kline_data/ABCUSDT/5m/ABCUSDT-5m-2024-05.zip"
    corrected = [(*r[:4], 10.25, *r[5:]) for r in ROWS[:2]]
    odd = _csv_text(corrected) + "\n1714522200000,10.2,10.4\n" + _csv_text([("x", *ROWS[2][1:]), (*ROWS[2][:4], "", *ROWS[2][5:])])
    day = lambda n: datetime.datetime(2024, 6, n, tzinfo=datetime.timezone.utc)
    rows = [(1, path, day(1), packed(_csv_text(ROWS))), (2, path, day(2), packed(odd)), (3, path, day(3), packed(odd)[:60])]
    spark.createDataFrame(rows, "archive_id long, path string, landed_at timestamp, content binary").write.parquet(f"{scratch}/candle_archives.parquet")
    for _ in range(2):
        got = jobs.import_candle_archives(spark, scratch, f"{scratch}/out").orderBy("open_time").collect()
        assert [(r.symbol, r.interval, r.open_time, r.close, r.source_file) for r in got] == [("ABCUSDT", "5m", r[0], 10.25, path) for r in corrected]
    reasons = lambda name: sorted(r.reason for r in spark.read.parquet(f"{scratch}/out/{name}").collect())
    assert reasons("quarantine_lines") == ["field_count", "invalid_time"]
    assert reasons("quarantine") == ["missing_price"]
    assert [r.archive_id for r in spark.read.parquet(f"{scratch}/out/quarantine_archives").collect()] == [3]
