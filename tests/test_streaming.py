"""Streams over several files and a restart give the batch result, emitting nothing twice."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from candlewick.plans import ledger
from candlewick.sources.tables import CANDLES, LEDGER_WRITES, TRANSACTIONS
from candlewick.streaming.bars import bars_of, first_landed, on_time_candles, stream_closed_bars
from candlewick.streaming.stateful import stream_ledger_upserts

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 2, 1, tzinfo=UTC)


def _candles(n_hours, seed):
    rng = random.Random(seed)
    rows = []
    base = int(T0.timestamp() * 1000)
    for m in range(n_hours * 60):
        ot = base + m * 60_000
        landed = T0 + dt.timedelta(milliseconds=m * 60_000 + 61_000 + rng.choice([0, 0, 0, 600_000, 4_000_000]))
        c = 100.0 + rng.uniform(-1, 1)
        rows.append(("S", "1m", ot, c, c, c, c, rng.uniform(0, 2), ot + 59_999, 0.0, 1, 0.0, 0.0, 0.0, "f", landed))
        if m % 17 == 0:  # a repeated landing, later, with another close
            rows.append(("S", "1m", ot, c, c, c, c + 1, 1.0, ot + 59_999, 0.0, 1, 0.0, 0.0, 0.0, "f",
                         landed + dt.timedelta(seconds=30)))
    rows.sort(key=lambda r: r[-1])
    return rows


def _write_parts(spark, rows, schema, folder, parts, start=0):
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{start + i:03d}")


def test_closed_bars_over_batches_and_restart(spark, scratch):
    rows = _candles(6, 1)
    src = f"{scratch}/landing"
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    _write_parts(spark, first, CANDLES, src, 3)
    root = f"{scratch}/stream"
    stream_closed_bars(spark, f"{src}/*", root, files_per_batch=1)
    _write_parts(spark, second, CANDLES, src, 2, start=3)
    got = stream_closed_bars(spark, f"{src}/*", root, files_per_batch=1)
    want = bars_of(first_landed(on_time_candles(spark.createDataFrame(rows, CANDLES))))
    assert got.count() == want.count() == got.select("symbol", "ts").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_closed_bars_from_files_out_of_landing_order(spark, scratch):
    rows = _candles(8, 2)
    want = bars_of(first_landed(on_time_candles(spark.createDataFrame(rows, CANDLES))))
    for i, part in enumerate((3, 0, 2, 1)):  # the last rows to land come in the first file
        _write_parts(spark, rows[part * len(rows) // 4:(part + 1) * len(rows) // 4], CANDLES, f"{scratch}/landing", 1, start=i)
    together = stream_closed_bars(spark, f"{scratch}/landing/*", f"{scratch}/together")
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, want.collect()))
    single = stream_closed_bars(spark, f"{scratch}/landing/*", f"{scratch}/single", files_per_batch=1)
    assert single.count() == single.select("symbol", "ts").distinct().count() > 0


def test_ledger_upserts_do_not_depend_on_batches(spark, scratch):
    at = dt.datetime(2024, 12, 1, tzinfo=UTC)
    snap = spark.createDataFrame([(i, 1, 10.0 + i, None, 1.0, 100 + i, None, 1) for i in range(1, 6)], TRANSACTIONS)
    writes = [(10 + i, 100 + i, "insert", 1, 5.0 + i, 2.0, 200 + i, at) for i in range(5)]
    writes += [(30 + i, 1 + i % 7, "update", None, 20.0 + i, None, 300 + i, at) for i in range(12)]
    writes += [(50 + i, 100 + i, " Update", None, 9.0, None, 400 - i, at) for i in range(5)]
    writes += [writes[3], writes[20]]
    rng = random.Random(5)
    rng.shuffle(writes)
    _write_parts(spark, writes, LEDGER_WRITES, f"{scratch}/log", 4)
    got = stream_ledger_upserts(spark, snap, f"{scratch}/log/*", f"{scratch}/stream", files_per_batch=1)
    want = ledger.apply_ledger_writes(snap, spark.createDataFrame(writes, LEDGER_WRITES))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.where(F.col("status") == 0).count() > 0


def test_sensor_alerts_with_late_readings_equal_the_batch_result(spark, scratch):
    from candlewick.plans.series import smoothed_alerts
    from candlewick.sources.tables import SERIES_POINTS
    from candlewick.streaming.stateful import stream_sensor_alerts
    rng = random.Random(11)
    rows = []
    for k in ("hall-A/pen-01/heat_prob-0", "hall-B/pen-02/heat_prob-1", "hall-B/pen-02/temp-1"):
        for i in range(400):
            t = T0 + dt.timedelta(minutes=7 * i + rng.randrange(0, 5))
            rows.append((k, t, min(1.0, max(0.0, 0.75 + 0.3 * math.sin(i / 25) + rng.uniform(-0.1, 0.1)))))
    rows.append(rows[5])  # a repeated reading
    arrival = rows[:]
    rng.shuffle(arrival)  # readings arrive in any order
    _write_parts(spark, arrival, SERIES_POINTS, f"{scratch}/points", 5)
    got = stream_sensor_alerts(spark, f"{scratch}/points/*", f"{scratch}/stream", files_per_batch=1)
    want = smoothed_alerts(spark.createDataFrame(rows, SERIES_POINTS))
    g = sorted((r.key, r.ts, round(r.value, 12)) for r in got.collect())
    w = sorted((r.key, r.ts, round(r.value, 12)) for r in want.collect())
    assert g == w and len(w) > 0


def test_streamed_features_equal_batch_features(spark, scratch):
    from candlewick.operators.indicators import FEATURES, feature_table
    from candlewick.streaming.bars import BAR_SCHEMA
    from candlewick.streaming.stateful import stream_features
    rng = random.Random(4)
    bars = []
    for sym in ("AUSDT", "BUSDT"):
        price = 100.0
        for h in range(260):
            price *= 1 + rng.uniform(-0.02, 0.02)
            bars.append((sym, T0 + dt.timedelta(hours=h), price, rng.uniform(0, 5)))
    late = ("AUSDT", T0 + dt.timedelta(hours=3), 1.0, 1.0)  # older than processed bars: ignored
    earlier, later = bars[:150] + bars[260:400], [late] + bars[150:260] + bars[400:]
    rng.shuffle(earlier)  # the files of one batch hold its bars in any order
    rng.shuffle(later)
    _write_parts(spark, earlier, BAR_SCHEMA, f"{scratch}/bars", 2)
    stream_features(spark, f"{scratch}/bars/*", f"{scratch}/f")
    _write_parts(spark, later, BAR_SCHEMA, f"{scratch}/bars", 3, start=2)
    got = {(r.symbol, r.ts): r for r in stream_features(spark, f"{scratch}/bars/*", f"{scratch}/f").collect()}
    want = {(r.symbol, r.ts): r for r in feature_table(spark.createDataFrame(bars, BAR_SCHEMA)).collect()}
    assert set(got) == set(want)
    for k, r in want.items():
        for f in FEATURES:
            a, b = got[k][f], r[f]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, f)


def test_features_go_on_from_a_short_state_over_many_batches(spark, scratch):
    from candlewick.operators.indicators import FEATURES, WINDOW_BARS, feature_table
    from candlewick.streaming.bars import BAR_SCHEMA
    from candlewick.streaming.stateful import TAIL_SCHEMA, StreamFeatures
    rng = random.Random(11)
    bars = [(sym, T0 + dt.timedelta(hours=h), 100 + 10 * math.sin(h / 9) + rng.uniform(-1, 1), rng.uniform(0, 5))
            for sym, first in (("AUSDT", 0), ("BUSDT", 130)) for h in range(first, 420)]
    cuts = [0, 5, 6, 20, 140, 300, 301, 420]  # B's first bar comes in the fourth batch
    handler = StreamFeatures(spark, f"{scratch}/f")
    for batch, (low, high) in enumerate(zip(cuts, cuts[1:])):
        own = [b for b in bars if low <= (b[1] - T0).total_seconds() / 3600 < high]
        handler(spark.createDataFrame(own, BAR_SCHEMA), batch)
    assert handler.state.read("tail", len(cuts) - 1, TAIL_SCHEMA).count() == 2 * WINDOW_BARS
    got = {(r.symbol, r.ts): r for r in handler.result().collect()}
    want = {(r.symbol, r.ts): r for r in feature_table(spark.createDataFrame(bars, BAR_SCHEMA)).collect()}
    assert set(got) == set(want)
    for k, r in want.items():
        for f in FEATURES:
            a, b = got[k][f], r[f]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, f)


def test_exit_digest_over_batches_equals_its_sql(spark, scratch):
    import duckdb
    from candlewick.streaming.stateful import STREAM_EXIT_DIGEST_SQL, stream_exit_digest
    rng = random.Random(8)
    snap = [(i, 1, 10.0, None, 2.0, 1_700_000_000, None, 1) for i in range(1, 6)]
    base = 1_717_200_000
    writes = []
    for w in range(1, 60):
        tx = rng.choice([1, 2, 3, 4, 5, 100 + w % 4])
        op = rng.choice(["update", "Update ", "insert"]) if tx >= 100 else "update"
        ts = base + rng.randrange(0, 6 * 3600)
        logged = dt.datetime.fromtimestamp(ts, UTC) + dt.timedelta(minutes=rng.choice([1, 5, 50, 130]))
        writes.append((w, tx, op, 1 if op == "insert" else None, rng.uniform(8, 12), 1.0, ts, logged))
    writes.append(writes[7])  # a retried statement
    writes.sort(key=lambda r: r[-1])
    _write_parts(spark, writes, LEDGER_WRITES, f"{scratch}/log", 3)
    snapshot = spark.createDataFrame(snap, TRANSACTIONS)
    got = sorted((r.hour.replace(tzinfo=None), r.exits, r.total_profit, r.color)
                 for r in stream_exit_digest(spark, snapshot, f"{scratch}/log/*", f"{scratch}/stream", files_per_batch=1).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("ledger_writes", spark.createDataFrame(writes, LEDGER_WRITES).toPandas())
    con.register("transactions", snapshot.toPandas())
    want = sorted((h.to_pydatetime().replace(tzinfo=None) if hasattr(h, "to_pydatetime") else h, e, p, c)
                  for h, e, p, c in con.execute(STREAM_EXIT_DIGEST_SQL).fetchall())
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[1] == b[1] and a[3] == b[3] and math.isclose(a[2], b[2], abs_tol=1e-9)


def test_quote_bars_over_batches_equal_their_sql(spark, scratch):
    import duckdb
    from candlewick.sources.tables import QUOTES
    from candlewick.streaming.bars import STREAM_QUOTE_BARS_SQL, stream_quote_bars
    rng = random.Random(12)
    rows = []
    for i in range(400):
        ts = T0 + dt.timedelta(seconds=rng.randrange(0, 3 * 3600))
        landed = ts + dt.timedelta(seconds=rng.choice([1, 2, 30, 400, 900]))
        price = rng.choice([f"{rng.uniform(1, 2):.8f}", f" {rng.uniform(1, 2):.8f}", "", "NaN", None])
        rows.append((rng.choice(["AUSDT", "BUSDT"]), ts, price, landed))
    rows += rows[:5]  # repeated polls
    rows.sort(key=lambda r: r[-1])
    _write_parts(spark, rows, QUOTES, f"{scratch}/polls", 4)
    got = sorted((r.symbol, r.ts.replace(tzinfo=None), r.open, r.high, r.low, r.close, r.polls)
                 for r in stream_quote_bars(spark, f"{scratch}/polls/*", f"{scratch}/stream", files_per_batch=1).collect())
    spark.createDataFrame(rows, QUOTES).coalesce(1).write.parquet(f"{scratch}/all_polls")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW quotes AS SELECT * FROM read_parquet('{scratch}/all_polls/*.parquet')")
    want = sorted((s, t.replace(tzinfo=None), o, h, lo, c, n) for s, t, o, h, lo, c, n in con.execute(STREAM_QUOTE_BARS_SQL).fetchall())
    assert got == want and len(want) > 0


def test_streamed_rsi_survives_a_long_flat_stretch(spark, scratch):
    from candlewick.operators.indicators import feature_table
    from candlewick.streaming.bars import BAR_SCHEMA
    from candlewick.streaming.stateful import stream_features
    closes = [100.0 + (i % 3) - i / 10 for i in range(18)]
    closes += [closes[-1]] * 1300
    bars = [("AUSDT", T0 + dt.timedelta(hours=h), c, 1.0) for h, c in enumerate(closes)]
    _write_parts(spark, bars[:1250], BAR_SCHEMA, f"{scratch}/bars", 1)
    stream_features(spark, f"{scratch}/bars/*", f"{scratch}/f")
    _write_parts(spark, bars[1250:1300], BAR_SCHEMA, f"{scratch}/bars", 1, start=1)
    stream_features(spark, f"{scratch}/bars/*", f"{scratch}/f")
    _write_parts(spark, bars[1300:], BAR_SCHEMA, f"{scratch}/bars", 1, start=2)
    got = {r.ts: r.rsi for r in stream_features(spark, f"{scratch}/bars/*", f"{scratch}/f").collect()}
    want = {r.ts: r.rsi for r in feature_table(spark.createDataFrame(bars, BAR_SCHEMA)).collect()}
    assert set(got) == set(want)
    last = max(want)
    assert want[last] is not None and math.isclose(got[last], want[last], rel_tol=1e-9)
