"""Exports read back exactly: JSON records and measurement lines."""

import json
import math

from candlewick import jobs
from candlewick.operators.indicators import FEATURES


def test_position_json_parses_back_to_the_report(spark, small_dir, scratch):
    records = jobs.export_positions_json(spark, small_dir, out_dir=f"{scratch}/json").collect()
    report = {r.id: r.asDict() for r in jobs.position_report(spark, small_dir).collect()}
    assert len(records) == len(report) > 0
    for rec in records:
        back = json.loads(rec.json)
        want = report[rec.id]
        assert set(back) == set(want)
        for k, v in want.items():
            assert back[k] == v or (isinstance(v, float) and math.isclose(back[k], v, rel_tol=0, abs_tol=0))


def test_measurement_lines_read_back_to_the_features(spark, small_dir, scratch):
    lines = jobs.export_measurements(spark, small_dir, out_dir=f"{scratch}/lines").collect()
    feats = {(r.symbol, r.ts): r for r in jobs.feature_table(spark, small_dir).collect()}
    assert len(lines) == len(feats) > 0
    for row in lines:
        head, fields, nanos = row.line.split(" ")
        assert head == f"coinsH,symbol={row.symbol}"
        want = feats[(row.symbol, row.ts)]
        parsed = dict(kv.split("=") for kv in fields.split(","))
        assert list(parsed) == [f for f in FEATURES if want[f] is not None]
        for k, text in parsed.items():
            assert float(text) == want[k] and text == repr(want[k])
