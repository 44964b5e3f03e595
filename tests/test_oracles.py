"""Each job with a SQL statement of its result returns what the SQL states, on the smallest tables."""

import math

import pandas as pd
import pytest

from candlewick import jobs
from candlewick.oracles import ORACLES


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ in ("datetime", "date", "Timestamp"):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    return v


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_equals_its_sql(spark, duck, small_dir, name):
    got = getattr(jobs, name)(spark, small_dir).toPandas()
    want = duck.execute(ORACLES[name]).fetchdf()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=repr)
    w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=repr)
    bad = [(x, y) for x, y in zip(g, w) if not all(_same(p, q) for p, q in zip(x, y))]
    assert not bad, bad[:2]
