import random
import re

import pytest
from pyspark.sql import functions as F

from candlewick.llm import fingerprints, jobs


def shared(a, b):
    """Passages in both texts as a share of those in either, from the passages themselves."""
    def cut(text):
        lines = re.split("\n+", text or "")
        return {p for n in lines for p in (re.split(r"(?<=[.!?])\s+", n) if len(n) >= fingerprints.LONG_LINE else [n]) if p}

    a, b = cut(a), cut(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def lines(draw, n):
    return "\n".join(f"line {draw.randrange(10**9)}" for _ in range(n))


@pytest.fixture(scope="module")
def versions():
    """Made-up texts with few to thousands of changed lines, long lines, repeated lines and none at all."""
    draw = random.Random(8)
    out = [(None, None), ("", "one"), ("same\nsame\n\nsame", "same"), ("x" * 20000, "x" * 20001)]
    for size in (1, 5, 9, 12, 40, 300, 3000):
        text = lines(draw, size)
        out += [(text, text), (text, f"{text}\n{lines(draw, size // 5 + 1)}"), (text, lines(draw, size))]
    prose = " ".join(f"Sentence {draw.randrange(10**6)} ends." for _ in range(200))
    return [*out, (prose, prose[:2000] + "Something else." + prose[2000:])]


def test_equals_comparing_the_passages(spark, versions):
    n = len(versions)
    df = spark.createDataFrame([(i, a, b, (i + 1) % n, 0) for i, (a, b) in enumerate(versions)], "doc_id long, text string, edited string, other_id long, own int")
    rows = {r.doc_id: r for r in jobs.fingerprint_versions(df).collect()}
    assert len(rows) == n
    for i, (a, b) in enumerate(versions):
        assert rows[i].near_edited == pytest.approx(shared(a, b))
        assert rows[i].near_other == pytest.approx(shared(a, versions[(i + 1) % n][0]))
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (shared(a, b) == 1)


def test_differing_digests_are_recovered(spark):
    df = spark.createDataFrame([("a\nb\nc\nd", "a\nx\nc\nd\ny")], "a string, b string")
    one, other = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    row = df.select(one.alias("one"), other.alias("other"), fingerprints.peel(fingerprints.subtract(one["cells"], other["cells"])).alias("found")).first()
    assert set(row.found) == set(row.one.digests) ^ set(row.other.digests)


def test_missing_keys_and_partners(spark):
    df = spark.createDataFrame([(1, "a", "a", None), (None, "b", "c", 1), (2, "a", None, 9)], "doc_id long, text string, edited string, other_id long")
    assert {(r.doc_id, r.near_edited, r.near_other) for r in jobs.fingerprint_versions(df).collect()} == {(1, 1.0, None), (None, 0.0, 0.0), (2, 0.0, None)}
    assert jobs.fingerprint_versions(df.limit(0)).count() == 0
