import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from candlewick.llm import jobs, quality


def test_held_out_labels(spark, data_root):
    path = f"{data_root}/sf0.01"
    truth = dict(jobs.table(spark, path, "labels").select("doc_id", "quality").collect())
    rows = jobs.score_quality(spark, path).collect()
    assert len(rows) == jobs.table(spark, path, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in rows)
    held = [(r.score, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    good, poor = [s for s, y in held if y], [s for s, y in held if not y]
    assert np.mean([g > p for g in good for p in poor]) > 0.97
    assert np.mean([(s >= 0.3) == y for s, y in held]) > 0.95


def test_odd_texts_and_missing_labels(spark, odd_documents, folder):
    labels = spark.createDataFrame([(i, q, None) for i, q in [(3, 1), (3, 1), (4, 0), (5, None), (99, 0), (6, 0), (7, 1)]], "doc_id long, quality int, text string")
    rows = jobs.score_quality(spark, folder(documents=odd_documents, labels=labels)).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    unlabelled = quality.train(odd_documents, labels.limit(0))
    assert all(r[0] > 0.9 for r in odd_documents.select(quality.score(odd_documents.text, unlabelled)).collect())
    assert odd_documents.limit(0).select(quality.score(odd_documents.text, unlabelled)).count() == 0


def test_pairs_recover_an_order():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(2000, 3))
    chance = 1 / (1 + np.exp(-(2 * x[:, 0] - x[:, 1])))
    model = quality.fit(x, draw.random(2000) < chance)
    assert np.corrcoef(model.score(x), chance)[0, 1] > 0.9
    assert abs((model.score(x) < quality.CUT).mean() - (1 - chance.mean())) < 0.05


def test_every_labelled_row_counts(spark, monkeypatch):
    """Three good texts among 60,000, made up for the test: a model of a part of the rows would miss some."""
    good = F.col("doc_id") % 20_000 == 7
    rows = spark.range(60_000).toDF("doc_id").select("doc_id", F.when(good, "Good words, well put.").otherwise("$$ ## 00").alias("text"))
    seen, learn = set(), quality.learn

    def counted(sum_up, *others):
        def count(model):
            side, sums = sum_up(model)
            seen.add((sums[side % 2 == 1, 0].sum(), sums[side % 2 == 0, 0].sum()))
            return side, sums

        return learn(count, *others)

    monkeypatch.setattr(quality, "learn", counted)
    model = quality.train(rows, rows.select("doc_id", good.cast("int").alias("quality")))
    assert seen == {(3, 59_997)}
    better, worse = model.score(quality.features(pa.array(["Good words, well put.", "$$ ## 00"])))
    assert better > worse
