import numpy as np

from candlewick.llm import jobs, neighbours


def brute_force(vectors, k=5):
    ok = {i: np.array(v, float) for i, v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = set()
    for q in ok:
        if q % 50 == 0:
            near = [(-neighbours.cosine(ok[q][None], ok[i][None])[0], i) for i in ok if i != q and len(ok[i]) == len(ok[q])]
            out |= {(q, rank, i, round(-s, 12)) for rank, (s, i) in enumerate(sorted(near)[:k], 1)}
    return out


def found(df):
    return {(r.query_id, r.rank, r.vec_id, round(r.score, 12)) for r in df.collect()}


def test_stored_vectors(spark, small_dir, data_root):
    for path in (small_dir, f"{data_root}/sf0.01"):
        vectors = jobs.table(spark, path, "embeddings").select("vec_id", "embedding").collect()
        assert found(jobs.find_similar_vectors(spark, path)) == brute_force(vectors)


def test_copies_odd_vectors_and_small_shards(spark, folder):
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-3, 4, 4).astype(float).tolist(), i) for i in range(0, 900, 3)]
    rows += [(i, [1.0, 2.0, 3.0, 5.0], 0) for i in range(1, 600, 7)] + [(1202, None, 0), (1250, [0.0] * 4, 0), (1300, [1.0, None, 0.0, 1.0], 0), (1350, [float("nan")] * 4, 0), (1400, [1.0, 2.0], 0), (1402, [2.0, 1.0], 0), (1450, [], 0)]
    rows = list({r[0]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, query_id long")
    expected = brute_force([r[:2] for r in rows])
    assert found(jobs.find_similar_vectors(spark, folder(embeddings=df))) == expected
    split = neighbours.nearest(df, df.where("vec_id % 50 = 0"), shard_vectors=40, block_queries=3)
    assert found(split) == expected
    assert neighbours.nearest(df.limit(0), df).count() == neighbours.nearest(df, df.limit(0)).count() == 0


def test_scaled_copies_tie_and_smaller_keys_win(spark):
    rows = [(i, [1.0 * i, 2.0 * i, 3.0 * i]) for i in range(1, 400)] + [(1000, [3.0, 6.0, 9.0]), (1001, [3.0, 6.0, 9.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for shard in (20_000, 50):
        near = neighbours.nearest(df, df.where("vec_id in (3, 1000)"), shard_vectors=shard).orderBy("query_id", "rank").collect()
        assert [r.vec_id for r in near] == [1, 2, 4, 5, 6, 1, 2, 3, 4, 5]
        assert {r.score for r in near} == {1.0}


def test_relaxed_pruning_trades_recall_for_work():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 8))
    points = neighbours._unit(centres[draw.integers(0, 40, 4000)] + 0.2 * draw.normal(size=(4000, 8)))
    tree, asked = neighbours.VantageTree(points), points[:200]
    true = np.argsort(-(asked @ points.T), axis=1)[:, :6]
    recall = lambda relax: np.mean([len(set(a) & set(b)) / 6 for a, b in zip(true, tree.search(asked, 6, relax))])
    assert recall(1.0) == 1.0
    assert 0.9 < recall(1.5) <= 1.0
