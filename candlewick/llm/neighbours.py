"""Nearest neighbours by cosine, with vantage-point trees over shards of the vectors.

Equal vectors are searched once, keeping only as many of their ids as a result can
hold.  The distinct vectors are dealt into shards of a fixed size and the queries into
blocks.  Each task builds one shard's tree and searches it for one block of queries;
a query's answer is the best of what its shards found.  Vectors that tie with the last
one found are all compared, so that the smaller keys win.

A tree splits its vectors by their distance to a vantage point.  By the triangle
inequality a part can be skipped when it lies farther from the query than the worst
answer so far.  ``relax`` multiplies that lower bound: larger values skip more and may
miss neighbours, and a value of one keeps the search exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 20_000
BLOCK_QUERIES = 5_000
LEAF = 128
SCORED_PAIRS = 50_000  # pairs whose exact cosine is computed at once
SLACK = 1e-6  # rounding of distances between unit vectors


class VantageTree:
    """Unit vectors (rows of ``points``), split by distance to one of them until few are left."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._split(np.arange(len(points)), np.random.default_rng(7))

    def _split(self, rows: np.ndarray, draw):
        if len(rows) <= LEAF:
            return rows
        vantage = self.points[draw.choice(rows)]
        far = distances(self.points[rows], vantage)
        inner = far <= np.median(far)
        if inner.all():
            return rows
        spans = (far[inner].min(), far[inner].max()), (far[~inner].min(), far[~inner].max())
        return vantage, spans, self._split(rows[inner], draw), self._split(rows[~inner], draw)

    def search(self, queries: np.ndarray, k: int, relax: float = 1.0) -> np.ndarray:
        """Rows of the ``k`` nearest points to each unit vector, -1 where there are fewer; unordered."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                far = np.sqrt(np.maximum(0, 2 - 2 * queries[asked] @ self.points[node].T))
                far, rows = np.hstack([best[asked], far]), np.hstack([found[asked], np.broadcast_to(node, far.shape)])
                keep = np.argpartition(far, k - 1, axis=1)[:, :k]
                best[asked], found[asked] = np.take_along_axis(far, keep, 1), np.take_along_axis(rows, keep, 1)
                return
            vantage, spans, *parts = node
            own = distances(queries[asked], vantage)
            least = np.stack([np.maximum(low - own, own - high) for low, high in spans])
            first = least.argmin(axis=0)
            for side in (0, 1):
                visit(parts[side], asked[first == side])
            for side in (0, 1):
                worst = best[asked].max(axis=1) + SLACK
                visit(parts[side], asked[(first != side) & (least[side] * relax <= worst)])

        visit(self.root, np.arange(len(queries)))
        return found

    def search_with_ties(self, queries: np.ndarray, k: int, relax: float = 1.0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, row) of the ``k`` nearest points, and of all that may be as near as the last of these.

        Only queries whose next point lies within rounding of the last one are searched
        again; their pairs come leaf by leaf, so that many ties never stand in memory at once.
        """
        near = self.search(queries, min(k + 1, len(self.points)), relax)
        far = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("qd,qkd->qk", queries, self.points[near])))
        far = np.sort(np.where(near < 0, np.inf, far), axis=1)
        reach = far[:, min(k, far.shape[1]) - 1] + 2 * SLACK
        tied = far[:, -1] <= reach if far.shape[1] > k else np.zeros(len(queries), bool)
        query, slot = np.nonzero((near >= 0) & ~tied[:, None])
        yield query, near[query, slot]

        def visit(node, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                for rows in np.array_split(node, math.ceil(len(node) / LEAF)):
                    at, slot = np.nonzero(np.sqrt(np.maximum(0, 2 - 2 * queries[asked] @ self.points[rows].T)) <= reach[asked, None])
                    yield asked[at], rows[slot]
                return
            vantage, spans, *parts = node
            own = distances(queries[asked], vantage)
            for (low, high), part in zip(spans, parts):
                yield from visit(part, asked[np.maximum(low - own, own - high) * relax <= reach[asked] + SLACK])

        yield from visit(self.root, np.flatnonzero(tied))


def distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * points @ other))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, computed with extra digits so that parallel vectors tie."""
    a, b = a.astype(np.longdouble), b.astype(np.longdouble)
    dot = lambda x, y: (x * y).sum(axis=1)
    return (dot(a, b) / np.sqrt(dot(a, a) * dot(b, b))).astype(np.float64)


def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of each query by score, then by their smallest key."""
    order = np.lexsort((first[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], row[keep], score[keep]


def _search_shard(k: int, relax: float):
    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        names = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        if not len(queries) or not len(shard):
            return pa.table({n: pa.array([], t) for n, t in names.items()})
        asked, points = _matrix(queries["vector"]), _matrix(shard["vector"])
        ids = shard["ids"].combine_chunks()
        count = ids.value_lengths().to_numpy()
        first = np.cumsum(count) - count
        smallest = ids.flatten().to_numpy()[first]
        query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for q, r in VantageTree(_unit(points)).search_with_ties(_unit(asked), k + 1, relax):
            for some in np.array_split(np.arange(len(q)), math.ceil(len(q) / SCORED_PAIRS) or 1):
                new = q[some], r[some], cosine(asked[q[some]], points[r[some]])
                query, row, score = _best(*map(np.append, (query, row, score), new), smallest, k + 1)
        many = count[row]
        at = np.repeat(first[row] - np.cumsum(many) + many, many) + np.arange(many.sum())
        out = np.repeat(queries["query_id"].to_numpy()[query], many), ids.flatten().to_numpy()[at], np.repeat(score, many)
        return pa.table({n: pa.array(v, t) for (n, t), v in zip(names.items(), out)})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0, key: str = "vec_id", vector: str = "embedding",
            shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``: query_id, rank, vec_id, score.

    A row is never its own neighbour.  Ties go to the smaller key; fewer candidates
    give fewer rows.  Vectors that are null, empty, all zero, or hold a null or
    non-finite component take no part, and vectors of different length never meet.
    Keys must be integers; rows repeated with the same key count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector)
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0)).select(F.col(key).cast("long").alias("id"), v.alias("vector"), F.size(v).alias("length")).distinct()

    copies = usable(vectors).withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("copy") <= k + 1)
    distinct = copies.groupBy("vector", "length").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    asked = usable(queries).withColumnRenamed("id", "query_id")
    shards = max(1, math.ceil(usable(vectors).select("vector").distinct().count() / shard_vectors))
    blocks = max(1, math.ceil(asked.count() / block_queries))

    def dealt(df: DataFrame, by: str, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Each row in one of ``parts`` by its hash, repeated for each part of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64(by), F.lit(parts))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    group = ["length", "shard", "block"]
    found = (
        dealt(asked, "query_id", "block", blocks, "shard", shards).groupBy(*group)
        .cogroup(dealt(distinct, "vector", "shard", shards, "block", blocks).groupBy(*group))
        .applyInArrow(_search_shard(k, relax), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.where("query_id != vec_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
