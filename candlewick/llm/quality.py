"""Quality of a text, learned from preferences between documents.

Labels of different raters or sources are easier to compare than to add up, so the
model learns an order: in each pair of a good and a poor document the good one should
score higher.  The Bradley-Terry model makes the chance of that a logistic function of
the difference between two scores, and a score is a weighted sum of features.

The cut between good and poor is a quantile of the scores: the share of poor documents
among the labelled ones.  Scores are then shown as a document's chance to win against
one at the cut, moved so that the cut itself lies at ``CUT``.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.words import NOT_SPACE, hash_words, owners, slices, text_bytes
from candlewick.session import shared_dir

CUT = 0.3
#: Width of the bands of raw scores within which rows count as equally good opponents.
BAND = 1 / 16

#: Classes of bytes whose shares are features.
CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small letters": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "sentence marks": b".,;:?'\"()-",
    "exclamation marks": b"!",
    "table marks": b"|\t_=<>{}[]\\/",
    "symbols": b"#$%&*+@^~`",
    "line ends": b"\n\r",
}
_CLASS = np.full(256, len(CLASSES), np.uint8)
for _k, _chars in enumerate(CLASSES.values()):
    _CLASS[list(_chars)] = _k


def features(texts: pa.Array) -> np.ndarray:
    """texts x features: root of the share of each byte class and of repeated words, word length, log length."""
    offsets, data = text_bytes(texts)
    n = len(texts)
    size = np.diff(offsets)
    full = np.flatnonzero(size)
    shares = np.zeros((n, len(CLASSES)))
    if len(full):
        kinds = _CLASS[data[offsets[0] : offsets[-1]]]
        for k in range(len(CLASSES)):
            shares[full, k] = np.add.reduceat(kinds == k, (offsets - offsets[0])[full], dtype=np.int64)
    words, bounds = hash_words(texts, NOT_SPACE)
    owner, count = owners(bounds), np.diff(bounds)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    repeated = np.bincount(owner, again, minlength=n) / np.maximum(count, 1)
    return np.column_stack([np.sqrt(shares / np.maximum(size, 1)[:, None]), np.sqrt(repeated), np.log1p(size / np.maximum(count, 1)), np.log1p(count)])


@dataclasses.dataclass
class QualityModel:
    """Weights of the standardised features, and the raw score at the cut."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x) - self.cut + np.log(CUT / (1 - CUT)), -700, 700)))


def standings(x: np.ndarray, good: np.ndarray, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Rows summed up by side and narrow band of scores: (band * 2 + good, sums of the products of 1 and the features)."""
    z = np.column_stack([np.ones(len(x)), (x - model.mean) / model.scale])
    band = np.floor(np.clip(model.raw(x), -60, 60) / BAND).astype(np.int64) * 2 + good
    order = np.argsort(band, kind="stable")
    found, first = np.unique(band[order], return_index=True)
    row, column = np.triu_indices(z.shape[1])
    return found, np.add.reduceat(z[order][:, row] * z[order][:, column], first) if len(found) else np.zeros((0, len(row)))


def _products(sums: np.ndarray, width: int) -> np.ndarray:
    """One symmetric matrix for each row of sums over its upper triangle."""
    full = np.zeros((len(sums), width + 1, width + 1))
    row, column = np.triu_indices(width + 1)
    full[:, row, column] = full[:, column, row] = sums
    return full


def _step(good: np.ndarray, poor: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Newton step for the logistic loss over all pairs of a good and a poor row, from their standings."""
    n, m = good[:, 0, 0], poor[:, 0, 0]
    x, y = good[:, 0, 1:], poor[:, 0, 1:]
    lost = 1 / (1 + np.exp(np.clip((x @ weights / n)[:, None] - (y @ weights / m)[None, :], -700, 700)))
    bend, pairs = lost * (1 - lost), n.sum() * m.sum()
    slope = (n @ lost @ y - lost @ m @ x) / pairs + penalty * weights
    mixed = x.T @ bend @ y
    curve = np.tensordot(bend @ m, good[:, 1:, 1:], 1) + np.tensordot(n @ bend, poor[:, 1:, 1:], 1) - mixed - mixed.T
    step = -np.linalg.solve(curve / pairs + penalty * np.eye(len(weights)), slope)
    return step * min(1, 3 / (np.linalg.norm(step) + 1e-300))


def learn(sum_up: Callable[[QualityModel], tuple[np.ndarray, np.ndarray]], quantile: Callable[[QualityModel, float], float], width: int, steps: int = 30, penalty: float = 1e-4) -> QualityModel:
    """Fit weights on every pair of a good and a poor row by logistic loss on their feature differences.

    ``sum_up`` returns the ``standings`` of all rows under a model, and ``quantile`` a
    quantile of their raw scores, so the rows may lie anywhere.
    """
    model = QualityModel(np.zeros(width), np.ones(width), np.zeros(width))
    side, sums = sum_up(model)
    if len(set(side % 2)) < 2:
        return dataclasses.replace(model, cut=10.0 if len(side) and not (side % 2).any() else -10.0)
    both = _products(sums, width)
    n, total = both[:, 0, 0].sum(), both.sum(axis=0)
    mean = total[0, 1:] / n
    model = QualityModel(mean, np.sqrt(np.maximum(np.diag(total)[1:] / n - mean**2, 0)) + 1e-6, np.zeros(width))
    for _ in range(steps):
        side, sums = sum_up(model)
        products = _products(sums, width)
        step = _step(products[side % 2 == 1], products[side % 2 == 0], model.weights, penalty)
        model = dataclasses.replace(model, weights=model.weights + step)
        if np.linalg.norm(step) < 1e-3:
            break
    return dataclasses.replace(model, cut=quantile(model, float(products[side % 2 == 0, 0, 0].sum() / n)))


def fit(x: np.ndarray, good: np.ndarray) -> QualityModel:
    """``learn`` from rows held in memory."""
    return learn(lambda model: standings(x, good, model), lambda model, share: float(np.quantile(model.raw(x), share)), x.shape[1])


def _features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in slices(texts) for row in features(part)], pa.list_(pa.float64()))

    return measured(text)


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on the texts of all rows of ``labels`` that have a label; 1 is good, others are poor.

    Features are measured once and kept below the shared folder.  Each step of the fit
    sums them up on the cluster; only one row for each side and band of scores comes back.
    Without labels every text scores high.
    """
    shared_dir(documents.sparkSession)
    known = labels.where(F.col(label).isNotNull()).select(key, (F.col(label) == 1).alias("good"))
    rows = documents.select(key, _features(F.col(text)).alias("x")).join(known, key).select("x", "good").checkpoint()
    width = features(pa.array([""])).shape[1]
    size = (width + 1) * (width + 2) // 2

    def matrix(x: pa.Array) -> np.ndarray:
        return x.flatten().to_numpy().reshape(-1, width)

    def sum_up(model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                side, sums = standings(matrix(batch["x"]), batch["good"].to_numpy(zero_copy_only=False), model)
                yield pa.record_batch([pa.array(side), *(pa.array(column) for column in sums.T)], ["side", *map(str, range(size))])

        parts = rows.mapInArrow(summed, ", ".join(["side long", *(f"`{i}` double" for i in range(size))]))
        found = parts.groupBy("side").agg(*(F.sum(str(i)).alias(str(i)) for i in range(size))).orderBy("side").toArrow()
        return found["side"].to_numpy(), np.column_stack([found[str(i)].to_numpy() for i in range(size)])

    def quantile(model: QualityModel, share: float) -> float:
        @F.arrow_udf("double")
        def raw(x: pa.Array) -> pa.Array:
            return pa.array(model.raw(matrix(x)))

        scores = rows.select(raw("x").alias("raw"))
        last = scores.agg(F.percentile_approx("raw", share, 100_000)).first()[0]
        above = scores.where(F.col("raw") > last).agg(F.min("raw")).first()[0]
        return last if above is None else (last + above) / 2

    return learn(sum_up, quantile, width)


def score(text: Column, model: QualityModel) -> Column:
    """Score of each text from 0 to 1; texts below ``CUT`` are poor.  Null counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(features(part)) for part in slices(texts))]))

    return scored(text)
