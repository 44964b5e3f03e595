"""Language of a text from averaged embeddings of hashed subwords.

Every run of two to four bytes inside a word, with the word's borders marked, has an
embedding found by its hash.  A text is the average of its embeddings, and a linear
softmax over that average gives the language.  Both are trained together by
stochastic gradient descent on a bounded sample of labelled rows.

A part of the sample is held back to calibrate the probabilities with a temperature
and to find the probability below which a prediction is better rejected.

Average and softmax layer are linear, so the workers need only one small table: the
contribution of each subword to each language.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.samples import sample_rows
from candlewick.llm.words import slices, text_bytes

BUCKETS = 1 << 14
SIZES = (2, 3, 4)
SAMPLE_ROWS = 3000
UNDETERMINED = "und"

#: Letters and all non-ASCII bytes stay, folded to lower case; anything else is a word border.
_FOLDED = np.zeros(256, np.uint32)
_FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLDED[0x41:0x5B] = _FOLDED[0x61:0x7B]
_FOLDED[0x80:] = np.arange(0x80, 0x100)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords, one row per size, and where each text's begin.

    Every byte of a text starts one subword of each size; those that reach beyond the
    text's end continue with word borders, whatever text comes next.
    """
    offsets, data = text_bytes(texts)
    offsets, data = offsets - offsets[0], data[offsets[0] : offsets[-1]]
    gap = max(SIZES) - 1
    apart = np.zeros(len(data) + gap * len(texts), np.uint32)
    own = np.ones(len(apart), bool)
    own[(offsets[1:, None] + gap * np.arange(len(texts))[:, None] + np.arange(gap)).ravel()] = False
    apart[own] = _FOLDED[data]
    n = len(apart) - gap
    rolling, out = apart[:n].copy(), []
    for size in range(2, max(SIZES) + 1):
        rolling = rolling * np.uint32(257) + apart[size - 1 : size - 1 + n]
        if size in SIZES:
            out.append(((rolling * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32)[own[:n]])
    return np.array(out), offsets


@dataclasses.dataclass
class LanguageModel:
    """Languages with the contribution of each subword to each, and the calibration."""

    languages: list[str]
    weights: np.ndarray  # buckets x languages
    temperature: float
    least: float  # predictions with a lower probability are rejected

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """texts x languages."""
        buckets, offsets = subwords(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            for k in range(len(self.languages)):
                each = self.weights[:, k][buckets[0]]
                for more in buckets[1:]:
                    each += self.weights[:, k][more]
                sums[full, k] = np.add.reduceat(each, offsets[full], dtype=np.float64)
        return softmax(sums / np.maximum(np.diff(offsets), 1)[:, None] / len(SIZES) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _counts(text: Column) -> Column:
    """Sparse subword counts of each text: struct<buckets, counts>."""

    @F.arrow_udf("buckets array<int>, counts array<int>")
    def counted(texts: pa.Array) -> pa.Array:
        found = []
        for i in range(len(texts)):
            n = np.bincount(subwords(texts[i : i + 1])[0].ravel(), minlength=BUCKETS)
            at = np.flatnonzero(n)
            found.append({"buckets": at.astype(np.int32), "counts": n[at].astype(np.int32)})
        return pa.array(found, pa.struct([("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))

    return counted(text)


def _dense(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Share of each bucket in each text."""
    x = np.zeros((len(rows), BUCKETS), np.float32)
    for i, (buckets, counts) in enumerate(rows):
        x[i, buckets] = counts / max(counts.sum(), 1)
    return x


def fit_embeddings(rows, labels: np.ndarray, classes: int, size: int = 16, epochs: int = 12, batch: int = 32, rate: float = 40.0) -> np.ndarray:
    """Train embeddings and softmax layer; returns their product, buckets x classes."""
    draw = np.random.default_rng(7)
    embeddings = draw.normal(0, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = np.zeros((size, classes), np.float32)
    steps, step = epochs * max(1, -(-len(rows) // batch)), 0
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for at in range(0, len(rows), batch):
            chosen = order[at : at + batch]
            x = _dense([rows[i] for i in chosen])
            mean = x @ embeddings
            error = softmax(mean @ layer)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error *= rate * (1 - step / steps) / len(chosen)
            back = error @ layer.T
            layer -= mean.T @ error
            embeddings -= x.T @ back
            step += 1
    return embeddings @ layer


def calibrate(logits: np.ndarray, labels: np.ndarray, precision: float = 0.99) -> tuple[float, float]:
    """Temperature with the best likelihood, and the lowest probability from which predictions are right often enough."""
    if not len(labels):
        return 1.0, 0.0
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.05, 20, 61)}
    temperature = float(min(loss, key=loss.get))
    p = softmax(logits / temperature)
    order = np.argsort(-p.max(axis=1))
    right = np.cumsum(p.argmax(axis=1)[order] == labels[order]) / np.arange(1, len(labels) + 1)
    enough = np.flatnonzero(right >= precision)
    return temperature, float(p.max(axis=1)[order[enough[-1]]]) if len(enough) else 1.0


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", limit: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most ``limit`` rows with a text and a language; a fifth of them calibrates."""
    known = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    found = sample_rows(known, key, limit).select(F.col(lang).alias("lang"), _counts(F.col(text)).alias("n"), F.xxhash64(key).alias("rank")).select("lang", "n.*", "rank").orderBy("rank").toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), 1.0, 1.0)
    labels = np.array([languages.index(x) for x in found["lang"].to_pylist()])
    rows = [(b.values.to_numpy(), c.values.to_numpy()) for b, c in zip(found["buckets"], found["counts"])]
    back = np.arange(len(rows)) % 5 == 4
    weights = fit_embeddings([r for r, b in zip(rows, back) if not b], labels[~back], len(languages))
    held = np.array([(weights[b] * (c / c.sum())[:, None]).sum(axis=0) for (b, c), h in zip(rows, back) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, weights, *calibrate(held, labels[back]))


def predict(text: Column, model: LanguageModel) -> Column:
    """struct<lang, score, accepted> of each text.

    Null texts and texts without a letter are ``und`` with score 0 and never
    accepted.  Others get the likeliest language, its calibrated probability, and
    whether that is high enough to rely on.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def predicted(texts: pa.Array) -> pa.Array:
        p = np.concatenate([np.zeros((0, len(model.languages))), *(model.probabilities(part) for part in slices(texts))])
        score = p.max(axis=1, initial=0)
        names = pa.array(model.languages, pa.string()).take(pa.array(p.argmax(axis=1)))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(score >= model.least)], ["lang", "score", "accepted"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(none)
