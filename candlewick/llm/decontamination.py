"""Benchmark passages inside training documents, found by winnowing.

A benchmark item is cut into windows of ten words.  Of the five-word grams in a
window only the one with the smallest hash is kept as its fingerprint.  A document
that shares a window has the same smallest gram there, so looking up one
fingerprint per window finds every shared span of ten words or more.  Each hit is
then extended: the whole window must agree before it counts.  Items with fewer
words than a window are one window of their own length.

The benchmark travels to the documents, not the other way round: its windows go to
the workers in blocks of a fixed size, each compared with all documents.  A usual
benchmark fills one block, and then no row is shuffled.
"""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.words import ALPHANUMERIC, U64, combine, hash_words, lists, owners, slices

WINDOW_WORDS = 10
GRAM_WORDS = 5
BLOCK_WINDOWS = 1 << 20  # windows of the benchmark held by a worker at once: about 32 MB
_FILTER_BITS = 20


def _smallest(grams: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in each run of ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        grams = np.minimum(grams[:-step], grams[step:])
        have += step
    return grams


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words the smallest hash of the grams in it."""
    gram = min(GRAM_WORDS, length)
    return _smallest(combine(words, gram), length - gram + 1) if len(words) >= length else np.zeros(0, U64)


@dataclasses.dataclass
class Windows:
    """The benchmark's windows of one length: sorted hashes, with the items that hold each."""

    length: int
    hashes: np.ndarray
    first: np.ndarray  # where each hash's items begin, one more than hashes
    items: np.ndarray
    marks: np.ndarray
    possible: np.ndarray  # by low bits: whether a fingerprint may be among the marks

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word, index of the hash) of each window that occurs in the texts."""
        seen = fingerprints(words, self.length)
        at = np.flatnonzero(self.possible[(seen & U64(len(self.possible) - 1)).astype(np.int64)])
        at = at[np.isin(seen[at], self.marks)]
        text = np.searchsorted(bounds, at, "right") - 1
        inside = at + self.length <= bounds[text + 1]
        at, text = at[inside], text[inside]
        whole = combine_at(words, at, self.length)
        found = np.minimum(np.searchsorted(self.hashes, whole), len(self.hashes) - 1)
        same = self.hashes[found] == whole
        return text[same], at[same], found[same]


def combine_at(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words that begin at the given positions."""
    return combine(words[at[:, None] + np.arange(n)].ravel(), n)[::n] if len(at) else np.zeros(0, U64)


def _index(rows: pa.Table) -> list[Windows]:
    out = []
    for length in sorted(set(rows["length"].to_pylist())):
        own = rows.filter(pa.compute.equal(rows["length"], length))
        hashes = own["hash"].to_numpy().view(U64)
        order = np.argsort(hashes, kind="stable")
        unique, first = np.unique(hashes[order], return_index=True)
        marks = np.unique(own["mark"].to_numpy().view(U64))
        possible = np.zeros(1 << _FILTER_BITS, bool)
        possible[(marks & U64(len(possible) - 1)).astype(np.int64)] = True
        out.append(Windows(length, unique, np.append(first, len(order)), own["item"].to_numpy()[order], marks, possible))
    return out


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("length", T.IntegerType()), T.StructField("hash", T.LongType()), T.StructField("mark", T.LongType())])))
def _item_windows(texts: pa.Array) -> pa.Array:
    columns, counts = [], []
    for part in slices(texts):
        words, bounds = hash_words(part, ALPHANUMERIC)
        for a, b in zip(bounds, bounds[1:]):
            n = min(WINDOW_WORDS, int(b - a))
            hashes = combine(words[a:b], n) if n else np.zeros(0, U64)
            columns.append((np.full(len(hashes), n, np.int32), hashes.view(np.int64), fingerprints(words[a:b], n).view(np.int64) if n else hashes.view(np.int64)))
            counts.append(len(hashes))
    flat = [np.concatenate(c) for c in zip(*columns)] if columns else [np.zeros(0, t) for t in (np.int32, np.int64, np.int64)]
    return lists(pa.StructArray.from_arrays([pa.array(c) for c in flat], ["length", "hash", "mark"]), np.array(counts, np.int64))


def _scan(text: Column, index: list[Windows]) -> Column:
    """struct<n_words, spans, items>: merged spans of hit words, and numbers of the items hit."""

    @F.arrow_udf("n_words long, spans array<struct<first:int,last:int>>, items array<int>")
    def scanned(texts: pa.Array) -> pa.Array:
        parts = [_scan_part(part, index) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else _scan_part(texts, index)

    return scanned(text)


def _scan_part(texts: pa.Array, index: list[Windows]) -> pa.Array:
    words, bounds = hash_words(texts, ALPHANUMERIC)
    change = np.zeros(len(words) + 1, np.int32)
    pairs = [np.zeros(0, np.int64)]
    for windows in index:
        text, at, found = windows.find(words, bounds)
        np.add.at(change, at, 1)
        np.add.at(change, at + windows.length, -1)
        first, count = windows.first[found], windows.first[found + 1] - windows.first[found]
        item = windows.items[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        pairs.append(np.repeat(text, count) << 32 | item)
    hit = np.cumsum(change)[:-1] > 0
    owner = owners(bounds)
    new_text = np.ones(len(words) + 1, bool)
    new_text[1:-1] = owner[1:] != owner[:-1]
    before, after = np.append(False, hit[:-1])[: len(hit)], np.append(hit[1:], False)[: len(hit)]
    first = np.flatnonzero(hit & (~before | new_text[:-1]))
    last = np.flatnonzero(hit & (~after | new_text[1:])) + 1
    base, n = bounds[owner[first]], len(texts)
    spans = pa.StructArray.from_arrays([pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32))], ["first", "last"])
    pairs = np.unique(np.concatenate(pairs))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds), pa.int64()), lists(spans, np.bincount(owner[first], minlength=n)), lists(pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), np.bincount(pairs >> 32, minlength=n))],
        ["n_words", "spans", "items"],
    )


def _merged(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""
    def add(done: Column, s: Column) -> Column:
        tail = F.element_at(done, -1)
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(tail["first"].alias("first"), F.greatest(tail["last"], s["last"]).alias("last"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= s["first"]), joined).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), add)


def _indexes(benchmark: DataFrame, item: str, text: str, block_windows: int) -> Iterator[tuple[list[Windows], list[str]]]:
    """The benchmark's windows in blocks of bounded size, each with the ids of its items; one block at least."""
    items = benchmark.where(F.col(item).isNotNull()).select(F.col(item).cast("string").alias("item"), F.explode(_item_windows(F.col(text))).alias("w")).select("item", "w.*").distinct()
    blocks = max(1, math.ceil(items.count() / block_windows))
    for b in range(blocks):
        rows = items.where(F.pmod("hash", F.lit(blocks)) == b).toArrow()
        names, numbers = np.unique(np.array(rows["item"].to_pylist(), object), return_inverse=True)
        yield _index(rows.set_column(rows.schema.get_field_index("item"), "item", pa.array(numbers.astype(np.int64)))), names.tolist()


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                            item: str = "item_id", item_text: str = "text", block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Per document: key, n_words, spans (first and last word of hit stretches, last left out), items (ids as text).

    Words are runs of letters, digits and non-ASCII characters with A-Z folded.
    Null and empty texts have no words and no hits, and items without words never
    occur.  Items that share an id count once; items without an id are left out.
    With several blocks, ``key`` must be unique.
    """
    found = []
    for index, names in _indexes(benchmark, item, item_text, block_windows):
        hits = documents.select(F.col(key), _scan(F.col(text), index).alias("hit"))
        found.append(hits.select(key, "hit.n_words", "hit.spans", _names(F.col("hit.items"), names).alias("items")))
    if len(found) == 1:
        return found[0]
    everything = functools.reduce(DataFrame.unionByName, found)
    gathered = everything.groupBy(key).agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return gathered.withColumn("spans", _merged(F.col("spans")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The documents without any benchmark passage, all columns unchanged."""
    for index, _ in _indexes(benchmark, item, item_text, block_windows):
        documents = documents.where(F.size(_scan(F.col(text), index)["spans"]) == 0)
    return documents


def _names(numbers: Column, names: list[str]) -> Column:
    """Item numbers as item ids."""

    @F.arrow_udf("array<string>")
    def named(found: pa.Array) -> pa.Array:
        return lists(pa.array(names, pa.string()).take(found.flatten()), found.value_lengths().to_numpy(zero_copy_only=False))

    return F.when(F.size(numbers) > 0, named(numbers)).otherwise(F.array().cast("array<string>"))
