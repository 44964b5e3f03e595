"""Probability of texts under a word model whose pair counts live in a Bloom filter.

Word counts are exact and cover every training text.  Words that make up at least one
in ``SHARE`` tokens are called frequent; by arithmetic there are at most ``SHARE`` of
them, whatever the size of the corpus, so their table can go to every worker.  They
make up most of any text.  The rest is joined with the full table of counts, where by
definition no word is a hot key.

All pairs of neighbouring words are counted as well, and every one enters a
log-frequency Bloom filter: a pair is added once for every power of ``STEP`` that its
count reaches.  Asking for level after level until one is missing gives the count back,
rounded down to a power.  The filter grows with the number of distinct pairs.  It is
therefore built in parts by the workers and sent out in blocks of bounded size; texts
are read once for each block, and each token is scored with the block that holds its
pair.  What the blocks leave open, the counts of rare words, is joined once for all of
them.  A rare word's count lies in the same part as the pairs that it begins.

Pair and word probabilities are interpolated so that the probabilities after each word
add up to one, after a rare word up to the rounding of its count.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.words import NOT_SPACE, U64, hash_words, lists, mix, slices
from candlewick.session import shared_dir

SHARE = 1 << 20
STEP = 1.5
PAIR_WEIGHT = 0.5
BITS_PER_ENTRY = 16
END = int(mix(np.array([0xE0D], U64))[0])  # stands after every text, and so before the first word
PRIOR = 0.1
TALLY_BYTES = 8 << 20  # text whose words are counted together before they leave a worker
SCORED_BYTES = 2 << 20  # text scored at once
PART_TOKENS = 4 << 20  # training tokens for each part of the pair filter
BLOCK_BYTES = 64 << 20  # parts sent to the workers at once
RARE = 1 << 31  # marks the numbers of words outside the table of frequent ones


class CountFilter:
    """Counts of 64-bit keys, rounded down to the first whole number from a power of ``step``."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, step: float = STEP):
        self.step = step
        levels = self.level(counts)
        self.top = int(levels.max(initial=0))
        words = max(1024, int(levels.sum()) * BITS_PER_ENTRY // 64)
        self.bits = np.zeros(words, U64)
        for level in range(1, self.top + 1):
            at, mask = self._place(keys[levels >= level], level)
            np.bitwise_or.at(self.bits, at, mask)

    @classmethod
    def stored(cls, bits: bytes, top: int) -> CountFilter:
        """A filter from the bits and the highest level of another."""
        out = cls(np.zeros(0, U64), np.zeros(0, np.int64))
        out.bits, out.top = np.frombuffer(bits, U64), top
        return out

    def level(self, counts: np.ndarray) -> np.ndarray:
        return 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(self.step) + 1e-9).astype(np.int64)

    def rounded(self, levels: np.ndarray) -> np.ndarray:
        return np.where(levels > 0, np.ceil(self.step ** (levels - 1.0) - 1e-6), 0.0)

    def _place(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The filter's word for each key at this level, and the six bits set there."""
        h = mix(keys.astype(U64) + U64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
        mask = np.zeros(len(h), U64)
        for k in range(6):
            mask |= U64(1) << ((h >> U64(6 * k)) & U64(63))
        return (mix(h) % U64(len(self.bits))).astype(np.int64), mask

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Rounded count of each key, 0 where it was never added."""
        found, asked = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level in range(1, self.top + 1):
            at, mask = self._place(keys[asked], level)
            asked = asked[self.bits[at] & mask == mask]
            found[asked] = level
        return self.rounded(found)


@dataclasses.dataclass
class Frequent:
    """Frequent words: sorted hashes and exact counts."""

    hashes: np.ndarray
    counts: np.ndarray

    def find(self, words: np.ndarray) -> np.ndarray:
        """Number of each word in the table, -1 if it isn't there."""
        if not len(self.hashes):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, -1)


@dataclasses.dataclass
class Block:
    """Some parts of the pair filter, by number."""

    parts: int  # of the whole filter
    numbers: range
    filters: dict[int, CountFilter]

    def counts(self, keys: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Rounded count of each key, 0 where it was never added or lies in another block."""
        out = np.zeros(len(keys))
        for number, stored in self.filters.items():
            at = np.flatnonzero(part == number)
            out[at] = stored.counts(keys[at])
        return out


@dataclasses.dataclass
class PairCounts:
    """The whole pair filter: a table (part, top, bits) with a row for each part that holds pairs."""

    table: DataFrame
    parts: int

    def blocks(self) -> Iterator[Block]:
        """All parts in order, as many at a time as fit ``BLOCK_BYTES``."""
        size = dict(self.table.select("part", F.length("bits")).collect())
        first = total = 0
        for number in range(self.parts):
            if number > first and total + size.get(number, 0) > BLOCK_BYTES:
                yield self._block(range(first, number))
                first, total = number, 0
            total += size.get(number, 0)
        yield self._block(range(first, self.parts))

    def _block(self, numbers: range) -> Block:
        rows = self.table.where(F.col("part").between(numbers[0], numbers[-1])).select("part", "top", "bits").toArrow()
        return Block(self.parts, numbers, {n: CountFilter.stored(b.as_buffer(), t) for n, t, b in zip(rows["part"].to_pylist(), rows["top"].to_pylist(), rows["bits"])})

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Rounded counts of pairs that begin with a frequent word."""
        part = _part(keys.astype(U64), self.parts)
        return sum(block.counts(keys, part) for block in self.blocks())


@dataclasses.dataclass
class LanguageModel:
    """What the workers need, and the table of all word counts (word, n)."""

    counts: DataFrame
    tokens: int
    distinct: int
    frequent: Frequent
    pairs: PairCounts
    followed: np.ndarray  # for each frequent word the share of its uses that the pairs cover

    def word_probability(self, count):
        return (count + PRIOR) / (self.tokens + PRIOR * (self.distinct + 1))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text's tokens begin."""
    words, bounds = hash_words(texts, NOT_SPACE)
    return np.insert(words, bounds[1:], U64(END)), bounds + np.arange(len(bounds))


def _tally(text: Column, keys) -> Column:
    """array<struct<key, n>> of the keys that ``keys`` makes of each batch; one text carries them for its slice."""

    @F.arrow_udf("array<struct<key:bigint,n:bigint>>")
    def tallied(texts: pa.Array) -> pa.Array:
        found, numbers, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for part in slices(texts, TALLY_BYTES):
            unique, n = np.unique(keys(*tokens(part)), return_counts=True)
            found.append(unique.view(np.int64))
            numbers.append(n)
            sizes += [len(unique), *[0] * (len(part) - 1)]
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(numbers))], ["key", "n"])
        return lists(rows, np.array(sizes, np.int64))

    return tallied(text)


def _totals(texts: DataFrame, text: str, keys) -> DataFrame:
    return texts.select(F.explode(_tally(F.col(text), keys)).alias("t")).groupBy("t.key").agg(F.sum("t.n").alias("n"))


def _part(x: np.ndarray, parts: int) -> np.ndarray:
    return (mix(x ^ U64(0x9A27)) % U64(parts)).astype(np.int32)


@dataclasses.dataclass
class Pairs:
    """Each token with the word before it: hashes, table numbers (-1 if rare), key and part of the filter."""

    word: np.ndarray
    before: np.ndarray
    word_at: np.ndarray
    before_at: np.ndarray
    key: np.ndarray
    part: np.ndarray
    own_key: np.ndarray  # under which the count of a rare word before stands

    def take(self, chosen: np.ndarray) -> Pairs:
        return Pairs(*(getattr(self, f.name)[chosen] for f in dataclasses.fields(self)))


def _pairs(words: np.ndarray, bounds: np.ndarray, frequent: Frequent, parts: int) -> Pairs:
    def before(values: np.ndarray, end) -> np.ndarray:
        out = np.roll(values, 1)
        out[bounds[:-1]] = end
        return out

    at = frequent.find(words)
    previous, previous_at = before(words, U64(END)), before(at, frequent.find(np.array([END], U64))[0])
    number = np.where(at >= 0, at.astype(U64), U64(RARE) | words >> U64(33))
    rare, top = previous_at < 0, U64(1 << 63)
    # 48 bits of a hash tell the pairs of one part apart and take less room on the way to it.
    key = np.where(rare, top | mix(previous * U64(3) + words) >> U64(16), previous_at.astype(U64) << U64(32) | number)
    return Pairs(words, previous, at, previous_at, key, _part(np.where(rare, previous, key), parts), top | mix(previous) >> U64(16))


def _tally_pairs(text: Column, frequent: Frequent, parts: int) -> Column:
    """array<struct<part, keys, counts>>: for each slice of texts the pairs it holds, by part of the filter."""

    @F.arrow_udf("array<struct<part:int,keys:binary,counts:binary>>")
    def tallied(texts: pa.Array) -> pa.Array:
        rows, sizes = [], []
        for piece in slices(texts, TALLY_BYTES):
            found = _pairs(*tokens(piece), frequent, parts)
            rare = found.before_at < 0
            keys, part = np.append(found.key, found.own_key[rare]), np.append(found.part, found.part[rare])
            order = np.argsort(part, kind="stable")
            keys, ends = keys[order], np.cumsum(np.bincount(part, minlength=parts))
            held = len(rows)
            for number, own in enumerate(np.split(keys, ends[:-1])):
                if len(own):
                    unique, n = np.unique(own, return_counts=True)
                    # Sorted keys compress well when their first bytes lie together.
                    rows.append({"part": number, "keys": unique.view(np.uint8).reshape(-1, 8).T.tobytes(), "counts": n.astype(np.int32).tobytes()})
            sizes += [len(rows) - held, *[0] * (len(piece) - 1)]
        return lists(pa.array(rows, pa.struct([("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])), np.array(sizes, np.int64))

    return tallied(text)


def _build_part(group: pa.Table) -> pa.Table:
    """One part of the filter, and how often it holds each frequent word as the first of a pair."""
    keys = np.concatenate([np.frombuffer(k.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(U64).ravel() for k in group["keys"]])
    counts = np.concatenate([np.frombuffer(n.as_buffer(), np.int32) for n in group["counts"]])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, counts = keys[first], np.add.reduceat(counts, first, dtype=np.int64)
    stored = CountFilter(keys, counts)
    begins = keys < U64(1 << 63)
    held = np.bincount((keys[begins] >> U64(32)).astype(np.int64), stored.rounded(stored.level(counts[begins])))
    at = np.flatnonzero(held)
    followed = lists(pa.StructArray.from_arrays([pa.array(at), pa.array(held[at])], ["at", "n"]), np.array([len(at)]))
    return pa.table({"part": group["part"][:1], "top": pa.array([stored.top], pa.int32()), "bits": pa.array([stored.bits.tobytes()]), "followed": followed})


def train(texts: DataFrame, text: str = "text", share: int = SHARE) -> LanguageModel:
    """Learn from all texts; null and empty ones count as a lone end.

    The table of counts is checkpointed in the cluster's shared folder, because
    training and scoring read it several times.
    """
    spark: SparkSession = texts.sparkSession
    shared_dir(spark)
    counts = _totals(texts, text, lambda words, _: words).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    least = total / share
    common = counts.where(F.col("n") >= least).toArrow()
    order = np.argsort(common["key"].to_numpy().view(U64))
    frequent = Frequent(common["key"].to_numpy().view(U64)[order], common["n"].to_numpy()[order])
    parts = max(1, -(-total // PART_TOKENS))
    tallies = texts.select(F.explode(_tally_pairs(F.col(text), frequent, parts)).alias("t")).select("t.*")
    stored = tallies.groupBy("part").applyInArrow(_build_part, "part int, top int, bits binary, followed array<struct<at:bigint,n:double>>").checkpoint()
    sums = stored.select(F.explode("followed").alias("f")).groupBy("f.at").agg(F.sum("f.n").alias("n")).toArrow()
    followed = np.zeros(len(frequent.hashes))
    followed[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return LanguageModel(counts, total, distinct, frequent, PairCounts(stored, parts), np.minimum(followed / np.maximum(frequent.counts, 1), 1.0))


_SCORED = "n_tokens long, n_known long, base double, score double, rare array<struct<word:bigint,paired:float,rest:float,n:int>>"


def _score_block(text: Column, sent: Broadcast) -> Column:
    """Scores of each text's frequent words whose pairs lie in the block, and its rare ones with what their pairs add."""

    @F.arrow_udf(_SCORED)
    def scored(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_score_part(part, *sent.value) for part in slices(texts, SCORED_BYTES)] or [_score_part(texts, *sent.value)])

    return scored(text)


def _score_part(texts: pa.Array, model: LanguageModel, block: Block) -> pa.Array:
    words, bounds = tokens(texts)
    owner, n = np.repeat(np.arange(len(texts)), np.diff(bounds)), len(texts)
    pairs = _pairs(words, bounds, model.frequent, block.parts)
    if len(block.numbers) < block.parts:
        chosen = np.flatnonzero((pairs.part >= block.numbers[0]) & (pairs.part <= block.numbers[-1]))
        pairs, owner = pairs.take(chosen), owner[chosen]
    known, common = pairs.word_at >= 0, pairs.before_at >= 0
    uses, followed = np.zeros(len(owner)), np.ones(len(owner))
    uses[common], followed[common] = model.frequent.counts[pairs.before_at[common]], model.followed[pairs.before_at[common]]
    uses[~common] = block.counts(pairs.own_key[~common], pairs.part[~common])
    seen = np.flatnonzero(uses)
    paired, rest = np.zeros(len(owner)), np.where(uses > 0, 1 - PAIR_WEIGHT * followed, 1.0)
    paired[seen] = PAIR_WEIGHT * np.minimum(block.counts(pairs.key[seen], pairs.part[seen]) / uses[seen], 1.0)
    alone = model.word_probability(model.frequent.counts[pairs.word_at[known]])
    base, score = np.zeros(len(owner)), np.zeros(len(owner))
    base[known], score[known] = np.log10(alone), np.log10(paired[known] + rest[known] * alone)
    # A rare word's own probability follows from its exact count, after the join.
    rare = np.flatnonzero(~known)
    paired, rest = paired.astype(np.float32), rest.astype(np.float32)
    rare = rare[np.lexsort((rest[rare], paired[rare], pairs.word[rare], owner[rare]))]
    new = np.ones(len(rare), bool)
    new[1:] = np.any([x[rare][1:] != x[rare][:-1] for x in (owner, pairs.word, paired, rest)], axis=0)
    first = np.flatnonzero(new)
    at = rare[first]
    rows = pa.StructArray.from_arrays([pa.array(pairs.word[at].view(np.int64)), pa.array(paired[at]), pa.array(rest[at]), pa.array(np.diff(np.append(first, len(rare))), pa.int32())], ["word", "paired", "rest", "n"])
    columns = [np.bincount(owner, minlength=n), np.bincount(owner, known, minlength=n).astype(np.int64), np.bincount(owner, base, minlength=n), np.bincount(owner, score, minlength=n)]
    return pa.StructArray.from_arrays([*map(pa.array, columns), lists(rows, np.bincount(owner[at], minlength=n))], ["n_tokens", "n_known", "base", "score", "rare"])


def score(texts: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per key: n_tokens, n_known (seen in training), base_score (words alone) and score, as log10 probabilities.

    Null and empty texts consist of an end.  Keys must be unique.
    """
    spark = texts.sparkSession
    folder = f"{shared_dir(spark)}/scored-{uuid.uuid4().hex}"
    for number, block in enumerate(model.pairs.blocks()):
        sent = spark.sparkContext.broadcast((dataclasses.replace(model, counts=None, pairs=None), block))
        parts = texts.select(F.col(key).alias("key"), _score_block(F.col(text), sent).alias("s"))
        parts.write.option("compression", "zstd").parquet(f"{folder}/{number}")
        sent.destroy()
    scored = spark.read.schema(parts.schema).parquet(f"{folder}/*")
    found = scored.select("key", "s.n_tokens", "s.n_known", F.col("s.base").alias("base_score"), "s.score")
    counts = model.counts.select(F.col("key").alias("word"), F.col("n").alias("seen"))
    rare = scored.select("key", F.explode("s.rare").alias("r")).select("key", "r.*").join(counts, "word", "left")
    alone = model.word_probability(F.coalesce("seen", F.lit(0)))
    rest = rare.select(
        "key", F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("seen") > 0, F.col("n")).otherwise(0).cast("long").alias("n_known"),
        (F.col("n") * F.log10(alone)).alias("base_score"), (F.col("n") * F.log10(F.col("paired") + F.col("rest") * alone)).alias("score"),
    )
    return found.unionByName(rest).groupBy(F.col("key").alias(key)).agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
