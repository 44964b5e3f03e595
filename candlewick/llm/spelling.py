"""Groups of spelling variants: words one letter apart, led by the more frequent one.

Two words that differ by one inserted, deleted or replaced letter hold almost the same
letters.  Seen as a binary vector with a place for the first, second, ... occurrence of each
letter, they differ in two places at most.  The places are dealt into parts, so that all
but two parts agree; every choice of that many parts gives a signature (PartEnum), and such
words always share one.

Words made of the same syllables share their letters in any order.  A signature is
therefore joined together with a stretch of the word: wherever the one letter lies, the
first two thirds, the last two thirds, or both outer thirds stay as they are.  Words that
share a signature and a stretch are compared letter by letter.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.words import U64, lists, mix, slices
from candlewick.session import shared_dir

#: Latin letters: ASCII and U+00C0 to U+00FF.  Capitals A-Z are folded before.
RUN = "[a-z\\u00C0-\\u00FF]"

PARTS = 3
APART = 2  # places in which the letters of two words may differ
TALLY_BYTES = 32 << 20  # text whose words are counted together before they leave a worker


def _tally(text: Column, least: int) -> Column:
    run = re.compile(f"{RUN}{{{least},}}")

    @F.arrow_udf("array<struct<word:string,n:bigint>>")
    def tallied(texts: pa.Array) -> pa.Array:
        words, numbers, sizes = [], [], []
        for part in slices(texts, TALLY_BYTES):
            counts: Counter[str] = Counter()
            for text in part.to_pylist():
                counts.update(run.findall((text or "").encode().lower().decode()))
            words += counts.keys()
            numbers += counts.values()
            sizes += [len(counts), *[0] * (len(part) - 1)]
        rows = pa.StructArray.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])
        return lists(rows, np.array(sizes, np.int64))

    return tallied(text)


def count_words(documents: DataFrame, text: str = "text", least: int = 5) -> DataFrame:
    """(word, n): how often each run of at least ``least`` Latin letters occurs in all texts, A-Z in lower case."""
    return documents.select(F.explode(_tally(F.col(text), least)).alias("t")).groupBy("t.word").agg(F.sum("t.n").alias("n"))


def letter_signatures(words: pa.Array) -> np.ndarray:
    """One row for each word: a hash of the letters in every choice of all but ``APART`` parts."""
    text = words.to_pylist()
    letters = np.frombuffer("".join(text).encode("utf-32-le"), "<u4").astype(U64)
    owner = np.repeat(np.arange(len(text)), [len(w) for w in text])
    order = np.lexsort((letters, owner))
    letters, owner = letters[order], owner[order]
    new = np.append(True, (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1]))[: len(letters)]
    nth = np.arange(len(letters)) - np.maximum.accumulate(np.where(new, np.arange(len(letters)), 0))
    place = mix(letters << U64(32) | nth.astype(U64))
    sums = np.zeros((len(text), PARTS), U64)
    np.add.at(sums, (owner, (place % U64(PARTS)).astype(np.int64)), mix(place))
    sums = mix(sums + np.arange(PARTS, dtype=U64))
    chosen = list(itertools.combinations(range(PARTS), PARTS - APART))
    return np.stack([mix(sums[:, c].sum(axis=1, dtype=U64)) for c in chosen], axis=1)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _signatures(words: pa.Array) -> pa.Array:
    found = letter_signatures(words)
    return lists(pa.array(found.ravel().view(np.int64)), np.full(len(words), found.shape[1]))


def _keys(word: Column, signatures: Column, spare: int) -> Column:
    """A hash for each signature and unchanged stretch, for partners with ``spare`` letters less or as many."""
    size = F.length(word) - spare
    outer = F.floor((size + 1) / 3).cast("int")
    first, last = lambda n: F.left(word, n), lambda n: F.right(word, n)
    stretches = first(size - outer), last(size - outer), F.concat(first(outer), last(outer))

    def joined(number: int, stretch: Column) -> Column:
        return F.transform(signatures, lambda s: F.xxhash64(s, F.lit(number), size, stretch))

    return F.flatten(F.array(*(joined(*s) for s in enumerate(stretches))))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs in (word, n) that one insertion, deletion or replacement turns into each other.

    Each pair comes in both directions, and may come more than once.
    """
    signed = words.select("word", "n", _signatures("word").alias("s")).checkpoint()
    shorter = signed.select("word", "n", F.explode(_keys(F.col("word"), F.col("s"), 0)).alias("key"))
    same = F.transform(_keys(F.col("word"), F.col("s"), 0), lambda k: F.struct(k.alias("key"), F.lit(False).alias("longer")))
    longer = F.transform(_keys(F.col("word"), F.col("s"), 1), lambda k: F.struct(k.alias("key"), F.lit(True).alias("longer")))
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.concat(same, longer)).alias("k")).select("near", "near_n", "k.*")
    pairs = shorter.join(other, "key").where((F.col("longer") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def variant_groups(words: DataFrame, times: int = 2) -> DataFrame:
    """Per row of (word, n): its form, root, n_near and form_n.

    A word's form is the most frequent word one letter away, if that is at least
    ``times`` as frequent; of equally frequent ones the first in code-point order.  The
    root is where following the forms ends.  Words without a form have null there and
    are their own root.  Words must be distinct, not null and not empty.
    """
    shared_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    near = near_words(words).repartition("word").dropDuplicates(["word", "near"])
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))["near"].alias("near"), F.max("near_n").alias("near_n"))
    frequent = F.col("near_n") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("near")).alias("form"), F.when(frequent, F.col("near_n")).alias("form_n"),
    ).withColumn("root", F.coalesce("form", "word")).checkpoint()
    # Each round doubles the steps that a root has followed.
    roots = found.where("form is not null").select("word", "root").checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            break
    return found.drop("root").join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
