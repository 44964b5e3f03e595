"""Alignment of two tokenizers' tokens, text by text, and how firmly their ids belong together.

Both tokenizers cut the same bytes, so their tokens can be merged like two sorted lists
of end offsets.  All texts of a slice are merged in lockstep: one NumPy vector holds a
pointer into each tokenizer's tokens for every text.  A step notes the pair of tokens
that each text's pointers stand on (a link) and whether both end there (a cut), then
moves the pointers whose token ends first.  Finished texts leave the vector.  Long texts
enter it as several stretches, so that no text keeps a slice waiting.

``align`` gives the groups between cuts and each text's linked id pairs.  ``link_strength``
then counts every id pair over all texts.  Pairs that make up at least one in ``SHARE``
links are at most ``SHARE`` in number, whatever the size of the corpus; their counts go to
every worker.  The rest is joined, where by definition no pair is a hot key.
"""

from __future__ import annotations

import functools
import itertools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm import tokenization
from candlewick.llm.words import lists, slices
from candlewick.session import shared_dir

SLICE = 2 << 20  # bytes of text merged at once
STRETCH = 256  # tokens of the first tokenizer that one pointer passes at most
TABLE_IDS = 8 << 20  # ids kept of words met before
SHARE = 1 << 20

#: How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space at which both tokenizers can be applied to each side by itself.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes in order for
    the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_lengths(words: list[str]) -> np.ndarray:
    return pc.binary_length(pa.array(words, pa.string())).to_numpy(zero_copy_only=False).astype(np.int64)


def is_crowded(word: str) -> bool:
    """Whether a space before or after the word has more white space, or nothing, beside it."""
    return not word or word != word.strip()


class ByteLevelTokenizer:
    """The byte-level BPE tokenizer of a JSON definition; special tokens in a text are plain text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        alphabet, special = byte_alphabet(), {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, entry)): i for entry, i in parts["model"]["vocab"].items() if entry not in special}
        merged = [bytes(map(alphabet.__getitem__, "".join(m.split(" ") if isinstance(m, str) else m))) for m in parts["model"]["merges"]]
        if parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel" or sorted(merged, key=ranks.__getitem__) != merged:
            raise ValueError("not a plain byte-level tokenizer whose ids follow the order of its merges")
        self.own = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for piece, i in ranks.items():
            self.sizes[i] = len(piece)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, a space before each, and where each word's ids end."""
        if any(map(is_crowded, words)):
            ids = np.fromiter(itertools.chain.from_iterable(self.own.encode_ordinary(" " + w) for w in words), np.int32)
        else:  # the words don't change each other's ids
            ids = self.own.encode_to_numpy("".join([" " + w for w in words]), disallowed_special=())
        return ids, np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(byte_lengths(words) + 1), "right")


class PieceTokenizer:
    """A SentencePiece model, which puts a space before a text itself."""

    def __init__(self, model_proto: bytes):
        own = tokenization.Tokenizer(model_proto)
        if not own.by_chunk:
            raise ValueError("the model rewrites texts or joins words")
        self.own = own.model
        self.sizes = np.zeros(self.own.get_piece_size(), np.int64)  # unknown and control pieces give no text back
        for i in range(len(self.sizes)):
            if self.own.is_byte(i):
                self.sizes[i] = 1
            elif not self.own.is_unknown(i) and not self.own.is_control(i):
                self.sizes[i] = len(self.own.id_to_piece(i).replace(tokenization.MARKER, " ").encode())

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, a space before each, and where each word's ids end."""
        found = self.own.encode(words, num_threads=1)
        return np.fromiter(itertools.chain.from_iterable(found), np.int32), np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))


class Ids:
    """Id sequences one after the other, found by number."""

    def __init__(self):
        self.flat, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, ids: np.ndarray, ends: np.ndarray) -> None:
        self.ends = np.append(self.ends, len(self.flat) + ends)
        self.flat = np.append(self.flat, ids.astype(np.int32))

    def take(self, numbers: np.ndarray, owner: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
        """The chosen sequences joined, and how many ids each owner has."""
        size = self.ends[numbers + 1] - self.ends[numbers]
        at = np.repeat(self.ends[numbers] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return self.flat[at], np.bincount(owner, size, owners).astype(np.int64)


class TokenTable:
    """Both tokenizers' ids of texts; each distinct word is encoded once until the table is full."""

    def __init__(self, definition: str, model_proto: bytes):
        self.tokenizers = ByteLevelTokenizer(definition), PieceTokenizer(model_proto)
        self.sizes = [t.sizes for t in self.tokenizers]
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = Ids(), Ids()
        self.same, self.crowded = np.zeros(0, bool), np.zeros(0, bool)

    def _number(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def _learn(self, words: set[str]) -> None:
        """Encode what is new.  A word is the same again if its pieces are as long as it is: a marker in it becomes a space."""
        new = [w for w in words if w not in self.numbers]
        crowded = [w for w in new if is_crowded(w)]
        for group in ([w for w in new if not is_crowded(w)] if crowded else new, crowded):
            self.numbers.update(zip(group, itertools.count(len(self.numbers))))
            size, same = byte_lengths(group) + 1, np.ones(len(group), bool)
            for tokenizer, ids in zip(self.tokenizers, self.ids):
                found, ends = tokenizer.encode(group)
                given = np.append(0, np.cumsum(tokenizer.sizes[found]))[np.append(0, ends)]
                same &= np.diff(given) == size
                ids.add(found, ends)
            self.same = np.append(self.same, same)
            self.crowded = np.append(self.crowded, np.full(len(group), group is crowded))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer all texts' ids, joined, and how many each text has.

        Texts that are empty, or that a tokenizer's ids don't give back, have none.
        """
        if max(len(ids.flat) for ids in self.ids) > TABLE_IDS:
            self.clear()
        words = [t.split(" ") if t else [] for t in texts]
        self._learn(set().union(*words))
        found = [self._number(w) for w in words]
        # White space beside a space belongs to its word.
        joined = {i: LONE_SPACE.split(texts[i]) for i, own in enumerate(found) if self.crowded[own].any()}
        self._learn(set().union(*joined.values()))
        found = [self._number(joined[i]) if i in joined else own for i, own in enumerate(found)]
        found = [own if self.same[own].all() else own[:0] for own in found]
        owner = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        return [ids.take(np.concatenate([np.zeros(0, np.int64), *found]), owner, len(texts)) for ids in self.ids]


def merge(end_a: np.ndarray, end_b: np.ndarray, starts: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts between two ways to cut the same bytes, given the end offsets of their tokens.

    ``starts`` lists the first token of each text in ``end_a``; both ways cut between
    texts.  Returns both tokens of every link, in no order, and which tokens of each side
    end together with one of the other.
    """
    cut_a, cut_b = np.zeros(len(end_a), bool), np.zeros(len(end_b), bool)
    sizes = np.diff(np.append(starts, len(end_a)))
    pieces = -(-sizes // stretch)
    a = np.repeat(starts - stretch * (np.cumsum(pieces) - pieces), pieces) + stretch * np.arange(pieces.sum())
    stop = np.append(a[1:], len(end_a))
    b = np.searchsorted(end_b, np.append(0, end_a)[a], "right")
    links_a, links_b = [a[:0]], [b[:0]]
    while len(a):
        links_a.append(a)
        links_b.append(b)
        ends, others = end_a[a], end_b[b]
        both = ends == others
        cut_a[a[both]] = cut_b[b[both]] = True
        a, b = a + (ends <= others), b + (others <= ends)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.concatenate(links_a), np.concatenate(links_b), cut_a, cut_b


@functools.cache
def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all numbers below ``size``, each packed into eight bytes, and their lengths."""
    names = [str(i).encode() for i in range(size)]
    return np.frombuffer(b"".join(n.ljust(8, b"\0") for n in names), "<u8"), np.array([len(n) for n in names])


def group_texts(ids: tuple[np.ndarray, np.ndarray], cuts: tuple[np.ndarray, np.ndarray], groups: np.ndarray, sizes: tuple[int, int]) -> pa.Array:
    """``a1,a2|b1;a3|b2`` for each text; without groups ''.

    ``cuts`` says for each id whether its group ends there, ``groups`` how many groups
    each text has, and ``sizes`` how many ids there are, ten million at most.
    """
    digits, length = _digits(max(sizes))
    before = [np.cumsum(c) - c for c in cuts]  # groups finished before each token
    total = [np.append(0, np.flatnonzero(c) + 1) for c in cuts]  # tokens in the first groups
    place = np.arange(len(ids[0])) + total[1][before[0]], np.arange(len(ids[1])) + total[0][before[1] + 1]
    packed, width = np.empty(sum(map(len, ids)), "<u8"), np.empty(sum(map(len, ids)), np.int64)
    for own, at, cut, mark in zip(ids, place, cuts, b"|;"):
        size = length[own]
        packed[at] = digits[own] | np.where(cut, np.uint64(mark), np.uint64(ord(","))) << (8 * size).astype("u8")
        width[at] = size + 1
    text = packed.tobytes().translate(None, b"\0").decode("ascii")
    ends = np.append(0, np.cumsum(width))[(total[0] + total[1])[np.append(0, np.cumsum(groups))]].tolist()
    return pa.array([text[i : max(i, j - 1)] for i, j in itertools.pairwise(ends)], pa.string())


def align_texts(texts: pa.Array, table: TokenTable) -> pa.StructArray:
    """The fields of ``align`` for one slice of texts."""
    (a, n_a), (b, n_b) = table.encode([t or "" for t in texts.to_pylist()])
    end_a, end_b = (np.cumsum(size[ids]) for ids, size in zip((a, b), table.sizes))
    link_a, link_b, cut_a, cut_b = merge(end_a, end_b, (np.cumsum(n_a) - n_a)[n_a > 0])
    groups = np.diff(np.append(0, np.cumsum(cut_a))[np.append(0, np.cumsum(n_a))])
    many = [len(size) for size in table.sizes]
    pair = np.repeat(np.arange(len(texts)), n_a)[link_a] * many[0] + a[link_a]
    pair = np.sort(pair * many[1] + b[link_b])
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
    owner, pairs = np.divmod(pair[first], many[0] * many[1])
    times = np.diff(np.append(first, len(pair)))
    linked = pa.StructArray.from_arrays([*(pa.array(x, pa.int32()) for x in (pairs // many[1], pairs % many[1], times))], ["a", "b", "n"])
    fields = {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(groups),
        "groups": group_texts((a, b), (cut_a, cut_b), groups, many),
        "pairs": lists(linked, np.bincount(owner, minlength=len(texts))),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class _Lazily:
    """A token table that each task builds when it first needs one, and that goes with the task."""

    def __init__(self, definition: str, model_proto: bytes):
        self.definition, self.model_proto = definition, model_proto

    @functools.cached_property
    def table(self) -> TokenTable:
        return TokenTable(self.definition, self.model_proto)


def align(text: Column, definition: str, model_proto: bytes) -> Column:
    """struct<n_a, n_b, n_groups, groups, pairs> of each text, from a byte-level tokenizer (a) and a SentencePiece model (b).

    ``groups`` lists the ids between common ends as ``a1,a2|b1;a3|b2``.  ``pairs`` holds
    each pair of ids whose tokens overlap, with the number of times.  Texts that are null or
    empty, and those that either tokenizer doesn't give back byte by byte, have no tokens:
    their numbers are 0 and their groups ''.
    """
    lazily = _Lazily(definition, model_proto)

    @F.arrow_udf("n_a long, n_b long, n_groups long, groups string, pairs array<struct<a:int,b:int,n:int>>")
    def aligned(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([align_texts(part, lazily.table) for part in slices(texts, SLICE)] or [align_texts(texts, lazily.table)])

    return aligned(text)


def link_strength(aligned: DataFrame, key: str = "doc_id", pairs: str = "pairs", share: int = SHARE) -> DataFrame:
    """Per key: n_links, n_best (links with a partner that none of their b id's other partners beats) and count_sum.

    A link counts as often as its pair of ids is linked in all rows together.  ``aligned``
    is read several times and should be a written table.  Rows that share a key, and those
    without one, are summed up.
    """
    shared_dir(aligned.sparkSession)
    links = aligned.select(F.col(key).alias("key"), F.explode(pairs).alias("p")).select("key", "p.b", (F.shiftleft(F.col("p.a").cast("long"), 32) + F.col("p.b")).alias("pair"), "p.n")
    counts = links.groupBy("pair", "b").agg(F.sum("n").alias("count"))
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    counts = counts.join(best, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    frequent = F.broadcast(counts.where(F.col("count") >= total / share))
    rare = links.join(frequent, "pair", "left_anti").join(counts.where(F.col("count") < total / share), "pair")
    counted = links.join(frequent, "pair").select("key", "n", "count", "best").unionByName(rare.select("key", "n", "count", "best"))
    sums = counted.groupBy("key").agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    keys = aligned.select(F.col(key).alias("key")).distinct()
    filled = keys.join(sums, keys["key"].eqNullSafe(sums["key"]), "left").select(keys["key"].alias(key), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")))
    return filled
