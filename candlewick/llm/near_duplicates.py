"""Groups of near-duplicate documents by exact Jaccard similarity of word n-grams.

Two sets whose similarity reaches the threshold differ in at most ``k`` elements, and
``k`` follows from their sizes.  All possible elements are dealt into parts, so few that
in one of them the sets differ at most once; that part is dealt again into three
sub-parts, two of which must then agree completely (PartEnum).  Every pair of sub-parts
gives a signature, so similar sets always share one and dissimilar sets rarely do.
Sets are compared within bands of similar size, since the number of parts depends on it.

A pair of sub-parts that holds few of a set's elements, or none, is shared by chance with
many others.  There are therefore more parts than needed, and each set leaves out its
weakest signatures, as far as the spare parts make up for them (see ``signatures``).

Sets that share a signature are candidates.  Parity sketches of a few bits an element
then rule out most false ones without their elements: the bits in which two sketches
differ are never more than the elements in which the sets do.  A hot signature, such as that of thousands
of edited copies, is not expanded into pairs: its sets gather around the one that shares
most signatures, are dealt into blocks, and each task compares two blocks by a matrix
product and returns only the links that hold its groups together.  No pair that shares a
signature is left out, so the components are exact.  Copies count as one set throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components, labelled
from candlewick.llm.samples import in_small_batches
from candlewick.llm.words import U64, combine, hash_words, lists, mix, slices
from candlewick.session import shared_dir

BAND_RATIO = 1.5
SUB_PARTS = 3
SPARE_PARTS = 0.1  # parts beyond those needed, as a share of them; at least one
BLOCK_SETS = 1024
BLOCK_SKETCHES = 8192
BLOCK_ELEMENTS = 1 << 20
COLUMNS = 4096
SLICE = 2 << 20  # bytes of text whose sets are held at once
BROADCAST_SETS = 2_000_000  # ids sent to all workers at most (16 MB); above that, texts are shuffled


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, and where each text's begin.

    A text with fewer words than ``words`` has its whole sequence as one element.
    """
    found, bounds = hash_words(texts)
    grams, sets, size = combine(found, words), [np.zeros(0, U64)], [0]
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        own = np.sort(grams[a : b - words + 1] if b - a >= words else combine(found[a:b], b - a) if b > a else found[:0])
        if len(own) > 1:
            own = own[np.append(True, own[1:] != own[:-1])]
        sets.append(own)
        size.append(len(own))
    return np.concatenate(sets), np.cumsum(size)


def set_ids(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set; meaningless for empty ones."""
    sums = np.append(U64(0), np.cumsum(mix(elements + U64(1))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(U64))


def differences(size: np.ndarray, percent: int) -> np.ndarray:
    """Most elements in which two similar sets of at most this size can differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def parity_sketches(elements: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each set the parity of its elements in one or two slots an element, as packed bits.

    The number of slots is a power of two, so a sketch can be folded to any smaller one.
    """
    size = np.diff(bounds)
    slots = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))
    first = np.cumsum(slots) - slots
    place = (mix(elements ^ U64(0xA5A5)) & np.repeat(slots - 1, size).astype(U64)).astype(np.int64) + np.repeat(first, size)
    packed = np.packbits((np.bincount(place, minlength=int(slots.sum())) & 1).astype(bool), bitorder="little")
    ends = np.append(0, np.cumsum(slots // 8)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(packed)])


def _folded(sketch: bytes, words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(sketch, U64).reshape(-1, words), axis=0)


def possible_partners(size: np.ndarray, sketches: list[bytes], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to one on the other side, as far as sizes and sketches tell."""
    keep = np.zeros(len(size), bool)
    words = np.array([len(s) // 8 for s in sketches])
    for width in np.unique(words):
        # Two sketches are compared at the width of the smaller one.
        bits = {x: _folded(sketches[x], width) for x in np.flatnonzero(words >= width)}
        for a, b in ((left, right), (right, left)):
            a, b = a[words[a] == width], b[words[b] >= width]
            b = b[np.argsort(size[b], kind="stable")]
            if not len(a) or not len(b):
                continue
            others = np.array([bits[x] for x in b])
            first, last = np.searchsorted(size[b] * 100, size[a] * percent), np.searchsorted(size[b] * percent, size[a] * 100, "right")
            for x, low, high in zip(a, first, last):
                apart = np.bitwise_count(others[low:high] ^ bits[x]).sum(axis=1, dtype=np.int64)
                near = b[low:high][apart * (100 + percent) <= (size[b[low:high]] + size[x]) * (100 - percent)]
                near = near[near != x]
                keep[near] = True
                keep[x] |= len(near) > 0
    return keep


def signatures(elements: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets, and how many each set has.

    A set signs for its own size band and, if a similar set may be larger than that
    band, for the next one.  Sets that are this similar then share a signature.

    With ``spare`` more parts than needed, similar sets differ at most once in
    ``spare + 1`` parts or more.  Signatures are ordered by the number of elements they
    cover, then by value, and each set keeps those from a limit on, below which at most
    ``spare`` of its parts have any.  One of the parts in question thus lies wholly above
    the higher limit of two similar sets, and both keep the signature they share there.
    """
    size = np.diff(bounds)
    top = int(np.ceil(np.log(max(size.max(initial=1), 1) * 100 / percent) / np.log(BAND_RATIO))) + 2
    last = np.floor(BAND_RATIO ** np.arange(1, top + 1)).astype(np.int64)  # the largest size of each band
    own, next_one = np.searchsorted(last, size), np.searchsorted(last, size * 100 // percent)
    out, owners = [], []
    for band, chosen in ((own, size > 0), (next_one, next_one > own)):
        who = np.flatnonzero(chosen)
        needed = differences(last[band[who]], percent) // 2 + 1
        spare = np.ceil(needed * SPARE_PARTS).astype(np.int64)
        parts = needed + spare
        first = np.cumsum(parts) - parts
        many = size[who]
        at = np.repeat(bounds[:-1][who] - np.cumsum(many) + many, many) + np.arange(many.sum())
        h = mix(elements[at] ^ U64(0x5BD1E995))
        part = ((h >> U64(32)) * np.repeat(parts, many).astype(U64) >> U64(32)).astype(np.int64)
        place = (np.repeat(first, many) + part) * SUB_PARTS + (h & U64(0xFFFFFF)).astype(np.int64) % SUB_PARTS
        sums = np.zeros(int(parts.sum()) * SUB_PARTS, U64)
        np.add.at(sums, place, mix(h))
        sums = sums.reshape(-1, SUB_PARTS)
        held = np.bincount(place, minlength=sums.size).reshape(-1, SUB_PARTS)
        number = np.arange(len(sums)) - np.repeat(first, parts)
        name = mix(np.repeat(band[who], parts).astype(U64) << U64(40) | number.astype(U64))
        agreeing = sums.sum(axis=1, dtype=U64)[:, None] - sums
        found = mix(agreeing + mix(name[:, None] + np.arange(SUB_PARTS, dtype=U64)))
        covered = np.minimum(held.sum(axis=1)[:, None] - held, 255).astype(U64)
        strength = covered << U64(56) | found >> U64(8)
        weakest, owner = strength.min(axis=1), np.repeat(who, parts)
        limit = weakest[np.lexsort((weakest, owner))][first + spare]
        keep = strength >= np.repeat(limit, parts)[:, None]
        out.append(found[keep])
        owners.append(np.repeat(owner, keep.sum(axis=1)))
    owner = np.concatenate(owners)
    return np.concatenate(out)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(size))


def _sketch(text: Column, words: int, percent: int | None) -> Column:
    """struct<size, set_id> of each text's set, with its signatures if a threshold is given, else its parity sketch."""

    @F.arrow_udf("size long, set_id long, " + ("signatures array<bigint>" if percent else "parity binary"))
    def sketched(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts, SLICE) if len(texts) else [texts]:
            elements, bounds = shingle_sets(part, words)
            columns = {"size": pa.array(np.diff(bounds)), "set_id": pa.array(set_ids(elements, bounds).view(np.int64), mask=np.diff(bounds) == 0)}
            if percent:
                found, count = signatures(elements, bounds, percent)
                columns["signatures"] = lists(pa.array(found.view(np.int64)), count)
            else:
                columns["parity"] = parity_sketches(elements, bounds)
            parts.append(pa.StructArray.from_arrays(list(columns.values()), list(columns)))
        return pa.concat_arrays(parts)

    return sketched(text)


def _elements(text: Column, words: int) -> Column:
    """struct<set_id, elements> of each text's set."""

    @F.arrow_udf("set_id long, elements array<bigint>")
    def listed(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts, SLICE) if len(texts) else [texts]:
            elements, bounds = shingle_sets(part, words)
            parts.append(pa.StructArray.from_arrays([pa.array(set_ids(elements, bounds).view(np.int64)), lists(pa.array(elements.view(np.int64)), np.diff(bounds))], ["set_id", "elements"]))
        return pa.concat_arrays(parts)

    return listed(text)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all left with all right sets, by blocks of common elements."""
    common = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)), assume_unique=True)
    total = np.zeros((len(left), len(right)), np.float32)

    def rows(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
        out = np.zeros((len(sets), len(columns)), np.float32)
        for i, s in enumerate(sets):
            at = np.minimum(np.searchsorted(columns, s), len(columns) - 1)
            out[i, at[columns[at] == s]] = 1
        return out

    for k in range(0, len(common), COLUMNS):
        total += rows(left, common[k : k + COLUMNS]) @ rows(right, common[k : k + COLUMNS]).T
    return total.astype(np.int64)


def _links(percent: int):
    """For two blocks of candidate sets: links that connect all that similar pairs between the blocks connect."""

    def linked(group: pa.Table) -> pa.Table:
        ids, block = group["set_id"].to_numpy(), group["block"].to_numpy()
        sets = [s.values.to_numpy() for s in group["elements"]]
        left = np.flatnonzero(block == block.min())
        right = np.flatnonzero(block == block.max())
        if block.min() == block.max() and group["i"][0].as_py() != group["j"][0].as_py():
            left = left[:0]
        label = np.arange(len(ids))
        if len(left) and len(right):
            size = np.array([len(s) for s in sets])
            both = _overlaps([sets[x] for x in left], [sets[x] for x in right])
            similar = 100 * both >= percent * (size[left][:, None] + size[right] - both)
            before = None
            while before is None or (before != label).any():
                before = label.copy()
                label[right] = np.minimum(label[right], np.where(similar, label[left][:, None], len(ids)).min(axis=0))
                label[left] = np.minimum(label[left], np.where(similar, label[right], len(ids)).min(axis=1))
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": pa.array(ids[moved], pa.int64()), "b": pa.array(ids[label[moved]], pa.int64())})

    return linked


def _plausible(percent: int):
    """For two blocks of candidate sets: those whose sketch allows a similar set in the other block."""

    def kept(group: pa.Table) -> pa.Table:
        ids, block, size = (group[c].to_numpy() for c in ("set_id", "block", "size"))
        left, right = (np.flatnonzero(block == group[side][0].as_py()) for side in ("i", "j"))
        keep = possible_partners(size, group["parity"].to_pylist(), left, right, percent)
        return pa.table({"centre": group["centre"].filter(pa.array(keep)), "set_id": pa.array(ids[keep], pa.int64())})

    return kept


def _dealt(near: DataFrame, sets: DataFrame, blocks: Column) -> DataFrame:
    """Members of each centre in ``blocks`` blocks, repeated so that every two blocks (i, j) meet once."""
    crowd = near.join(sets, "set_id").groupBy("centre").agg(blocks.cast("int").alias("blocks"))
    dealt = near.join(crowd, "centre").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("centre", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "set_id")


def _candidates(documents: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """(centre, set_id): sets that share a signature meet at one centre at least."""
    signed = documents.select(_sketch(F.col(text), words, percent).alias("s")).select("s.set_id", F.col("s.size").cast("int").alias("size"), F.explode("s.signatures").alias("signature"))
    same = Window.partitionBy("signature")
    shared = signed.select("*", F.min("set_id").over(same).alias("low"), F.max("set_id").over(same).alias("high")).where("low != high")
    # Of the sets that share a signature, only those near in size can be similar.
    sized = shared.select("signature", "size", "set_id").distinct()
    by_size = Window.partitionBy("signature").orderBy("size", "set_id")
    near_size = (F.lag("size").over(by_size) * 100 >= F.col("size") * percent) | (F.col("size") * 100 >= F.lead("size").over(by_size) * percent)
    shared = sized.withColumn("near", near_size).where("near").select("signature", "set_id").checkpoint()
    crowd = shared.groupBy("signature").agg(F.count("*").alias("n"))
    weight = shared.join(crowd, "signature").groupBy("set_id").agg(F.sum("n").alias("weight"))
    centre = shared.join(weight, "set_id").groupBy("signature").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("centre"))
    return shared.join(centre, "signature").select("centre", "set_id").distinct().checkpoint()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: key, n_shingles, component_id (the smallest key that links lead to).

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more.  Null texts and texts without words have no
    shingles and no links.  Rows that share a key and a text count as one document;
    rows without a key are grouped, but name no group.
    """
    if percent * BAND_RATIO < 100:
        raise ValueError(f"similar sets of {percent} % may lie more than one size band apart")
    shared_dir(documents.sparkSession)
    with in_small_batches(documents.sparkSession):
        found = _grouped(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), words, percent)
    return found.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of (key, text): key, size of its set, and the smallest key of its group."""
    sets = documents.select("key", _sketch(F.col("text"), words, None).alias("s")).select("key", "s.*").checkpoint()
    near = _candidates(documents, "text", words, percent)
    first = sets.join(near.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min(F.struct(F.isnull("key").alias("nameless"), "key", "size", "parity")).alias("f")).select("set_id", "f.key", "f.size", "f.parity").checkpoint()
    by_count = F.ceil(F.count("*") / BLOCK_SETS)
    near = _dealt(near, first.select("set_id"), F.ceil(F.count("*") / BLOCK_SKETCHES)).join(first.select("set_id", "size", "parity"), "set_id").groupBy("centre", "i", "j").applyInArrow(_plausible(percent), "centre long, set_id long").distinct().checkpoint()
    # Centres with the same members would compare the same pairs.
    same = near.groupBy("centre").agg(F.count("*").alias("n"), F.bit_xor("set_id").alias("x"), F.sum(F.shiftright("set_id", 20)).alias("y"))
    near = near.join(same.groupBy("n", "x", "y").agg(F.min("centre").alias("centre")), "centre", "left_semi")
    first = first.drop("parity").join(near.select("set_id").distinct(), "set_id", "left_semi").checkpoint()
    few = first.count() <= BROADCAST_SETS
    chosen = documents.join(F.broadcast(first) if few else first, "key")
    elements = chosen.select("set_id", _elements(F.col("text"), words).alias("e")).where("e.set_id = set_id").select("set_id", "e.elements")
    if not first.where("key is null").isEmpty():
        nameless = documents.where("key is null").select(_elements(F.col("text"), words).alias("e")).select("e.set_id", "e.elements")
        elements = elements.unionByName(nameless.join(first.where("key is null").select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]))
    dealt = _dealt(near, first, F.greatest(by_count, F.ceil(F.sum("size") / BLOCK_ELEMENTS)))
    links = dealt.join(elements, "set_id").groupBy("centre", "i", "j").applyInArrow(_links(percent), "a long, b long")
    grouped = labelled(sets.drop("parity").withColumn("set_id", F.coalesce("set_id", F.xxhash64("key"))), connected_components(links), "set_id", "root")
    smallest = grouped.where("size > 0").groupBy("root").agg(F.min("key").alias("component_id"))
    return grouped.join(smallest, "root", "left")


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest key, and all others.

    Of rows that share a key one stays; rows without a key all stay.  Only the keys
    to drop are matched with the documents, so texts are not shuffled unless very many go.
    """
    groups = near_duplicates(documents, key, text, words, percent).checkpoint()
    dropped = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    if groups.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").limit(1).count():
        documents = documents.where(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(documents.where(F.col(key).isNull()))
    return documents.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_SETS else dropped, key, "left_anti")
