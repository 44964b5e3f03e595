import random
import re

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm import components, jobs, near_duplicates

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, n):
    own = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if len(own) >= n else {tuple(own)} if own else set()


def expected(texts, n, percent):
    sets = {k: shingles(t, n) for k, t in texts.items()}
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = {}
    for k, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(k)
    done = set()
    for k, s in sets.items():
        near = {}
        for x in s:
            for other in holders[x]:
                if other < k:
                    near[other] = near.get(other, 0) + 1
        for other, both in near.items():
            if 100 * both >= percent * (len(s) + len(sets[other]) - both):
                a, b = sorted((find(k), find(other)))
                root[b] = a
    return {k: (len(s), find(k)) for k, s in sets.items()}


def edited(draw, text, changes):
    own = text.split()
    for _ in range(changes):
        own[draw.randrange(len(own))] = f"new{draw.randrange(10**6)}"
    return " ".join(own)


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: families of edited copies of edited copies, short texts, and texts that share a passage."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    out = [None, "", " \n", "one", "One", "one two", "two one", "one two three", "ONE two\tthree", "one two three four"]
    passage = " ".join(draw.choices(words, k=60))
    for size in (12, 25, 40, 80, 200, 600):
        for _ in range(4):
            family = [" ".join(draw.choices(words, k=size))]
            for _ in range(12):
                family.append(edited(draw, draw.choice(family), draw.choice([0, 1, 1, 2, size // 60])))
            out += family
        out.append(f"{passage} {' '.join(draw.choices(words, k=size))}")
    crowd = " ".join(draw.choices(words, k=90))
    out += [edited(draw, crowd, draw.randrange(4)) for _ in range(150)]
    draw.shuffle(out)
    return dict(enumerate(out))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_equals_comparing_all_pairs(spark, texts, words, percent, monkeypatch):
    docs = spark.createDataFrame([(k, t, -1) for k, t in texts.items()], "doc_id long, text string, set_id int")
    result = expected(texts, words, percent)
    assert found(near_duplicates.near_duplicates(docs, words=words, percent=percent)) == result
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 20)
    monkeypatch.setattr(near_duplicates, "BROADCAST_SETS", 0)
    assert found(near_duplicates.near_duplicates(docs, words=words, percent=percent)) == result


def test_rows_without_a_key_lose_no_links(spark):
    draw = random.Random(2)
    base = " ".join(f"w{draw.randrange(900)}" for _ in range(80))
    chain = [base]
    for _ in range(3):  # each text is close to the one before it only
        chain.append(" ".join([*chain[-1].split()[2:], f"new{len(chain)}", "end"]))
    rows = [(5, chain[0]), (None, chain[0]), (None, chain[1]), (7, chain[2]), (9, chain[3]), (None, None), (11, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs, words=5, percent=80).collect()), key=str)
    assert got == sorted([(5, 5), (None, 5), (None, 5), (7, 5), (9, 5), (None, None), (11, 11)], key=str)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_stored_documents(spark, data_root):
    path = f"{data_root}/sf0.01"
    texts = dict(jobs.table(spark, path, "documents").select("doc_id", "text").collect())
    assert found(jobs.group_near_duplicates(spark, path)) == expected(texts, 3, 90)


def test_empty_table(spark, odd_documents):
    assert near_duplicates.near_duplicates(odd_documents.limit(0)).count() == 0


def test_similar_sets_of_any_size_share_a_signature():
    draw = np.random.default_rng(4)
    for percent in (80, 90):
        for size in [*range(1, 60), 100, 333, 1000]:
            a = draw.integers(1, 2**63, size).astype(np.uint64)
            for kept in {size, -(-size * percent // 100)}:
                for extra in range(0, size // 4 + 1, max(1, size // 12)):
                    b = np.concatenate([a[:kept], draw.integers(1, 2**63, extra).astype(np.uint64)])
                    if 100 * kept >= percent * (size + extra):
                        both, count = near_duplicates.signatures(np.concatenate([a, b]), np.array([0, size, size + len(b)]), percent)
                        assert np.intersect1d(both[: count[0]], both[count[0] :]).size


def test_sketches_never_differ_more_than_their_sets():
    draw = np.random.default_rng(6)
    shared = lambda size, other: min(size, other) if other % 2 else min(size, other) // 2
    for size, other in [(1, 1), (30, 33), (100, 130), (1000, 900), (0, 5), (60, 71), (120, 149), (500, 513)]:
        a, b = (draw.integers(0, 2**63, n).astype(np.uint64) for n in (size, other))
        b[: shared(size, other)] = a[: shared(size, other)]
        x, y = near_duplicates.parity_sketches(np.concatenate([a, b]), np.array([0, size, size + other])).to_pylist()
        words = min(len(x), len(y)) // 8
        apart = np.bitwise_count(near_duplicates._folded(x, words) ^ near_duplicates._folded(y, words)).sum()
        assert apart <= len(np.setxor1d(a, b))
        similar = 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
        assert not similar or near_duplicates.possible_partners(np.array([size, other]), [x, y], np.array([0]), np.array([1]), 80).all()


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 9), (9, 3)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in rows} == {(i, 100) for i in range(101, 141)} | {(i, 7) for i in range(200, 260)} | {(9, 3)}


def test_short_texts_are_one_element():
    elements, bounds = near_duplicates.shingle_sets(pa.array(["a b", None, "a b", "b a", "a b c", "a b c a b c"]), 3)
    assert np.diff(bounds).tolist() == [1, 0, 1, 1, 1, 3]
    assert elements[0] == elements[1] != elements[2]
