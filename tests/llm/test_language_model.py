import collections
import math
import re
import zlib

import numpy as np

from candlewick.llm import jobs, language_model

WORD = re.compile("[^\x20\x09-\x0d]+")


def tokens(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def expected(texts):
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in texts}
    count = collections.Counter(t for k, text in texts.items() if not held[k] for t in tokens(text))
    total, distinct = sum(count.values()), len(count)
    out = {}
    for k, text in texts.items():
        own = tokens(text)
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        out[k] = (held[k], len(own), sum(count[t] > 0 for t in own), total, base)
    return out


def check(spark, path):
    texts = dict(jobs.table(spark, path, "documents").select("doc_id", "text").collect())
    rows = jobs.score_likelihood(spark, path).collect()
    result = expected(texts)
    assert len(rows) == len(result)
    for r in rows:
        assert tuple(r[1:5]) == tuple(result[r.doc_id][:1] + result[r.doc_id][1:4])
        assert math.isclose(r.base_score, result[r.doc_id][4], rel_tol=1e-9, abs_tol=1e-9)
        assert r.score < 0 or r.n_tokens == 1
    return rows


def test_stored_documents(spark, data_root):
    rows = [r for r in check(spark, f"{data_root}/sf0.01") if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_odd_documents(spark, odd_documents, folder):
    check(spark, folder(documents=odd_documents))


def test_rare_words_get_exact_counts_from_the_join(spark, odd_documents, small_dir):
    docs = jobs.table(spark, small_dir, "documents")
    whole, few = (language_model.train(docs, share=s) for s in (1 << 20, 200))
    assert len(few.frequent.hashes) <= 200 < len(whole.frequent.hashes)
    by_key = lambda model: {r.doc_id: r for r in language_model.score(docs, model).collect()}
    a, b = by_key(whole), by_key(few)
    assert all(a[k].n_known == b[k].n_known and math.isclose(a[k].base_score, b[k].base_score) for k in a)


def test_pairs_of_rare_words_count_in_every_block(spark, small_dir, monkeypatch):
    docs = jobs.table(spark, small_dir, "documents")
    by_key = lambda model: {r.doc_id: r for r in language_model.score(docs, model).collect()}
    whole = by_key(language_model.train(docs))
    monkeypatch.setattr(language_model, "PART_TOKENS", 20_000)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 100_000)
    model = language_model.train(docs, share=200)
    assert len(list(model.pairs.blocks())) > 1
    few = by_key(model)
    n = sum(r.n_tokens for r in whole.values())
    assert sum(r.n_tokens for r in few.values()) == n
    gained = sum(r.score - r.base_score for r in whole.values()) / n
    assert gained > 0.1 and sum(abs(r.score - few[k].score) for k, r in whole.items()) / n < gained / 10


def test_no_rows(spark, odd_documents):
    model = language_model.train(odd_documents.limit(0))
    assert language_model.score(odd_documents.limit(0), model).count() == 0
    assert [r.n_known for r in language_model.score(odd_documents, model).collect()] == [0] * odd_documents.count()


def test_filter_returns_rounded_counts():
    keys, counts = np.arange(50_000), np.random.default_rng(3).zipf(1.5, 50_000)
    stored = language_model.CountFilter(keys, counts)
    found = stored.counts(keys)
    assert (found > counts / stored.step - 1e-6).all()
    assert (found <= counts * (1 + 1e-9)).mean() > 0.99
    assert (stored.counts(keys + 1_000_000) == 0).mean() > 0.99


def test_probabilities_after_a_word_add_up(spark):
    model = language_model.train(spark.createDataFrame([("a b a b a c",), ("b a",), (None,)], "text string"))
    table, pairs = model.frequent, model.pairs
    for u in range(len(table.hashes)):
        words = np.arange(len(table.hashes))
        paired = pairs.counts(u << 32 | words) / table.counts[u]
        alone = model.word_probability(table.counts)
        total = (language_model.PAIR_WEIGHT * paired + (1 - language_model.PAIR_WEIGHT * model.followed[u]) * alone).sum()
        unseen = (1 - language_model.PAIR_WEIGHT * model.followed[u]) * model.word_probability(0)
        assert abs(total + unseen - 1) < 0.02
