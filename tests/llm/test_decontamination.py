import hashlib
import re

from candlewick.llm import decontamination, jobs

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(texts, items):
    windows = {}
    for item, text in items:
        own = words(text)
        n = min(10, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i : i + n]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for key, text in texts.items():
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if (w := tuple(own[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        out[key] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def found(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_stored_documents(spark, data_root):
    path = f"{data_root}/sf0.01"
    texts = dict(jobs.table(spark, path, "documents").select("doc_id", "text").collect())
    items = jobs.table(spark, path, "benchmark").select("item_id", "text").collect()
    result = expected(texts, items)
    assert any(r[4] for r in result.values())
    assert found(jobs.find_benchmark_leaks(spark, path)) == result


# Made-up passages: long, short, repeated, overlapping and without words.
ITEMS = [(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "short one"), (2, "another, SHORT-one!"), (3, None), (4, "..."), (5, "one two three four five six seven eight nine ten"), (10, "word"), (6, "la la la la la la la la la la la la")]
TEXTS = [None, "", "x. One, two three four five six seven eight nine ten Eleven; twelve", "two three four five six seven eight nine ten eleven", "two three four five six seven eight nine ten", "a short one", "la " * 25, "word " * 3, "one two three four five", "eleven twelve"]


def test_odd_items_in_one_and_many_blocks(spark, folder):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    result = expected(dict(enumerate(TEXTS)), ITEMS)
    assert found(jobs.find_benchmark_leaks(spark, folder(documents=docs, benchmark=items))) == result
    split = decontamination.find_benchmark_passages(docs, items, block_windows=2)
    assert {r.doc_id: (r.n_words, sum(s.last - s.first for s in r.spans), len(r.items)) for r in split.collect()} == {k: v[:3] for k, v in result.items()}


def test_empty_tables(spark, odd_documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.find_benchmark_passages(odd_documents.limit(0), items).count() == 0
    assert all(not r.spans for r in decontamination.find_benchmark_passages(odd_documents, items.limit(0)).collect())
