import collections
import re

import pyarrow as pa
import pytest

from candlewick.llm import jobs, spelling


def counted(texts):
    """Counts of all words of five letters or more that occur three times."""
    counts = collections.Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1 :] == b[start + 1 :] if len(a) == len(b) else a[start:] == b[start + 1 :])


def expected(counts):
    """Variants by comparing every word with all words of nearly its length."""
    by_length = collections.defaultdict(list)
    for w in counts:
        by_length[len(w)].append(w)
    rows = {}
    for w, n in counts.items():
        near = [x for size in (len(w) - 1, len(w), len(w) + 1) for x in by_length[size] if one_apart(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        rows[w] = [best if best and counts[best] >= 2 * n else None, None, n, len(near)]
    for w, row in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
        row.append(counts[row[0]] if row[0] else None)
    return {w: tuple(r) for w, r in rows.items()}


def found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


#: Made-up texts with typing errors, accents, capitals, digits inside words and very short runs.
TEXTS = [None, "", "a bb ccc", "letters " * 9 + "lettres " * 4 + "leters " * 3 + "Letters LETTERS", "x2letters3letter", "naïve " * 8 + "naive " * 3 + "NAÏVE É", "aaaaa " * 20 + "aaaaaa " * 9 + "aaaaaaa " * 4 + "aaaaaaaa " * 3,
         "abcde " * 3 + "bcdef " * 3 + "abcdx " * 3, "z" * 30000, "×÷×÷× " * 3, "letters letters"]


def test_made_up_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, word string")
    assert found(jobs.group_spelling_variants(docs)) == expected(counted(TEXTS))


def test_stored_documents(spark, small_dir):
    docs = jobs.table(spark, small_dir, "documents")
    assert found(jobs.group_spelling_variants(docs)) == expected(counted([r.text for r in docs.collect()]))


def test_short_words_and_long_chains(spark):
    words = {"a" * k: 2 ** (20 - k) for k in range(1, 20)} | {"b": 1, "ab": 7, "ba": 7}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert found(spelling.variant_groups(df)) == expected(words)


def test_empty_table(spark, odd_documents):
    assert spelling.variant_groups(spelling.count_words(odd_documents.limit(0))).count() == 0


@pytest.mark.parametrize("pair", [("letters", "leters"), ("letters", "lexters"), ("aaaaa", "aaaaaa"), ("ab", "b"), ("wörter", "worter")])
def test_words_one_letter_apart_share_a_signature(pair):
    first, second = spelling.letter_signatures(pa.array(pair))
    assert (first == second).any()
