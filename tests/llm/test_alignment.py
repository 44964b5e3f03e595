import collections
import hashlib
import os
import re

import numpy as np
import pytest
import sentencepiece
import tokenizers

from candlewick.llm import alignment, jobs, tokenization

#: Made-up texts whose white space, markers and control strings are hard to cut.
TEXTS = [None, "", " ", "  ", "a", " lead", "trail ", "two  spaces", "line\n next", "tab\t x \n\n y", "It's 12's o'clock", "Zürich naïve 北京 🙂🙂", "a ▁ marker", "▁", "nbsp  and more",
         "<|endoftext|> and </s> <s>", "<0x41> [UNK]", "the same words the same words", "the same words the same words", "x" * 3000, "longer word " * 900, "nul\0 byte"]


def brute_force(texts):
    """Every text encoded whole by the two libraries, and its tokens compared pair by pair."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alphabet = alignment.byte_alphabet()

    def spans(pieces):
        end, out = 0, []
        for p in pieces:
            out.append((end, end := end + len(p)))
        return out

    rows, counts = {}, collections.Counter()
    for key, text in texts.items():
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) and second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            rows[key] = ([], [], [], [])
            continue
        span_a, span_b = spans(bytes_a), spans(bytes_b)
        links, at = [], 0
        for i, (low, high) in enumerate(span_a):
            while span_b[at][1] <= low:
                at += 1
            j = at
            while j < len(b) and span_b[j][0] < high:
                links.append((a[i], b[j]))
                j += 1
        groups, ends, i, j = [], sorted({e for _, e in span_a} & {e for _, e in span_b}), 0, 0
        for end in ends:
            k, m = next(k for k in range(i, len(a)) if span_a[k][1] == end) + 1, next(m for m in range(j, len(b)) if span_b[m][1] == end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        counts.update(links)
        rows[key] = (a, b, links, groups)
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {
        key: (len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for key, (a, b, links, groups) in rows.items()
    }


def found(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_equals_whole_texts_compared_token_by_token(spark, folder):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    assert found(jobs.align_tokenizers(spark, folder(documents=docs))) == brute_force(dict(enumerate(TEXTS)))


def test_stored_documents(spark, small_dir):
    texts = dict(jobs.table(spark, small_dir, "documents").select("doc_id", "text").collect())
    assert found(jobs.align_tokenizers(spark, small_dir)) == brute_force(texts)


def test_counts_that_are_joined_equal_counts_sent_to_all(spark, small_dir, folder):
    rows = [(1, [(5, 7, 3), (6, 7, 1)]), (2, [(5, 7, 2), (6, 8, 2), (5, 8, 2)]), (2, [(5, 7, 1)]), (None, [(6, 7, 1)]), (3, None), (4, [])]
    aligned = spark.createDataFrame(rows, "doc_id long, pairs array<struct<a:int,b:int,n:int>>")
    expected = {1: (4, 3, 3 * 6 + 2), 2: (7, 7, 3 * 6 + 4 + 4), None: (1, 0, 2), 3: (0, 0, 0), 4: (0, 0, 0)}
    for share in (1, 3, 1 << 20):
        assert found(alignment.link_strength(aligned, share=share)) == expected


def test_empty_table(spark, odd_documents, folder):
    assert jobs.align_tokenizers(spark, folder(documents=odd_documents.limit(0))).count() == 0


@pytest.mark.parametrize("stretch", [1, 2, 7, 1000])
def test_merging_in_stretches_changes_nothing(stretch):
    draw = np.random.default_rng(3)
    ends = [np.unique(np.append(draw.integers(1, 500, 120), [200, 500])) for _ in range(2)]
    starts = np.array([0, np.searchsorted(ends[0], 200) + 1])
    links_a, links_b, cut_a, cut_b = alignment.merge(*ends, starts, stretch)
    begins = [np.append(0, e[:-1]) for e in ends]
    overlap = (begins[0][:, None] < ends[1]) & (begins[1] < ends[0][:, None])
    assert sorted(zip(links_a.tolist(), links_b.tolist())) == list(zip(*(x.tolist() for x in np.nonzero(overlap))))
    assert cut_a.tolist() == np.isin(ends[0], ends[1]).tolist() and cut_b.tolist() == np.isin(ends[1], ends[0]).tolist()


def test_words_met_before_are_forgotten_when_the_table_is_full(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_LEVEL_FILE), encoding="utf-8") as f:
        table = alignment.TokenTable(f.read(), tokenization.read_model(os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL_FILE)))
    whole = [x.tolist() for pair in table.encode(["some words of a text"]) for x in pair]
    monkeypatch.setattr(alignment, "TABLE_IDS", 3)
    assert [x.tolist() for pair in table.encode(["some words of a text"]) for x in pair] == whole
