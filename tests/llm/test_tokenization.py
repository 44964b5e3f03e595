import hashlib
import os

import numpy as np
import pytest
import sentencepiece

from candlewick.llm import jobs, tokenization


@pytest.fixture(scope="module")
def model():
    return tokenization.read_model(os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL_FILE))


def expected(library, text):
    ids = library.encode(text or "", add_bos=True, add_eos=True)
    return len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_whole_documents_equal_the_library(spark, small_dir, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = dict(jobs.table(spark, small_dir, "documents").select("doc_id", "text").collect())
    found = {r[0]: tuple(r[1:]) for r in jobs.tokenize_documents(spark, small_dir).collect()}
    assert found == {k: expected(library, t) for k, t in texts.items()}


def test_odd_texts_equal_the_library(spark, odd_documents, folder, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = dict(odd_documents.select("doc_id", "text").collect())
    found = {r[0]: tuple(r[1:]) for r in jobs.tokenize_documents(spark, folder(documents=odd_documents)).collect()}
    assert found == {k: expected(library, t) for k, t in texts.items()}


def test_encode_unpack_decode(spark, odd_documents, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = tokenization.encode(odd_documents.text, model)
    rows = odd_documents.select("text", tokenization.unpack(ids).alias("ids"), tokenization.decode(ids, model).alias("back")).collect()
    for text, found, back in rows:
        assert found == library.encode(text or "", add_bos=True, add_eos=True)
        assert back == library.decode(found)


def test_spaces_in_every_position(model):
    own, library = tokenization.Tokenizer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    assert own.by_chunk
    for text in [" ", "  ", " a", "a ", "a  b", "\n a", "a \n", "▁", "a▁b ▁", "   x   ", "\x00 y", "日本 語", "🙂 🙂"]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_empty_table(spark, odd_documents, folder):
    assert jobs.tokenize_documents(spark, folder(documents=odd_documents.limit(0))).count() == 0
