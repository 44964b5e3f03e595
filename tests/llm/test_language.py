import zlib

import numpy as np
import pyarrow as pa

from candlewick.llm import jobs, language


def test_held_out_accuracy(spark, data_root):
    path = f"{data_root}/sf0.01"
    truth = dict(jobs.table(spark, path, "documents").select("doc_id", "lang").collect())
    rows = jobs.identify_languages(spark, path).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held if r.accepted]) >= 0.98


def test_texts_without_letters_are_undetermined(spark, odd_documents, folder):
    labelled = odd_documents.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'xx', 'yy') lang", "source")
    more = spark.createDataFrame([(50, "12 34 !?", None, None), (51, "é", None, None)], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in jobs.identify_languages(spark, folder(documents=labelled.unionByName(more))).collect()}
    assert {k for k, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 50}
    assert all(r.score == 0 and not r.accepted for r in found.values() if r.lang_pred == "und")


def test_no_labels_and_no_rows(spark, odd_documents, folder):
    assert {r.lang_pred for r in jobs.identify_languages(spark, folder(documents=odd_documents)).collect()} == {"und"}
    model = language.train(odd_documents.limit(0))
    assert odd_documents.limit(0).select(language.predict(odd_documents.text, model)).count() == 0


def test_calibration_lowers_overconfident_probabilities():
    logits = np.array([[9.0, 0.0]] * 8 + [[0.0, 9.0]] * 2)
    temperature, least = language.calibrate(logits, np.zeros(10, int))
    assert 0.75 < language.softmax(logits / temperature)[0, 0] < 0.85
    assert least == 1.0 or least > 0.7


def test_subwords_do_not_depend_on_the_batch():
    texts = pa.array(["abc def", None, "", "ghi"])
    alone, _ = language.subwords(texts[3:])
    together, offsets = language.subwords(texts)
    assert (together[:, offsets[3] :] == alone).all()


def test_subwords_end_with_their_text():
    texts = pa.array(["abcde", "xyz", None, "q", "abcde"])
    together, offsets = language.subwords(texts)
    for i in range(len(texts)):
        assert (together[:, offsets[i] : offsets[i + 1]] == language.subwords(texts[i : i + 1])[0]).all()
