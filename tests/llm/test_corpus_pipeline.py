import os

import sentencepiece

import corpus_pipeline
from candlewick.llm import jobs, near_duplicates, tokenization

GOOD = "The quick brown fox jumps over the lazy dog while seven wizards mix a potion number"
# Made-up documents; the credential is made up too.
DOCS = [
    (0, None), (1, ""), (2, f"{GOOD} one."), (3, f"{GOOD} one."), (3, f"{GOOD} one."), (4, f"Hidden in a longer text, benchmark words one two three four five six seven eight nine ten end here."),
    (5, "My login has password=hunter2hunter2 and nothing else of interest to anyone who reads it."), (6, "bad bad bad bad ### $$$ !!! bad bad bad bad"), (7, "word " * 4000 + "end"),
]


def test_every_stage_takes_effect(spark, folder):
    docs = spark.createDataFrame([(i, t, None, None, None if t is None else len(t), "x") for i, t in DOCS], "doc_id long, text string, lang string, source string, n_chars long, set_id string")
    path = folder(
        documents=docs, benchmark=spark.createDataFrame([(1, "one two three four five six seven eight nine ten"), (2, None)], "item_id long, text string"),
        labels=spark.createDataFrame([(2, 1, 0), (4, 1, 0), (5, 1, 0), (7, 1, 0), (6, 0, None), (1, None, None)], "doc_id long, quality int, toxic int"),
    )
    kept, seen = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, path)
        assert kept.schema == docs.schema
        seen.append(sorted(r.doc_id for r in kept.collect()))
    assert 6 not in seen[0] and {2, 3, 4, 5} <= set(seen[0])
    assert seen[1] == sorted(set(seen[0]) - {3})
    assert seen[2] == seen[3] == [i for i in seen[1] if i != 4]
    clean = {r.doc_id: r for r in kept.collect()}[5]
    assert "hunter2" not in clean.text and secret_mark(clean.text) and clean.n_chars == len(clean.text)
    model = sentencepiece.SentencePieceProcessor(model_proto=tokenization.read_model(os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL_FILE)))
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert {r.doc_id: r.ids for r in corpus_pipeline.run(spark, path).collect()} == {i: model.encode(t or "", add_bos=True, add_eos=True) for i, t in texts.items()}


def secret_mark(text):
    return "[SECRET]" in text


def test_empty_tables(spark, odd_documents, folder):
    docs = odd_documents.limit(0).withColumnRenamed("n_words", "n_chars")
    path = folder(documents=docs, benchmark=spark.createDataFrame([], "item_id long, text string"), labels=spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert corpus_pipeline.run(spark, path).count() == 0


def test_rows_without_key_stay(spark):
    docs = spark.createDataFrame([(None, GOOD), (None, GOOD), (1, GOOD), (2, GOOD)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in near_duplicates.drop_near_duplicates(docs).collect()) == ["1", "None", "None"]
