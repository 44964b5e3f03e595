"""Runnable jobs: each reads the landed text tables of one folder and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import alignment, chat, decontamination, fingerprints, language, language_model, near_duplicates, neighbours, quality, secret_scan, spelling, tokenization, url_rules
from candlewick.llm.samples import fold, in_small_batches
from candlewick.session import shared_dir

MODEL_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"

#: Hosts and paths that a crawl may or may not use.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def tokenize_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    model = tokenization.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    docs = table(spark, data_dir, "documents").select("doc_id", tokenization.round_trip(F.col("text"), model).alias("t"))
    return docs.select("doc_id", (F.length("t.ids") / 4).cast("long").alias("n_tokens"), digest(F.col("t.ids")).alias("ids_sha256"), digest(F.col("t.text")).alias("decoded_sha256"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rule that covers its URL."""
    return url_rules.judge_urls(table(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of secrets in every document, with counts of the pattern kinds."""
    found = table(spark, data_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    by_pattern = of("assign", "access", "hex")
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")), digest(listed(by_pattern)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items these come from."""
    hits = decontamination.find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        digest(F.array_join(F.array_sort("items"), ",")).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def format_chats(events: DataFrame) -> DataFrame:
    """Formatted size of each conversation in an event log, with digests of what can be read back from it."""
    formatted = chat.render(chat.fold_events(events))
    read = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("formatted"), F.col("loss")).alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), digest(F.col("trained")).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), language.train(docs.where(~held_out))).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = quality.train(docs, table(spark, data_dir, "labels").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= quality.CUT).cast("int"))


def find_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the texts outside the held-out tenth."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 10) == 0
    model = language_model.train(docs.where(~held_out))
    scored = language_model.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), words=3, percent=90)


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document fall together, with a digest of the groups.

    The alignment is written once below the shared folder, since its id pairs are
    counted over all documents before each document is judged by the counts.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as f:
        aligned = alignment.align(F.col("text"), f.read(), tokenization.read_model(os.path.join(folder, MODEL_FILE)))
    rows = table(spark, data_dir, "documents").select("doc_id", aligned.alias("t")).select("doc_id", "t.n_a", "t.n_b", "t.n_groups", "t.groups", "t.pairs")
    written = f"{shared_dir(spark)}/aligned-{uuid.uuid4().hex}"
    with in_small_batches(spark):
        rows.select("doc_id", "n_a", "n_b", "n_groups", F.when(F.col("n_groups") > 0, digest(F.col("groups"))).otherwise("").alias("groups_sha256"), "pairs").write.parquet(written)
    rows = spark.read.parquet(written)
    counted = alignment.link_strength(rows).withColumnRenamed("doc_id", "key")
    return rows.drop("pairs").join(counted, F.col("doc_id").eqNullSafe(F.col("key"))).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def group_spelling_variants(documents: DataFrame, least_seen: int = 3) -> DataFrame:
    """Spelling variants among all words that occur at least ``least_seen`` times in the documents."""
    return spelling.variant_groups(spelling.count_words(documents).where(F.col("n") >= least_seen))


def fingerprint_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of two versions of each document, and how alike they are.

    Columns doc_id, text, edited and other_id; the last names another row, whose text is
    compared as well (null if there is none).  Null texts are empty.  A doc_id must be
    unique or null.
    """
    shared_dir(versions.sparkSession)
    size, edited = F.length(F.coalesce("text", F.lit(""))), F.coalesce("edited", F.lit(""))
    own = versions.select(
        "doc_id", "other_id", size.cast("long").alias("n_chars"), digest(edited).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("text")).alias("own"), fingerprints.fingerprint(F.col("edited")).alias("changed"),
    ).checkpoint()
    others = own.select(F.col("doc_id").alias("other_id"), F.col("own").alias("other"))
    return own.join(others, "other_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("own")).alias("fingerprint"), fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        F.when(F.col("other").isNotNull(), fingerprints.likeness(F.col("own"), F.col("other"))).alias("near_other"),
    )
