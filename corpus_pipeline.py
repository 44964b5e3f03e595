"""From collected documents to token ids for training a language model.

Each stage takes the documents that the one before it kept.  ``run`` writes every
stage's result as Parquet into a folder of its own below the cluster's shared folder
and reads it again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import decontamination, jobs, near_duplicates, quality, secret_scan, tokenization
from candlewick.llm.samples import small_batches
from candlewick.session import shared_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on all quality labels doesn't reject."""
    small_batches(spark)
    model = quality.train(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= quality.CUT)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, words=5, percent=80)


def keep_without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words of a benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the new text."""
    clean = secret_scan.redact(F.col("text"))
    redacted = docs.withColumn("_clean", clean)
    size = F.when(F.col("_clean") != F.col("text"), F.length("_clean").cast("long")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", size).withColumn("text", F.col("_clean")).drop("_clean")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with what is needed to weigh and mix sources."""
    model = tokenization.read_model(os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL_FILE))
    encoded = docs.select("doc_id", "lang", "source", tokenization.unpack(tokenization.encode(F.col("text"), model)).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_without_benchmarks),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, starting from the ``documents`` table of ``sf_dir``."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
