"""Bounds on what is held at once: samples for models fitted on the driver, and batches sent to Python workers."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Number of the fold that a row belongs to, the same on every run: crc32 of the key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def sample_rows(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows (more only if keys repeat), evenly spread and the same on every run.

    Only keys are sorted to find the cut; the wide columns are read for the chosen rows alone.
    """
    rank = F.xxhash64(key)
    cut = rows.select(rank.alias("rank")).orderBy("rank").limit(limit).agg(F.max("rank")).first()[0]
    return rows.where(rank <= F.lit(cut)) if cut is not None else rows.limit(0)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send Python workers at most this many rows at once: texts are long, and what is made of them is longer."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name, "10000")) <= rows:
        spark.conf.set(name, str(rows))


@contextlib.contextmanager
def in_small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """``small_batches`` for all jobs started inside; the session's own setting comes back afterwards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    small_batches(spark, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
