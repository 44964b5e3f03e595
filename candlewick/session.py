"""Session settings and shared folders.

Every job in this package computes in UTC: hour, day and week buckets and all
formatted times are UTC.  ``use_utc`` pins the session zone; the bucketing
helpers in ``candlewick.functions`` use epoch arithmetic so they do not depend
on it for sub-day buckets.

Jobs that write tables (compaction, snapshots, models, intents) write below the
shared folder named by ``spark.checkpoint.dir``.  On a cluster that folder must
be set by whoever launches the job; only a local-mode session without it gets a
fresh private folder, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app: str = "candlewick", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for this package: UTC, AQE with skew handling, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; day buckets and formatted times rely on it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a new private folder; a cluster session
    without one is an error, because executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="candlewick-")
    sc.setCheckpointDir(path)
    return path


def read_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table written at ``path``, or None if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short text that changes with the names, sizes or times of the files at ``path``.

    Only the file listing is read, not the contents.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    return f"{(mark or 0) & (2**64 - 1):016x}"


# Layout version of the tables and stream state written below the shared folder.
# A change of any state layout or rule bumps it, so a job never resumes from
# state written under other rules.
STATE_VERSION = 9


def job_dir(spark: SparkSession, job: str, source: str = "") -> str:
    """Output folder of one job for one input folder, below the shared folder.

    The input folder's name is hashed into the path so that runs over different
    inputs never overwrite each other's partitions.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12] if source else "default"
    return f"{shared_dir(spark)}/candlewick-v{STATE_VERSION}/{job}/{tag}"
