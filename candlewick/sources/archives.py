"""Candle files as exchanges publish them: header-less CSV, and monthly zip archives of it.

Files are named ``SYMBOL-INTERVAL-YYYY-MM.csv`` (inside ``SYMBOL-INTERVAL-YYYY-MM.zip``)
and hold the twelve kline fields per line, without the symbol.  Both readers
take the symbol and interval from the file name and return the landed candle
schema, so ``compact_candles`` can validate and de-duplicate the result.

* CSV files are read by Spark's CSV source with an explicit schema; the file
  name comes from the hidden ``_metadata.file_path`` column.
* Zip archives are read with the ``binaryFile`` source and unpacked on the
  executors in ``mapInPandas``: each task handles whole archives, one symbol
  and month each, so no archive passes through the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.sources.tables import CANDLES

KLINE_FIELDS = T.StructType([
    T.StructField("open_time", T.LongType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.DoubleType()),
    T.StructField("close_time", T.LongType()), T.StructField("quote_asset_volume", T.DoubleType()),
    T.StructField("number_of_trades", T.LongType()), T.StructField("taker_buy_base_asset_volume", T.DoubleType()),
    T.StructField("taker_buy_quote_asset_volume", T.DoubleType()), T.StructField("ignore", T.DoubleType()),
])

# SYMBOL-INTERVAL-YYYY-MM with its extension, or a folder of that name that holds the file in parts.
FILE_NAME = r"([A-Za-z0-9]+)-([0-9]+[smhdwM])-([0-9]{4})-([0-9]{2})\.(csv|zip)(/[^/]*)?$"


def _from_name(path_col, group: int):
    return F.regexp_extract(path_col, FILE_NAME, group)


def read_candle_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header-less kline CSV files under ``path`` (a folder or glob) as landed candles.

    ``received_at`` is the file's modification time; ``source_file`` its path.
    """
    raw = (spark.read.schema(KLINE_FIELDS).option("header", "false").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.csv").csv(path))
    meta = F.col("_metadata.file_path")
    rows = raw.select("*", meta.alias("__path"), F.col("_metadata.file_modification_time").alias("__mtime"))
    return rows.select(
        _from_name("__path", 1).alias("symbol"), _from_name("__path", 2).alias("interval"),
        *[F.col(f.name) for f in KLINE_FIELDS.fields if f.name in CANDLES.fieldNames()],
        F.col("__path").alias("source_file"), F.col("__mtime").alias("received_at"),
    ).select(*CANDLES.fieldNames())


def _unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of the CSV files in each archive; an unreadable archive gives one row without values."""
    names = [f.name for f in KLINE_FIELDS.fields]
    for batch in batches:
        for path, content, mtime in zip(batch["path"], batch["content"], batch["modificationTime"]):
            text = _csv_text(content)
            if text is None:
                frame = pd.DataFrame({name: [None] for name in names})
            elif text.strip():
                frame = pd.read_csv(io.StringIO(text), header=None, names=names, index_col=False)
            else:
                continue
            yield frame.apply(pd.to_numeric, errors="coerce").assign(source_file=path, received_at=mtime)


def read_candle_archives(spark: SparkSession, path: str) -> DataFrame:
    """Monthly zip archives of kline CSV under ``path`` as landed candles.

    ``path`` is a glob such as ``kline_data/*/5m/*.zip``; ``received_at`` is the
    archive's modification time and ``source_file`` its path.  An unreadable archive
    and cells that are no numbers give nulls, which ``compact_candles`` puts in quarantine.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.zip").load(path))
    schema = T.StructType(list(KLINE_FIELDS.fields) + [T.StructField("source_file", T.StringType()),
                                                       T.StructField("received_at", T.TimestampType())])
    rows = files.select("path", "content", "modificationTime").mapInPandas(_unzip, schema)
    return rows.select(
        _from_name("source_file", 1).alias("symbol"), _from_name("source_file", 2).alias("interval"),
        *[F.col(c) for c in CANDLES.fieldNames() if c not in ("symbol", "interval")],
    )


def read_candle_files(spark: SparkSession, folder: str) -> DataFrame:
    """All kline files below ``folder``, CSV and zipped, as landed candles."""
    return read_candle_csv(spark, folder).unionByName(read_candle_archives(spark, folder))


# ---------------------------------------------------------------- archives landed as a table


def _csv_text(content: bytes) -> str | None:
    """Text of the CSV files in a zip archive, or None if it can't be read in full."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [m for m in archive.namelist() if m.endswith(".csv")]
            return "\n".join(archive.read(m).decode("utf-8", "replace") for m in members) if members else None
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError):
        return None


def _check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        readable = [_csv_text(c) is not None for c in batch["content"]]
        yield batch[["archive_id", "path", "landed_at"]].assign(readable=readable)


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of each archive that aren't blank."""
    for batch in batches:
        for path, landed_at, content in zip(batch["path"], batch["landed_at"], batch["content"]):
            lines = [line for line in re.split("\r?\n", _csv_text(content)) if line.strip()]
            yield pd.DataFrame({"line": lines}, dtype="object").assign(source_file=path, received_at=landed_at)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed candles from lines of kline files (line, source_file, received_at), and invalid lines with their reason."""
    lines = lines.withColumn("fields", F.split("line", ",", -1))

    def field(at: int, kind: T.DataType):
        text = F.trim(F.get("fields", F.lit(at)))
        return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast(kind)) if isinstance(kind, T.LongType) else text.try_cast(kind)

    parsed = lines.select("*", *[field(i, f.dataType).alias(f.name) for i, f in enumerate(KLINE_FIELDS.fields)])
    reason = (F.when(F.size("fields") != len(KLINE_FIELDS), "field_count")
              .when(F.col("open_time").isNull() | F.col("close_time").isNull(), "invalid_time"))
    parsed = parsed.withColumn("reason", reason)
    part = F.split("source_file", "/")
    candles = parsed.where("reason is null").select(F.get(part, F.lit(1)).alias("symbol"), F.get(part, F.lit(2)).alias("interval"), *CANDLES.fieldNames()[2:])
    return candles, parsed.where("reason is not null").select("source_file", "received_at", "line", "reason")


def read_unpacked(spark: SparkSession, folder: str, landings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Landed candles of unpacked archives, their invalid lines, and files that can't be used.

    ``landings`` (path, landed_at) says where each archive lay and when it landed; its CSV file
    lies at the same path below ``folder``, with the ending .csv.  Any other file there is unusable.
    """
    inside = F.regexp_extract(F.col("_metadata.file_path"), r"(kline_data/.*)$", 1)
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder)
    text = text.select(F.col("value").alias("line"), F.regexp_replace(inside, r"\.csv$", ".zip").alias("path")).where(F.trim("line") != "")
    lines = text.join(landings.select("path", F.col("landed_at").alias("received_at")), "path", "left").withColumnRenamed("path", "source_file")
    candles, invalid = parse_lines(lines)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    return candles, invalid, files.where(~F.col("path").endswith(".csv")).withColumn("reason", F.lit("unreadable_file"))


def unpack_archives(archives: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Landed candles of downloaded archives, their invalid lines, and unreadable archives.

    A later download replaces an earlier one of the same path, unless it can't be
    read.  Contents stay where they are read: only ids and times are compared.
    """
    checked = archives.mapInPandas(_check, "archive_id long, path string, landed_at timestamp, readable boolean").checkpoint()
    latest = checked.where("readable").groupBy("path").agg(F.max(F.struct("landed_at", "archive_id"))["archive_id"].alias("archive_id"))
    chosen = archives.join(F.broadcast(latest.select("archive_id")), "archive_id", "left_semi")
    lines = chosen.select("path", "landed_at", "content").mapInPandas(_lines, "line string, source_file string, received_at timestamp")
    candles, invalid = parse_lines(lines)
    broken = checked.where("not readable").select("archive_id", "path", "landed_at", F.lit("unreadable_archive").alias("reason"))
    return candles, invalid, broken
