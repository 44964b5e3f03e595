"""Allow and block rules for URLs, looked up by hash.

A rule such as ``example.com/en/`` covers its host, all subdomains and every path
that starts with its own.  Instead of comparing each URL with each rule, a URL is
expanded into the few host suffixes and path prefixes that a rule could have, and
these are joined with the rules on a short hash prefix.  The full digest then
confirms a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX = 8  # hex digits of the join key


def _lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty for null or text without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    return _lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row per distinct ``key`` and URL parts: key, host, path, rule, verdict.

    ``rules`` has ``rule`` (host, then a path that starts with a slash) and
    ``verdict``.  The longest fitting rule decides, then the one with the longer
    host, then ``block``.  Where none fits, ``rule`` is null and the verdict is
    ``default``.  Rules without a slash or a verdict are ignored.
    """
    slash = F.instr("rule", "/")
    rules = rules.select("rule", "verdict").where((slash > 0) & F.col("verdict").isNotNull()).distinct()
    rules = rules.withColumns({"rule_host": _lower_ascii(F.substring("rule", F.lit(1), slash - 1)), "rule_path": F.substring("rule", slash, F.length("rule"))})
    # The shapes that rules have: few, as they are bounded by the parts of a URL.
    shapes = rules.select(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("chars")).distinct().collect()
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    labels = F.size(F.split("host", r"\."))
    expressions = [
        F.when((labels >= s.labels) & (F.length("path") >= s.chars), F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)))
        for s in shapes
    ]
    expanded = parts.withColumn("expression", F.explode_outer(F.array_compact(F.array(*expressions)) if shapes else F.lit(None).cast("array<string>")))
    expanded = expanded.withColumn("digest", F.sha2("expression", 256)).withColumn("short", F.substring("digest", 1, PREFIX_HEX)).drop("expression")
    listed = rules.withColumn("rule_digest", F.sha2(F.concat("rule_host", "rule_path"), 256)).select(
        F.substring("rule_digest", 1, PREFIX_HEX).alias("short"), "rule_digest",
        F.struct(F.length("rule").alias("chars"), F.length("rule_host").alias("host_chars"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict").alias("rank"),
    )
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("rank")))
    return (
        expanded.join(listed, "short", "left")
        .groupBy(key, "host", "path")
        .agg(best.alias("best"))
        .select(key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
