"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b) that isn't the smallest of its component.

    Each round links every node's neighbours to the smallest of them, first the larger
    ones and then the smaller ones, until all hang on their component's smallest node.
    A round only sums and joins, so a node with very many links is no hot spot, and the
    number of rounds grows with the logarithm of a component's size.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    state = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = smaller.unionByName(least.withColumnRenamed("least", "root")).where("node != root").distinct().checkpoint()
    return edges


def labelled(nodes: DataFrame, components: DataFrame, node: str, label: str) -> DataFrame:
    """``nodes`` with the root of each row's component in column ``label``; nodes without links are their own root."""
    roots = components.select(F.col("node").alias(node), F.col("root").alias("_root"))
    return nodes.join(roots, node, "left").withColumn(label, F.coalesce("_root", node)).drop("_root")
