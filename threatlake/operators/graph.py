"""Connected components of large graphs by alternating star contractions.

Each pass links the larger neighbours of every node to the smallest node around it,
then the smaller ones. Long chains halve with every pass, so a few passes suffice.
Minima are aggregated before rows are shuffled, and a node with very many
neighbours is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.session import ensure_checkpoint_dir


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that some link joins to another node.

    ``component`` is the smallest node reachable by links. Links have no direction;
    repeated links, links from a node to itself and links to null add nothing. Each
    pass is checkpointed, so a lost executor costs one pass at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
             .distinct().checkpoint())
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        outer = (both.where("v > u").join(_least_neighbour(both), "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = _least_neighbour(outer)
        inner = outer.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = inner.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.toDF("node", "component").unionByName(roots)


def _settled(edges: DataFrame) -> bool:
    """True once every node has one link, to a node that has none of its own."""
    rows, nodes = edges.agg(F.count(F.lit(1)), F.count_distinct("u")).first()
    return rows == nodes and edges.join(edges.select(F.col("v").alias("u")).distinct(), "u", "left_semi").isEmpty()
