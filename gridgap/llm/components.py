"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridgap.llm.tables import written


def _larger_neighbours_to_minimum(edges: DataFrame) -> DataFrame:
    """Attach every node's larger neighbours to the smallest node it touches."""
    both = edges.select("node", "low").union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    minimum = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    return (
        both.where("low > node")
        .join(minimum, "node")
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
        .distinct()
    )


def _smaller_neighbours_to_minimum(edges: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them."""
    minimum = edges.groupBy("node").agg(F.min("low").alias("least"))
    others = edges.join(minimum, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return others.union(minimum.select("node", F.col("least").alias("low"))).distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, component), component = smallest node.

    `edges` holds pairs (a, b) of long node ids in any order; NULL ends and
    loops are ignored, repeated edges are harmless and an empty table gives an
    empty result. The edge table is rewritten into stars around the smallest
    node until it no longer changes; the number of passes grows with the
    logarithm of the longest chain, and no step gathers a node's neighbours.
    """
    current = written(
        edges.where("a != b")
        .select(F.greatest("a", "b").cast("long").alias("node"), F.least("a", "b").cast("long").alias("low"))
        .distinct(),
        "edges",
    )
    before = _checksum(current)
    while before[0]:
        current = written(_smaller_neighbours_to_minimum(_larger_neighbours_to_minimum(current)), "edges")
        after = _checksum(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select("node", F.col("low").alias("component")).union(roots)
