"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import checkpointed


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node.

    ``larger`` moves every node's larger neighbours to that smallest node;
    otherwise its smaller neighbours and the node itself move. Hubs are safe:
    the smallest neighbour comes from a partial aggregation.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(lowest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component.

    ``links`` has two bigint columns ``a`` and ``b``; order, repeats, self-links
    and nulls do not matter. Returns ``node`` and ``component`` for every node
    that has a link to another one; an empty input gives an empty result. The
    alternating star method needs a logarithmic number of steps, each of which
    is checkpointed.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("mark")).first()
        if found["n"] == 0 or found == state:
            break
        state = found
        edges = checkpointed(_stars(_stars(edges, larger=True), larger=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
