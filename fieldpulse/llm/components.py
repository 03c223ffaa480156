"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Gives each linked id the smallest id it can reach.

    `links` has two columns of ids. Returns `(node, root)` for every node other than the
    roots; ids without a link to another id do not appear. Works by alternating star
    contractions: every step hangs a node's neighbours under the smallest of them, so long
    chains shrink quickly. Each step is checkpointed, and only a count and a checksum
    come back to the driver.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = edges.where("node <> root").distinct().checkpoint()
    state = None
    while (found := _state(edges)) != state:
        state = found
        edges = _hang_below_smallest(_hang_larger(edges)).checkpoint()
    return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest id around the node."""
    both = edges.select(F.col("node").alias("at"), F.col("root").alias("to")).union(
        edges.select("root", "node")
    )
    smallest = both.groupBy("at").agg(F.min("to").alias("least"))
    return (
        both.where("to > at")
        .join(smallest, "at")
        .select(F.col("to").alias("node"), F.least("at", "least").alias("root"))
        .distinct()
    )


def _hang_below_smallest(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("least"))
    others = edges.join(smallest, "node").where("root <> least")
    return smallest.union(others.select("root", "least")).toDF("node", "root").distinct()
