"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Each edge points from a ``node`` to a smaller ``neighbour``. Both steps preserve connectivity and
never increase the edge count. After a logarithmic number of iterations, each component converges to
a star centred on its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secondcart.llm.corpus import get_shuffle_partitions
from secondcart.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node id.

    ``pairs`` has two id columns and is treated as undirected. Duplicates, self-loops and edges with
    a null endpoint are ignored.
    """
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "neighbour"
    )
    edges = _materialize_edges(pairs.select(*endpoints))
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_large_star(edges)))
    centres = edges.select("neighbour").distinct().select("neighbour", "neighbour")
    return edges.union(centres).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger = _with_min_neighbour(_add_reverse_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return larger.select(
        F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("neighbour") == F.col("smallest"), F.col("node"))
    return _with_min_neighbour(edges).select(
        source_node.otherwise(F.col("neighbour")).alias("node"),
        F.col("smallest").alias("neighbour"),
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum id among each node and its neighbours.

    The join key is salted to avoid skew from high-degree nodes.
    """
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("neighbour"), get_shuffle_partitions(edges))
    )
    smallest = F.least("node", F.min("partial").over(Window.partitionBy("node")))
    partial_mins = salted.groupBy("node", "salt").agg(
        F.min("neighbour").alias("partial")
    )
    return salted.join(
        partial_mins.select("node", "salt", smallest.alias("smallest")),
        ["node", "salt"],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is a centre (only larger neighbours) or a leaf (one neighbour)."""
    bounds = F.min("neighbour").alias("low"), F.max("neighbour").alias("high")
    return (
        _add_reverse_edges(edges)
        .groupBy("node")
        .agg(*bounds)
        .filter("low < least(node, high)")
        .isEmpty()
    )


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter(F.col("node") != F.col("neighbour")).distinct(), "edges"
    )
