"""Find the linked members of each group without enumerating all of the group's pairs.

Each task compares the members of one bounded tile (a pair of blocks) and emits one edge per member,
to the root of its connected component within that tile. Most groups fit in one tile. Larger groups
are hash-partitioned into blocks, with a few anchors replicated to every block. Members connected to
the most common root form the group's core and need not be compared with each other. Only non-core
members are then compared with all members, tile by tile. A huge group of duplicates therefore takes
linear time, and no connection is missed.

A group whose non-core members fill many blocks is called a crowd. Its tile count grows
quadratically with its size, so the caller can supply a fallback to link it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.llm.corpus import materialize_lookup
from secondcart.sources.scratch import materialize

# Fraction of a block made up of anchors. A member whose ID is the group ID is always an anchor.
ANCHOR_SHARE = 1 / 32

# A group with more non-core blocks than this is treated as a crowd.
MAX_NON_CORE_BLOCKS = 4

# Maps two arrays of payloads to a boolean matrix indicating which pairs are linked.
LinkPredicate = Callable[[pa.Array, pa.Array], np.ndarray]


def spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    predicate: LinkPredicate,
    link_crowds: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as the within-group links.

    Args:
        members: rows of ``group``, ``node`` and ``fills``, the fraction of a block the node uses.
        payloads: one row per ``node``, with the ``payload`` that ``predicate`` compares.
        link_crowds: fallback that returns the edges for crowds, given each crowd ``node`` and its
            crowd's ``core`` node. If omitted, crowds are also compared tile by tile.
    """
    is_sampled = _hash_bucket(F.ceil(F.col("n_blocks") / ANCHOR_SHARE)) == 0
    block = F.explode(
        F.when(F.col("anchor"), _all_buckets("n_blocks")).otherwise(F.array("home"))
    )
    bucketed = (
        members.join(_distinct_groups(members), "group")
        .join(payloads, "node")
        .withColumn("home", _hash_bucket("n_blocks"))
        .withColumn("anchor", is_sampled | (F.col("node") == F.col("group")))
        .withColumn("block", block)
        .withColumn("partner", F.col("block"))
    )
    local_roots = materialize(_with_roots(bucketed, predicate), "blocks")
    edges = local_roots.select("node", "root")

    multi_block = local_roots.filter(
        (F.col("n_blocks") > 1) & (F.col("block") == F.col("home"))
    )
    if multi_block.isEmpty():
        return edges
    layout = materialize_lookup(_plan_block_layout(multi_block))
    pending = multi_block.select("group", "node", "fills", "root").join(layout, "group")
    is_oversized = F.col("n_loose") > MAX_NON_CORE_BLOCKS
    if link_crowds and not layout.filter(is_oversized).isEmpty():
        edges = edges.union(
            link_crowds(pending.filter(is_oversized).select("node", "core"))
        )
        pending = pending.filter(~is_oversized)
    return edges.union(
        _with_roots(_remaining_tiles(pending, payloads), predicate).select(
            "node", "root"
        )
    )


def _distinct_groups(members: DataFrame) -> DataFrame:
    """Return groups of two or more nodes with their block counts, deduplicated by membership."""
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
        F.sum("fills").alias("fills"),
    )
    by_signature = groups.filter("size > 1").groupBy("size", "first", "roster")
    return by_signature.agg(
        F.min("group").alias("group"), F.ceil(F.max("fills")).alias("n_blocks")
    )


def _plan_block_layout(members: DataFrame) -> DataFrame:
    """Return each group's ``core`` root and its core and non-core block counts.

    Groups without non-core members are omitted.
    """
    components = members.groupBy("group", "root").agg(F.sum("fills").alias("fills"))
    layout = components.groupBy("group").agg(
        F.max(F.struct("fills", "root"))["root"].alias("core"),
        F.ceil(F.max("fills")).alias("n_core"),
        F.ceil(F.sum("fills") - F.max("fills")).alias("n_loose"),
    )
    return layout.filter("n_loose > 0")


def _remaining_tiles(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Bucket core and non-core members separately, and pair non-core blocks with every block."""
    n_non_core = F.col("n_loose")
    in_core = F.col("root") == F.col("core")
    block = F.when(in_core, n_non_core + _hash_bucket("n_core")).otherwise(
        _hash_bucket(n_non_core)
    )
    n_partners = F.when(in_core, n_non_core).otherwise(n_non_core + F.col("n_core"))
    return members.join(payloads, "node").select(
        "group",
        "node",
        "payload",
        in_core.alias("anchor"),
        block.alias("block"),
        F.explode(_all_buckets(n_partners)).alias("partner"),
    )


def _with_roots(df: DataFrame, predicate: LinkPredicate) -> DataFrame:
    """Compare each ``block`` with its ``partner`` and replace ``payload`` with a ``root`` node."""

    def assign_roots(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("anchor", "descending"), ("node", "ascending")])
        blocks = tile["block"].to_numpy()
        payloads = tile["payload"].combine_chunks()
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        i, j = np.nonzero(predicate(payloads.take(left), payloads.take(right)))
        roots = tile["node"].take(_find_component_roots(len(tile), left[i], right[j]))
        return tile.drop_columns("payload").append_column("root", roots)

    schema = df.drop("payload").withColumn("root", F.col("node")).schema
    tiles = df.groupBy(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return tiles.applyInArrow(lambda tile: assign_roots(tile), schema)


def _find_component_roots(
    n_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each tile row's connected component, using union-find."""
    root = np.arange(n_rows)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def _hash_bucket(n_buckets: str | Column) -> Column:
    return F.pmod(F.xxhash64("group", "node"), n_buckets)


def _all_buckets(n_buckets: str | Column) -> Column:
    return F.sequence(F.lit(0), F.try_subtract(n_buckets, F.lit(1)))
