"""Split a crowd: a large group of sets that are similar but not linked, such as one site's pages.

The shingles that make them similar are frequent within the group, so their rarest shingles tell
them apart. This is the prefix and positional filter of Xiao, Wang, Lin and Yu (2008). With shingles
ordered by ascending frequency, the overlap of two sets is bounded by the number of shingles either
has left from their first shared one onward. That first shared shingle must therefore fall within a
short prefix of each set, and its position bounds the size of the other set.

The filter never separates two sets that meet the threshold, and it does not enumerate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secondcart.llm.components import connected_components
from secondcart.llm.corpus import materialize_lookup
from secondcart.sources.scratch import materialize


def find_candidate_groups(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``node`` to a ``group`` with all nodes that may meet the Jaccard threshold.

    ``shingle_sets`` has one row per node, with its distinct shingles as ``payload``. Nodes that
    cannot match any other are dropped. The group ID is the member with the most candidate edges.
    """
    prefix_index = materialize(_build_prefix_index(shingle_sets, threshold), "openings")
    size_bounds = prefix_index.groupBy("shingle").agg(
        F.min("size").alias("smallest"),
        F.max(F.struct("reach", "node")).alias("widest"),
    )
    in_bounds = (F.col("smallest") <= F.col("reach")) & (
        F.col("size") <= F.col("widest.reach")
    )
    candidates = prefix_index.join(materialize_lookup(size_bounds), "shingle").filter(
        in_bounds
    )
    edges = materialize(
        candidates.selectExpr("node", "widest.node AS hub").distinct(), "spokes"
    )

    components = connected_components(edges)
    hubs = edges.groupBy(F.col("hub").alias("node")).count().join(components, "node")
    labels = hubs.groupBy("component").agg(
        F.max(F.struct("count", "node"))["node"].alias("group")
    )
    return components.join(materialize_lookup(labels), "component").select(
        "node", "group"
    )


def _build_prefix_index(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix shingles with ``reach``, the largest set size it can match there."""
    sized_sets = shingle_sets.withColumn("size", F.size("payload").cast("long"))
    shingles = sized_sets.select(
        "node", "size", F.explode_outer("payload").alias("shingle")
    )
    # Shingles unique to one set come first in the global order and cannot produce a match.
    shared_shingles = materialize_lookup(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    numerator, denominator = threshold.as_integer_ratio()
    return (
        shingles.join(shared_shingles, "shingle")
        .withColumn("n_left", F.row_number().over(frequency_window).cast("long"))
        .filter(denominator * F.col("n_left") >= numerator * F.col("size"))
        .withColumn(
            "reach",
            F.expr(f"n_left * {numerator + denominator} div {numerator} - size"),
        )
        .select("shingle", "node", "size", "reach")
    )
