"""Join helpers that avoid row fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.sources import files

MAX_BROADCAST_BYTES = 16 * 2**20

# The hashes of this many keys take 32 MB, or about 200 MB as a hash table.
MAX_NARROWING_KEYS = 4_000_000


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup's input files total at most ``max_bytes``.

    ``lookup_df`` must have no more rows than those files. Above the limit it is returned unchanged,
    so the join shuffles and relies on adaptive query execution (AQE) to handle skewed keys.
    """
    total_bytes = 0
    for path in lookup_df.inputFiles():
        total_bytes += files.size_in_bytes(lookup_df.sparkSession, path)
        if total_bytes > max_bytes:
            return lookup_df
    return F.broadcast(lookup_df) if total_bytes else lookup_df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Prefilter ``df`` for a join with ``keys_df``, using a broadcast semi join to avoid a shuffle.

    All matching rows are kept, and possibly others. ``keys_df`` is counted, so it should be
    materialized. If it has too many keys to broadcast, ``df`` is returned unchanged.
    """
    if keys_df.count() > MAX_NARROWING_KEYS:
        return df
    hashes_df = F.broadcast(keys_df.select(F.xxhash64(*key).alias("_wanted")))
    return df.join(hashes_df, F.xxhash64(*key) == F.col("_wanted"), "left_semi")


def left_join_summaries(
    spine_df: DataFrame, key: str, *summaries: DataFrame
) -> DataFrame:
    """Left-join summaries that have one row per ``key``.

    All joins share one partitioning, and Spark prunes aggregated summaries that are never used.
    """
    for summary_df in summaries:
        spine_df = spine_df.join(summary_df, key, "left")
    return spine_df


def flag_orphan_keys(
    df: DataFrame, parent_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add boolean ``flag_col``, true where a non-null ``key`` is missing from ``parent_df``.

    ``key`` must be unique in ``parent_df``. A plain left join is used because AQE can split its
    skewed partitions, which it cannot do for an existence join.
    """
    parent_keys_df = parent_df.select(F.col(key).alias("_known"))
    is_orphan = F.col(key).isNotNull() & F.col("_known").isNull()
    joined_df = df.join(parent_keys_df, F.col(key) == F.col("_known"), "left")
    return joined_df.withColumn(flag_col, is_orphan).drop("_known")
