"""Deterministic sampling based on key hashes, independent of partitioning and row order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.config import SEED
from secondcart.operators.ordering import with_rank
from secondcart.sources.scratch import materialize


def uniform(seed: int, *key_cols: str | Column) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)


def sample_exact_size(
    df: DataFrame, key_col: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``sample_size`` rows, or all rows if there are fewer."""
    df = materialize(df, "population")
    n_rows = df.count()
    if n_rows <= sample_size:
        return df
    # Prefilter so that few extra rows reach the final top-k, regardless of the number of tasks.
    random_value = uniform(seed, key_col)
    fraction = (sample_size + 6 * math.sqrt(sample_size)) / n_rows
    while fraction < 1 and df.filter(random_value < fraction).count() < sample_size:
        fraction *= 2
    return (
        df.filter(random_value < fraction)
        .orderBy(random_value, key_col)
        .limit(sample_size)
    )


def with_stratified_fold(
    df: DataFrame, key_col: str, label_col: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold`` column, assigned round-robin in hash order within each label."""
    ranked_df = with_rank(
        df, [label_col], [F.xxhash64(F.lit(seed), key_col), key_col], "_turn"
    )
    return ranked_df.select(
        *df.columns, (F.col("_turn") % n_folds).cast("int").alias("fold")
    )
