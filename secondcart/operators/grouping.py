"""Top value per group, computed with two partial aggregations to avoid sorting each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.operators.reshape import melt


def max_by_weight(value: Column, weight: Column, ties_to_last: bool) -> Column:
    """Aggregate to the non-null value with the largest weight, breaking ties by code point."""
    sort_key = F.struct(
        (weight if ties_to_last else -weight).alias("weight"), value.alias("value")
    )
    agg_fn = F.max if ties_to_last else F.min
    return agg_fn(F.when(value.isNotNull(), sort_key))["value"]


def most_frequent(
    df: DataFrame, key: str, columns: Sequence[str], ties_to_last: bool
) -> DataFrame:
    """Return the mode of each given string column per ``key``, ignoring nulls.

    Keys whose values are all null are omitted.
    """
    counts_df = (
        melt(df, {name: F.col(name) for name in columns}, "_column", keep=[key])
        .filter(F.col("value").isNotNull())
        .groupBy(key, "_column", "value")
        .count()
    )

    def build_mode_expr(name: str) -> Column:
        value = F.when(F.col("_column") == name, F.col("value"))
        return max_by_weight(value, F.col("count"), ties_to_last).alias(name)

    return counts_df.groupBy(key).agg(*map(build_mode_expr, columns))
