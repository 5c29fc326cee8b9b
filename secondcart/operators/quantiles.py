"""Exact quantiles that, unlike ``percentile``, do not buffer a whole group in one task."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.operators.ordering import running_sums

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The sketch's relative rank error is at most 1/accuracy. With at least MIN_ROWS_FOR_CLAMPING rows,
# a margin of three times that is guaranteed to cover both values adjacent to the target position.
SKETCH_ACCURACY = 500
RANK_ERROR_MARGIN = 3 / SKETCH_ACCURACY
MIN_ROWS_FOR_CLAMPING = 2 * SKETCH_ACCURACY

# Caps the size of the broadcast bounds. Remaining groups are ranked in full, with the same result.
MAX_NARROWED_GROUPS = 100_000


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    probabilities: Mapping[str, float],
    value: str = "value",
    n_nested: int = 1,
) -> DataFrame:
    """Return the count ``n`` and the named quantiles for each group with a non-null value.

    Quantile p is the value at 0-based position p * (n - 1), interpolated linearly. ``df`` is
    scanned twice: a sketch first estimates bounds for each quantile, then only the distinct values
    within those bounds are shuffled and ranked.

    If ``n_nested`` is greater than 1, the first column in ``groups`` is a 0-based index over that
    many cumulative parts: each row counts towards its own part and all later ones.
    """
    values_df = df.select(*groups, F.col(value).cast("double").alias("value"))
    values_df = values_df.filter(F.col("value").isNotNull())
    if n_nested > 1:
        counts_df = _count_values_by_nested_part(
            values_df, groups, probabilities.values(), n_nested
        )
    else:
        counts_df = (
            _clamp_to_quantile_bounds(values_df, groups, probabilities.values())
            .groupBy(*groups, "value")
            .count()
        )
    ranked_df = running_sums(counts_df, groups, ["value"], {"seen": F.col("count")})
    quantile_cols = [
        quantile_from_cumulative_counts(
            F.col("value"), F.col("seen"), F.col("seen_total"), probability
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked_df.groupBy(*groups).agg(F.sum("count").alias("n"), *quantile_cols)


def quantile_from_cumulative_counts(
    value: Column, seen: Column, total: Column, probability: float
) -> Column:
    """Aggregate distinct values into a quantile; ``seen`` is the inclusive cumulative row count."""
    position = probability * (total - 1)
    lower = F.min(F.when(seen > F.floor(position), value))
    upper = F.min(F.when(seen > F.ceil(position), value))
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def _clamp_to_quantile_bounds(
    values_df: DataFrame, groups: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Clamp values outside all quantile intervals to a bound, preserving the target quantiles."""
    bound_probs = [
        prob
        for p in sorted(probabilities)
        for prob in (max(0.0, p - RANK_ERROR_MARGIN), min(1.0, p + RANK_ERROR_MARGIN))
    ]
    group_key = F.struct(*groups)
    bounds_df = (
        values_df.groupBy(*groups)
        .agg(
            F.count("*").alias("_size"),
            F.percentile_approx("value", bound_probs, SKETCH_ACCURACY).alias("_edges"),
        )
        .filter(F.col("_size") >= MIN_ROWS_FOR_CLAMPING)
        .orderBy(F.desc("_size"))
        .limit(MAX_NARROWED_GROUPS)
        .select(group_key.alias("_group"), "_edges")
    )
    value, bounds = F.col("value"), F.col("_edges")
    lower_indices_desc = reversed(range(0, len(bound_probs), 2))
    clamped = [
        F.when(value >= bounds[i], F.least(value, bounds[i + 1]))
        for i in lower_indices_desc
    ]
    joined_df = values_df.join(
        F.broadcast(bounds_df), group_key == F.col("_group"), "left"
    )
    return joined_df.select(
        *groups, F.coalesce(*clamped, bounds[0], value).alias("value")
    )


def _count_values_by_nested_part(
    values_df: DataFrame,
    groups: Sequence[str],
    probabilities: Collection[float],
    n_parts: int,
) -> DataFrame:
    """Count clamped values per nested part, exploding pre-aggregated counts instead of raw rows."""
    bounds_df = F.broadcast(
        _estimate_nested_quantile_bounds(values_df, groups, probabilities, n_parts)
    )

    def clamp_and_count(
        counts_df: DataFrame, lower_col: str, upper_col: str
    ) -> DataFrame:
        clamped = F.least(F.greatest("value", lower_col), upper_col).alias("value")
        joined_df = counts_df.join(
            bounds_df, F.struct(*groups) == F.col("_group"), "left"
        )
        return joined_df.groupBy(*groups, clamped).agg(F.sum("count").alias("count"))

    part_counts_df = clamp_and_count(
        values_df.withColumn("count", F.lit(1)), "_lowest", "_highest"
    )
    return clamp_and_count(
        _explode_to_later_parts(part_counts_df, groups[0], n_parts), "_lower", "_upper"
    )


def _estimate_nested_quantile_bounds(
    values_df: DataFrame,
    groups: Sequence[str],
    probabilities: Collection[float],
    n_parts: int,
) -> DataFrame:
    """Estimate each part's quantile bounds and the widest bounds across it and all later parts.

    The rows each part adds are approximated by an evenly spaced quantile grid. The rank error
    across combined grids is less than ``RANK_ERROR_MARGIN`` of the rows, plus two rows per part.
    """
    midpoints = ", ".join(
        f"{(i + 0.5) / SKETCH_ACCURACY}D" for i in range(SKETCH_ACCURACY)
    )
    grid = F.percentile_approx("value", F.expr(f"array({midpoints})"), SKETCH_ACCURACY)
    grid_df = (
        values_df.groupBy(*groups)
        .agg((F.count("*") / SKETCH_ACCURACY).alias("_rows"), grid.alias("_grid"))
        .select(*groups, "_rows", F.explode("_grid").alias("value"))
    )
    part_col, *other_cols = groups
    full_window = Window.partitionBy(*groups)
    running_window = full_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_parts_window = Window.partitionBy(*other_cols or [F.lit(0)]).orderBy(
        F.desc(part_col)
    )
    value = F.col("value")
    cum_count = F.col("_seen")
    size = F.col("_size")
    is_below = cum_count < (min(probabilities) - RANK_ERROR_MARGIN) * size - 2 * n_parts
    is_above = cum_count > (max(probabilities) + RANK_ERROR_MARGIN) * size + 2 * n_parts
    return (
        _explode_to_later_parts(grid_df, part_col, n_parts)
        .withColumns(
            {
                "_seen": F.sum("_rows").over(running_window),
                "_size": F.sum("_rows").over(full_window),
            }
        )
        .groupBy(*groups)
        .agg(
            F.max(F.when(is_below, value).otherwise(-math.inf)).alias("_lower"),
            F.min(F.when(is_above, value).otherwise(math.inf)).alias("_upper"),
        )
        .select(
            F.struct(*groups).alias("_group"),
            "_lower",
            "_upper",
            F.min("_lower").over(remaining_parts_window).alias("_lowest"),
            F.max("_upper").over(remaining_parts_window).alias("_highest"),
        )
        .limit(MAX_NARROWED_GROUPS)
    )


def _explode_to_later_parts(df: DataFrame, part_col: str, n_parts: int) -> DataFrame:
    return df.withColumn(part_col, F.explode(F.sequence(part_col, F.lit(n_parts - 1))))
