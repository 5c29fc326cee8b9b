"""Exact ranks and running sums for groups too large for one task.

A window function sends each group to a single task. To handle skew, large groups are detected by
sampling and split along the sort order into slices (range buckets) of similar size. Each slice is
summed independently, then adjusted with offsets from a small table of slice totals. Sampling only
affects load balancing, never the result.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.functions.numbers import as_column, zero_if_null
from secondcart.sources.scratch import materialize

# The target slice size is a quarter of the rows per core, subject to these bounds.
MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

_SLICE, _SPANNING = "_slice", "_spanning"


def running_sums(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    sums: Mapping[str, Column],
    lag: str | None = None,
) -> DataFrame:
    """Compute running sums per group, sorted by ``order``, with one shuffle of the input rows.

    Args:
        order: ascending sort expressions that together are unique within a group.
        sums: output names mapped to non-null expressions. Each entry adds ``name``, the sum up to
            and including the current row, and ``name_total``, the group total.
        lag: optionally, the first column of ``order``. Its value in the previous row is returned
            as ``previous_<lag>``.
    """
    df = materialize(df, "ordered")
    n_rows = df.count()
    window_cols = _build_window_columns([_SLICE, *groups], order, sums, lag)
    if n_rows <= MIN_SLICE_ROWS:
        single_slice_df = df.coalesce(1).withColumn(_SLICE, F.spark_partition_id())
        return single_slice_df.withColumns(window_cols).drop(_SLICE)

    sort_cols = [as_column(expr).alias(f"_term{i}") for i, expr in enumerate(order)]
    key = F.struct(*groups, *sort_cols)
    boundaries = _sample_boundaries(df, n_rows, groups, key)
    if not boundaries:
        return df.withColumn(_SLICE, F.lit(0)).withColumns(window_cols).drop(_SLICE)

    sliced_df = _assign_range_buckets(df, groups, key, boundaries)
    offsets_df = F.broadcast(_compute_bucket_offsets(sliced_df, sums, lag))
    result_cols = {
        name: F.col(name) + zero_if_null(f"_carried_{name}") for name in window_cols
    }
    if lag:
        result_cols[f"previous_{lag}"] = F.coalesce(
            f"previous_{lag}", "_carried_previous"
        )
    return (
        sliced_df.withColumns(window_cols)
        .join(offsets_df, F.struct(_SPANNING, _SLICE) == F.col("_place"), "left")
        .select(
            *df.columns, *[column.alias(name) for name, column in result_cols.items()]
        )
    )


def with_rank(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based row number per group as ``rank_col`` and group size as ``<rank_col>_total``."""
    return running_sums(df, groups, order, {rank_col: F.lit(1)})


def quantile_bucket(rank: Column, size: Column, n_buckets: int = 10) -> Column:
    """Return the 1-based bucket of a rank among ``size`` rows, split at interpolated quantiles.

    Unlike ``ntile``, which puts the remainder in the first buckets, this spreads it evenly: 13 rows
    give sizes 2, 1, 1, 1, 2, 1, 1, 1, 1, 2. With fewer rows than buckets, each row gets its own.
    """
    n_intervals = F.greatest(size - 1, F.lit(1))
    scaled_rank = (rank - 1) * F.least(size, F.lit(n_buckets))
    bucket = F.call_function("div", scaled_rank + n_intervals - 1, n_intervals)
    return F.greatest(bucket, F.lit(1)).cast("int")


def _sample_boundaries(
    df: DataFrame, n_rows: int, groups: Sequence[str], key: Column
) -> list[str]:
    """Sample JSON boundary keys for groups larger than a slice; ``MAX_SLICES`` caps the sample."""
    rows_per_core = n_rows / df.sparkSession.sparkContext.defaultParallelism
    slice_rows = max(
        MIN_SLICE_ROWS, min(rows_per_core / 4, MAX_SLICE_ROWS), n_rows / MAX_SLICES
    )
    stride = min(SAMPLES_PER_SLICE, int(slice_rows))
    sample_df = (
        df.select(key.alias("key")).sample(stride / slice_rows, seed=0).orderBy("key")
    )
    keys_df = sample_df.select(
        F.to_json("key"), *[F.col("key")[name] for name in groups]
    )
    sampled_rows = keys_df.take(2 * stride * (1 + int(n_rows / slice_rows)))
    return [
        row[0]
        for _, group in itertools.groupby(sampled_rows, key=lambda row: row[1:])
        for row in list(group)[stride::stride]
    ]


def _assign_range_buckets(
    df: DataFrame, groups: Sequence[str], key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add each row's slice index, plus its group key if the group may span multiple slices.

    The boundaries are literals in the query plan, so assignment is deterministic across retries.
    """
    key_type = df.select(key).dtypes[0][1]
    bounds = F.sort_array(
        F.from_json(F.lit(f"[{','.join(boundaries)}]"), f"array<{key_type}>")
    )
    search_df = df.withColumns(
        {"_key": key.cast(key_type), "_cuts": bounds, _SLICE: F.lit(0)}
    )

    # Binary search for the number of boundaries at or below the key, one projection per step.
    for stride in (2**bit for bit in reversed(range(len(boundaries).bit_length()))):
        step_sql = (
            f"{_SLICE} + if(get(_cuts, {_SLICE} + {stride - 1}) <= _key, {stride}, 0)"
        )
        search_df = search_df.withColumn(_SLICE, F.expr(step_sql))

    def get_group_key(key_sql: str) -> Column:
        return F.struct(
            F.lit(0).alias("_any"), *[F.expr(key_sql)[c].alias(c) for c in groups]
        )

    # Only groups that contain a boundary can span slices, so there are at most two per slice.
    boundary_groups = [
        get_group_key(f"get(_cuts, {_SLICE} - {offset})") for offset in (0, 1)
    ]
    spanning_group = F.when(
        get_group_key("_key").isin(*boundary_groups), get_group_key("_key")
    )
    return search_df.select(*df.columns, _SLICE, spanning_group.alias(_SPANNING))


def _build_window_columns(
    partition_cols: Sequence[str],
    order: Sequence[str | Column],
    sums: Mapping[str, Column],
    lag: str | None,
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {f"previous_{lag}": F.lag(lag).over(window)} if lag else {}
    for name, expr in sums.items():
        columns[name] = F.sum(expr).over(running_window)
        columns[f"{name}_total"] = F.sum(expr).over(full_window)
    return columns


def _compute_bucket_offsets(
    sliced_df: DataFrame, sums: Mapping[str, Column], lag: str | None
) -> DataFrame:
    """Compute the offsets contributed by a group's other slices, in at most three rows per slice.

    Groups fully contained in a slice share a single row with null offsets.
    """
    totals_df = sliced_df.groupBy(_SPANNING, _SLICE).agg(
        F.max(lag or F.lit(0)).alias("_last"),
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
    )
    window = Window.partitionBy(_SPANNING).orderBy(_SLICE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {"previous": F.lag("_last").over(window)}
    for name in sums:
        offsets[name] = F.sum(name).over(preceding_window)
        offsets[f"{name}_total"] = F.sum(name).over(full_window) - F.col(name)
    spans_slices = F.col(_SPANNING).isNotNull()
    return totals_df.coalesce(1).select(
        F.struct(_SPANNING, _SLICE).alias("_place"),
        *[
            F.when(spans_slices, expr).alias(f"_carried_{name}")
            for name, expr in offsets.items()
        ],
    )
