"""Distribution summaries for multiple measures in long format (``measure``, ``value``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secondcart.functions.lookups import map_lookup
from secondcart.functions.numbers import zero_if_null, safe_divide
from secondcart.operators.joins import left_join_summaries
from secondcart.operators.quantiles import QUARTILES, exact_quantiles
from secondcart.operators.reshape import melt, create_report_df
from secondcart.sources.scratch import materialize

N_BINS = 60

# Bounds the rank error of an approximate quartile to 0.1% of its group's row count.
QUARTILE_SKETCH_ACCURACY = 1000


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per column (``feature``)."""
    materialized = materialize(df.select(*columns), "described")
    values = melt(
        materialized, {name: F.col(name).cast("double") for name in columns}, "feature"
    )
    stats = values.groupBy("feature").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    feature_names = create_report_df(df.sparkSession, zip(columns), "feature string")
    quartiles = exact_quantiles(values, ["feature"], QUARTILES)
    return left_join_summaries(feature_names, "feature", stats, quartiles).select(
        "feature",
        zero_if_null("n").alias("n"),
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def estimate_quartiles(values: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Drop null values, then compute exact counts and approximate quartiles per group in one pass."""
    sketch = F.percentile_approx(
        "value", list(QUARTILES.values()), QUARTILE_SKETCH_ACCURACY
    )
    return (
        values.filter(F.col("value").isNotNull())
        .groupBy(*groups)
        .agg(
            F.count("*").alias("n"),
            *[sketch[i].alias(name) for i, name in enumerate(QUARTILES)],
        )
    )


def compute_histograms(values: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Compute equal-width histograms from each measure's min to max, including empty bins.

    The set of measures is fixed, so their ranges are small enough to broadcast.
    """
    non_null = values.filter(F.col("value").isNotNull())
    counts = materialize(non_null.groupBy("measure", "value").count(), "values")
    ranges = counts.groupBy("measure").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_index = F.col("bin")
    unbounded_bin = zero_if_null(
        F.floor(safe_divide(n_bins * (F.col("value") - low), span))
    )
    binned = counts.join(F.broadcast(ranges), "measure").withColumn(
        "bin", F.least(unbounded_bin, F.lit(n_bins - 1)).cast("int")
    )
    all_bins = ranges.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    )
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(
            "measure",
            "bin",
            (low + bin_index * span / n_bins).alias("lower_edge"),
            (low + (bin_index + 1) * span / n_bins).alias("upper_edge"),
        )
        .agg(zero_if_null(F.sum("count")).alias("n"))
    )


def value_counts(values: DataFrame) -> DataFrame:
    """Count the occurrences of each non-null value per measure."""
    non_null = values.filter(F.col("value").isNotNull())
    return non_null.groupBy("measure", "value").agg(F.count("*").alias("n"))


def get_top_values(orders: DataFrame, limits: Mapping[str, int | None]) -> DataFrame:
    """Return the N most frequent values of each string column in ``limits`` (all if N is None).

    The denominator of ``share`` is all orders, including those with a null value.
    """
    window = Window.partitionBy("dimension")
    is_null = F.col("value").isNull()
    position = F.row_number().over(window.orderBy(is_null, F.desc("n_orders"), "value"))
    limit = F.coalesce(map_lookup(F.col("dimension"), limits, "int"), "position")
    return (
        melt(orders, {name: F.col(name) for name in limits}, "dimension")
        .groupBy("dimension", "value")
        .agg(F.count("*").alias("n_orders"))
        .select(
            "dimension",
            "value",
            position.alias("position"),
            "n_orders",
            safe_divide("n_orders", F.sum("n_orders").over(window)).alias("share"),
        )
        .filter(~is_null & (F.col("position") <= limit))
    )
