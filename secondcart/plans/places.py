"""Zip prefix geocoding and order shipping distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.functions.geo import haversine_km, pad_zip_prefix
from secondcart.functions.numbers import finite_or_null, safe_divide
from secondcart.operators.joins import broadcast_if_small
from secondcart.operators.quantiles import MEDIAN, exact_quantiles
from secondcart.operators.reshape import melt
from secondcart.sources.tables import ShopTables

ZIP = "geolocation_zip_code_prefix"
AXES = ("lat", "lng")

# Limits the approximate median's rank error to 0.5% of a prefix's points.
CENTROID_SKETCH_ACCURACY = 200


def get_zip_coordinates(zip_lookup_df: DataFrame) -> DataFrame:
    """Return one valid ``point`` per padded ``zip``, deduplicating by the longest original key."""
    point = F.struct(*[finite_or_null(axis).alias(axis) for axis in AXES])
    return (
        zip_lookup_df.groupBy(pad_zip_prefix(F.col(ZIP)).alias("zip"))
        .agg(F.max_by(point, F.length(ZIP)).alias("point"))
        .filter(F.col("point.lat").isNotNull() & F.col("point.lng").isNotNull())
    )


def with_zip_coordinates(
    df: DataFrame, zip_col: str, output_col: str, tables: ShopTables
) -> DataFrame:
    """Add the coordinates for ``zip_col`` as ``output_col``; null if the lookup has no match."""
    coordinates_df = broadcast_if_small(get_zip_coordinates(tables["zip_lookup"]))
    padded_df = df.withColumn("zip", pad_zip_prefix(F.col(zip_col)))
    return (
        padded_df.join(coordinates_df, "zip", "left")
        .withColumnRenamed("point", output_col)
        .drop("zip")
    )


def distance_columns() -> dict[str, Column]:
    """Return the geocoded item count, ``n_measured``, and their mean shipping ``distance_km``."""
    origins = F.when(F.col("destination").isNotNull(), F.col("origins"))

    def add_weighted_distance(acc: Column, origin: Column) -> Column:
        return acc + origin.n_rows * haversine_km(origin.point, F.col("destination"))

    n_measured = F.aggregate(
        origins, F.lit(0).cast("long"), lambda acc, origin: acc + origin.n_rows
    )
    total_km = F.aggregate(origins, F.lit(0.0), add_weighted_distance)
    return {"n_measured": n_measured, "distance_km": safe_divide(total_km, n_measured)}


def compute_exact_centroids(geolocation_df: DataFrame) -> DataFrame:
    """Compute the point count, exact median coordinates, state and city per padded zip prefix."""
    points_df = geolocation_df.withColumn(ZIP, pad_zip_prefix(F.col(ZIP)))
    unpivoted_df = melt(points_df, _coordinate_columns(), "axis", keep=[ZIP])
    axis_medians_df = exact_quantiles(unpivoted_df, [ZIP, "axis"], MEDIAN)
    centroids_df = axis_medians_df.groupBy(ZIP).agg(
        *[
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
            for axis in AXES
        ]
    )
    zip_summary_df = points_df.groupBy(ZIP).agg(
        F.count("*").alias("n_points"),
        F.min("geolocation_state").alias("state"),
        F.min("geolocation_city").alias("city"),
    )
    return zip_summary_df.join(centroids_df, ZIP, "left").select(
        ZIP, "n_points", *AXES, "state", "city"
    )


def compute_approx_centroids(geolocation_df: DataFrame) -> DataFrame:
    """Compute the point count and approximate median coordinates per padded prefix in one pass."""
    return geolocation_df.groupBy(pad_zip_prefix(F.col(ZIP)).alias(ZIP)).agg(
        F.count("*").alias("n_points"),
        *[
            F.percentile_approx(coordinate, 0.5, CENTROID_SKETCH_ACCURACY).alias(axis)
            for axis, coordinate in _coordinate_columns().items()
        ],
    )


def _coordinate_columns() -> dict[str, Column]:
    return {axis: finite_or_null(f"geolocation_{axis}") for axis in AXES}
