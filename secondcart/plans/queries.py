"""Entry points for the order, customer and panel datasets.

Functions that accept ``store`` write their result there, or to a scratch directory if it is omitted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from secondcart.config import DEFAULT_TIMELINE, HORIZON_DAYS, REPORT_CUTOFF, Timeline
from secondcart.operators.joins import left_join_summaries
from secondcart.plans import (
    order_parts,
    orders,
    places,
    published,
    sequences,
    warehouse,
)
from secondcart.plans.panel import build_panel_labels
from secondcart.plans.snapshots import build_master_table
from secondcart.sources.stored import Store
from secondcart.sources.tables import ShopTables


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count, price, freight, value and sellers per order."""
    return order_parts.aggregate_item_totals(ShopTables.at(spark, data_dir))


def order_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the highest spend for each order."""
    return order_parts.get_top_categories(ShopTables.at(spark, data_dir))


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments per order: total, installments, main method, method mix and vouchers."""
    return order_parts.summarize_payments(ShopTables.at(spark, data_dir))


def order_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average review score per order."""
    return order_parts.summarize_reviews(ShopTables.at(spark, data_dir))


def order_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean seller-to-customer distance across each order's items."""
    return orders.measured_distances(ShopTables.at(spark, data_dir))


def order_basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each basket: variety, listing quality, weight, volume and main seller state."""
    tables = ShopTables.at(spark, data_dir)
    profiles = order_parts.product_summaries(tables).drop(
        "top_category", "category_value"
    )
    return left_join_summaries(
        profiles, "order_id", order_parts.get_main_seller_states(tables)
    )


def order_enrichment(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Publish valid orders with customer, value, category, payment, review, delivery and distance."""
    return published.publish_enriched_orders(
        ShopTables.at(spark, data_dir), Store(spark, store)
    )


def order_engineered_features(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build and store the 16 features available at purchase time for each valid order."""
    features = orders.build_checkout_features(ShopTables.at(spark, data_dir))
    return Store(spark, store).table("order_features").replace(features)


def zip_centroids(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Rebuild and store the zip centroid lookup from raw geolocations, preserving leading zeros."""
    centroids = places.compute_exact_centroids(
        ShopTables.at(spark, data_dir)["geolocation"]
    )
    return Store(spark, store).table("zip_centroids").replace(centroids)


def approx_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median coordinates per zip prefix in a single pass."""
    return places.compute_approx_centroids(
        ShopTables.at(spark, data_dir)["geolocation"]
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's orders chronologically and compute the days between them."""
    return sequences.build_order_sequence(
        orders.purchases(ShopTables.at(spark, data_dir))
    )


def first_order_labels(
    spark: SparkSession, data_dir: str, *, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Label each observable first order by whether a second followed within the horizon."""
    return sequences.label_first_orders(ShopTables.at(spark, data_dir), horizon_days)


def customer_master_table(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = REPORT_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build the customer table with features as of ``cutoff`` and labels from the horizon after it."""
    enriched_orders = published.load_or_build_enriched_orders(
        ShopTables.at(spark, data_dir)
    )
    return build_master_table(enriched_orders, cutoff, horizon_days)


def first_buyer_labels(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Assign each first-time buyer one monthly snapshot, a repeat label and a dataset split."""
    return build_panel_labels(ShopTables.at(spark, data_dir), timeline)


def first_buyer_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    store: str | None = None,
) -> DataFrame:
    """Build, audit and store the modelling panel with all candidate features."""
    return published.publish_panel(
        ShopTables.at(spark, data_dir), Store(spark, store), timeline
    )


def sql_order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL order views and return the enriched orders view."""
    warehouse.register_views(spark, ShopTables.at(spark, data_dir))
    return spark.table(warehouse.ENRICHED_VIEW)


def sql_master_table(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = REPORT_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Register the SQL order views and query the customer snapshot table function."""
    warehouse.register_views(spark, ShopTables.at(spark, data_dir))
    return spark.sql(
        f"SELECT * FROM {warehouse.SNAPSHOT_FUNCTION}(:cutoff, :horizon)",
        args={"cutoff": cutoff, "horizon": horizon_days},
    )
