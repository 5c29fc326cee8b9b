"""Aggregate each child table to one row per order.

Child tables are aggregated before joining to orders to prevent join fan-out. Every summary uses
map-side aggregation, so an order with very many rows cannot overload a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.config import ANALYSIS_RULES, RuleSet
from secondcart.functions.numbers import (
    MONEY_TYPE,
    to_indicator,
    money_sum,
    safe_divide,
)
from secondcart.operators.grouping import max_by_weight
from secondcart.operators.joins import broadcast_if_small
from secondcart.plans.places import with_zip_coordinates
from secondcart.sources.tables import ShopTables

# Maps each order feature to the product attribute it averages over the order's items.
LISTING_MEANS = {
    "avg_photos_qty": "product_photos_qty",
    "avg_description_len": "product_description_lenght",
    "avg_product_weight_g": "product_weight_g",
    "avg_product_volume_cm3": "volume",
}


def aggregate_item_totals(
    tables: ShopTables, rules: RuleSet = ANALYSIS_RULES
) -> DataFrame:
    """Compute item totals and seller count per order. ``n_items`` is the max ``order_item_id``."""
    n_sellers = F.count_distinct("seller_id").alias("n_sellers")
    return tables["order_items"].groupBy("order_id").agg(*_totals(rules), n_sellers)


def summarize_shipments(
    tables: ShopTables, rules: RuleSet = ANALYSIS_RULES
) -> DataFrame:
    """Return the ``aggregate_item_totals`` columns plus the main ``seller_state`` and ``origins``.

    Sellers are joined only once. The main state ships the most items; ties go to the first state
    code. Each origin holds known coordinates and the number of items shipped from there, so the
    array length is bounded by the zip lookup's size even for very large orders.
    """
    agg_exprs = [
        F.max("order_item_id").alias("order_item_id"),
        *[F.sum(name).alias(name) for name in ("price", "freight_value", "n_rows")],
    ]
    location_totals_df = (
        tables["order_items"]
        .withColumn("n_rows", F.lit(1))
        .join(tables["sellers"], "seller_id", "left")
        .groupBy("order_id", "seller_state", "seller_zip_code_prefix")
        .agg(*agg_exprs, F.count_distinct("seller_id").alias("n_sellers"))
    )
    origin = F.when(F.col("point").isNotNull(), F.struct("point", "n_rows"))
    # With at most one row per order and location, the window and groupBy can share one shuffle.
    geocoded_df = (
        with_zip_coordinates(
            location_totals_df, "seller_zip_code_prefix", "point", tables
        )
        .repartition("order_id")
        .withColumn(
            "shipped",
            F.sum("n_rows").over(Window.partitionBy("order_id", "seller_state")),
        )
    )
    return geocoded_df.groupBy("order_id").agg(
        *_totals(rules),
        F.sum("n_sellers").alias("n_sellers"),
        max_by_weight(
            F.col("seller_state"), F.col("shipped"), ties_to_last=False
        ).alias("seller_state"),
        F.sort_array(F.collect_list(origin)).alias("origins"),
    )


def product_summaries(tables: ShopTables, rules: RuleSet = ANALYSIS_RULES) -> DataFrame:
    """Compute each order's top category, category count and mean product attributes.

    The top category has the highest spend and uses its English name where available; ties go to
    the name that sorts last. ``n_categories`` counts the distinct untranslated names.
    """
    volume = (
        F.col("product_length_cm").cast("double")
        * F.col("product_height_cm")
        * F.col("product_width_cm")
    )
    agg_exprs = {"spend": F.sum("price")}
    for name, source_col in LISTING_MEANS.items():
        agg_exprs |= {
            f"{name}_sum": F.sum(source_col),
            f"{name}_count": F.count(source_col),
        }
    raw_category_totals_df = (
        tables["order_items"]
        .join(tables["products"].withColumn("volume", volume), "product_id", "left")
        .groupBy("order_id", "product_category_name")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .join(
            broadcast_if_small(tables["category_translation"]),
            "product_category_name",
            "left",
        )
    )
    # With at most one row per order and category, both remaining groupBys can share one shuffle.
    category_name = F.coalesce("product_category_name_english", "product_category_name")
    category_totals_df = (
        raw_category_totals_df.repartition("order_id")
        .groupBy("order_id", category_name.alias("category"))
        .agg(
            F.count("product_category_name").alias("n_originals"),
            money_sum("spend", rules.zero_empty_sums).alias("spend"),
            *[F.sum(name).alias(name) for name in agg_exprs if name != "spend"],
        )
    )
    # Nulls sort lowest in a struct, so a null spend or category ranks below a non-null one.
    is_eligible = (
        F.col("category").isNotNull() if rules.skip_uncategorised else F.lit(True)
    )
    top_category = F.max(F.when(is_eligible, F.struct("spend", "category")))
    return category_totals_df.groupBy("order_id").agg(
        top_category["category"].alias("top_category"),
        top_category["spend"].alias("category_value"),
        F.sum("n_originals").alias("n_categories"),
        *[
            safe_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")).alias(c)
            for c in LISTING_MEANS
        ],
    )


def get_top_categories(
    tables: ShopTables, rules: RuleSet = ANALYSIS_RULES
) -> DataFrame:
    """Return the top category and its spend for orders with an item eligible under ``rules``."""
    top_categories_df = product_summaries(tables, rules).select(
        "order_id", "top_category", "category_value"
    )
    return (
        top_categories_df.filter(F.col("top_category").isNotNull())
        if rules.skip_uncategorised
        else top_categories_df
    )


def summarize_payments(
    tables: ShopTables, rules: RuleSet = ANALYSIS_RULES
) -> DataFrame:
    """Aggregate payments per order. ``payment_type`` comes from the largest single payment."""
    largest_payment = F.max(
        F.struct("payment_value", "payment_sequential", "payment_type")
    )
    return (
        tables["order_payments"]
        .groupBy("order_id")
        .agg(
            money_sum("payment_value", rules.zero_empty_sums).alias("payment_value"),
            F.max("payment_installments").alias("payment_installments"),
            largest_payment["payment_type"].alias("payment_type"),
            F.size(F.collect_set("payment_type")).cast("long").alias("n_payment_types"),
            F.max(to_indicator(F.col("payment_type") == "voucher")).alias(
                "used_voucher"
            ),
        )
    )


def summarize_reviews(tables: ShopTables) -> DataFrame:
    """Compute the review count and mean review score per order."""
    return (
        tables["order_reviews"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_reviews"), F.avg("review_score").alias("review_score")
        )
    )


def get_main_seller_states(tables: ShopTables) -> DataFrame:
    """Return the state that ships the most items per order, without the other shipment columns."""
    return summarize_shipments(tables).select("order_id", "seller_state")


def _totals(rules: RuleSet) -> list[Column]:
    price = money_sum("price", rules.zero_empty_sums)
    freight = money_sum("freight_value", rules.zero_empty_sums)
    return [
        F.max("order_item_id").alias("n_items"),
        price.alias("price"),
        freight.alias("freight_value"),
        (price + freight).cast(MONEY_TYPE).alias("order_value"),
    ]
