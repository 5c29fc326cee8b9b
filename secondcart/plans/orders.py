"""Filter valid orders and build the enriched order and checkout feature tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.config import (
    ANALYSIS_RULES,
    CUSTOMER_COL,
    PURCHASE_TS_COL,
    VOID_STATUSES,
    RuleSet,
)
from secondcart.functions.dates import days_between
from secondcart.functions.geo import state_to_region
from secondcart.functions.numbers import to_indicator, safe_divide
from secondcart.operators.joins import left_join_summaries, prefilter_by_keys
from secondcart.plans import order_parts
from secondcart.plans.places import distance_columns, with_zip_coordinates
from secondcart.sources.scratch import materialize
from secondcart.sources.tables import ShopTables

DELIVERED_DATE_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"
HIGH_SEASON_MONTHS = (11, 12)

ORDER_COLUMNS = (
    "order_id",
    CUSTOMER_COL,
    "customer_state",
    "customer_zip_code_prefix",
    "order_status",
    PURCHASE_TS_COL,
    DELIVERED_DATE_COL,
    ESTIMATED_DELIVERY_COL,
)

ENRICHED_COLUMNS = (
    *ORDER_COLUMNS,
    "n_items",
    "price",
    "freight_value",
    "order_value",
    "n_sellers",
    "top_category",
    "payment_type",
    "payment_installments",
    "payment_value",
    "review_score",
    "delivery_days",
    "delay_days",
    "is_late",
    "distance_km",
)

CHECKOUT_FEATURES = (
    "freight_ratio",
    "avg_item_price",
    "promised_lead_days",
    "n_categories",
    "avg_photos_qty",
    "avg_description_len",
    "avg_product_weight_g",
    "avg_product_volume_cm3",
    "n_payment_types",
    "used_voucher",
    "same_state_seller",
    "purchase_month",
    "purchase_dow",
    "purchase_hour",
    "is_high_season",
    "customer_region",
)


def is_valid(rules: RuleSet = ANALYSIS_RULES) -> Column:
    """Return a non-null boolean column indicating whether the order counts as a sale."""
    return F.coalesce(
        ~F.col("order_status").isin(*VOID_STATUSES), F.lit(rules.keep_null_status)
    )


def filter_valid_orders(
    orders_df: DataFrame, rules: RuleSet = ANALYSIS_RULES
) -> DataFrame:
    """Keep orders that count as sales, using a filter that allows Parquet predicate pushdown."""
    status = F.col("order_status")
    is_sale = ~status.isin(*VOID_STATUSES)
    return orders_df.filter(
        status.isNull() | is_sale if rules.keep_null_status else is_sale
    )


def data_end(orders_df: DataFrame) -> datetime | None:
    """Return the latest valid purchase timestamp, which marks the end of the observation period."""
    return filter_valid_orders(orders_df).agg(F.max(PURCHASE_TS_COL)).first()[0]


def with_customer(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add the unique customer ID, state and zip prefix to orders; null for unmatched customers."""
    return orders_df.join(customers_df, "customer_id", "left").select(*ORDER_COLUMNS)


def sales(tables: ShopTables, rules: RuleSet = ANALYSIS_RULES) -> DataFrame:
    """Return all valid orders with their customer columns."""
    return with_customer(
        filter_valid_orders(tables["shop_orders"], rules), tables["shop_customers"]
    )


def purchases(tables: ShopTables) -> DataFrame:
    """Return valid orders with a non-null customer and timestamp, as purchase histories require."""
    return sales(tables).filter(
        F.col(CUSTOMER_COL).isNotNull() & F.col(PURCHASE_TS_COL).isNotNull()
    )


def filter_tables_for_batch(tables: ShopTables, batch_df: DataFrame) -> ShopTables:
    """Prefilter the tables for a batch of orders so that join cost scales with the batch size."""
    orders_df = materialize(batch_df, "delivery")
    join_keys = {"shop_customers": "customer_id", "order_items": "order_id"}

    def load_table(name: str) -> DataFrame:
        if name in join_keys:
            return prefilter_by_keys(tables[name], orders_df, join_keys[name])
        return orders_df if name == "shop_orders" else tables[name]

    return ShopTables(load_table)


def with_item_totals(orders_df: DataFrame, tables: ShopTables) -> DataFrame:
    """Add item totals to each order; null for orders without items."""
    return left_join_summaries(
        orders_df, "order_id", order_parts.aggregate_item_totals(tables)
    )


def with_shipments(
    orders_df: DataFrame, tables: ShopTables, rules: RuleSet = ANALYSIS_RULES
) -> DataFrame:
    """Add item totals, main seller state and distance. Requires the customer zip prefix column."""
    geocoded_df = with_zip_coordinates(
        orders_df, "customer_zip_code_prefix", "destination", tables
    )
    shipments_df = left_join_summaries(
        geocoded_df, "order_id", order_parts.summarize_shipments(tables, rules)
    )
    return shipments_df.withColumns(distance_columns()).drop("origins", "destination")


def measured_distances(tables: ShopTables) -> DataFrame:
    """Return the mean distance for orders of any status with a geocoded origin and destination."""
    orders_df = with_customer(tables["shop_orders"], tables["shop_customers"])
    distances_df = with_shipments(orders_df, tables).select(
        "order_id", "n_measured", "distance_km"
    )
    return distances_df.filter(F.col("n_measured") > 0)


def delivery_columns(rules: RuleSet = ANALYSIS_RULES) -> dict[str, Column]:
    """Return columns for delivery time, delay against the estimated date and a late flag."""
    delivered_ts = F.col(DELIVERED_DATE_COL)
    estimated_ts = F.col(ESTIMATED_DELIVERY_COL)
    delay_days = days_between(estimated_ts, delivered_ts, rules.floor_days)
    is_late = delay_days > 0 if rules.grace_day else delivered_ts > estimated_ts
    return {
        "delivery_days": days_between(
            F.col(PURCHASE_TS_COL), delivered_ts, rules.floor_days
        ),
        "delay_days": delay_days,
        "is_late": F.when(delivered_ts.isNotNull(), to_indicator(is_late)),
    }


def with_enrichment(
    orders_df: DataFrame, tables: ShopTables, rules: RuleSet = ANALYSIS_RULES
) -> DataFrame:
    """Add shipment, product, payment, review and delivery columns to orders with customer data."""
    return left_join_summaries(
        with_shipments(orders_df, tables, rules),
        "order_id",
        order_parts.product_summaries(tables, rules),
        order_parts.summarize_payments(tables, rules),
        order_parts.summarize_reviews(tables),
    ).withColumns(delivery_columns(rules))


def with_checkout_features(orders_df: DataFrame) -> DataFrame:
    """Add features known at checkout. Requires the shipment, product and payment summaries."""
    purchase_ts = F.col(PURCHASE_TS_COL)
    return orders_df.withColumns(
        {
            "freight_ratio": safe_divide("freight_value", "order_value"),
            "avg_item_price": safe_divide("price", "n_items"),
            "promised_lead_days": days_between(
                purchase_ts, F.col(ESTIMATED_DELIVERY_COL)
            ),
            "same_state_seller": to_indicator(
                F.col("seller_state") == F.col("customer_state")
            ),
            "purchase_month": F.month(purchase_ts),
            "purchase_dow": F.weekday(purchase_ts),
            "purchase_hour": F.hour(purchase_ts),
            "is_high_season": F.month(purchase_ts)
            .isin(*HIGH_SEASON_MONTHS)
            .cast("int"),
            "customer_region": state_to_region(F.col("customer_state")),
        }
    )


def build_enriched_orders(
    tables: ShopTables, rules: RuleSet = ANALYSIS_RULES
) -> DataFrame:
    """Build one row per valid order with customer, item, payment, review and delivery data."""
    return with_enrichment(sales(tables, rules), tables, rules).select(
        *ENRICHED_COLUMNS
    )


def build_checkout_features(tables: ShopTables) -> DataFrame:
    """Build one row per valid order with the sixteen features known at purchase time."""
    orders_df = left_join_summaries(
        sales(tables),
        "order_id",
        order_parts.summarize_shipments(tables),
        order_parts.product_summaries(tables),
        order_parts.summarize_payments(tables),
    )
    return with_checkout_features(orders_df).select("order_id", *CHECKOUT_FEATURES)
