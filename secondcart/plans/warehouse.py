"""SQL views and a table function built with the warehouse rule set."""

from __future__ import annotations

from pyspark.sql import SparkSession

from secondcart.config import HORIZON_DAYS, WAREHOUSE_RULES
from secondcart.plans import order_parts, orders
from secondcart.sources.tables import ShopTables

ENRICHED_VIEW = "order_enrichment"
SNAPSHOT_FUNCTION = "customer_snapshot"

# The view is scanned once. Grouping sets give each customer one totals row plus one row per state,
# category and payment type, from which the second aggregation selects the modes. Orders with a null
# customer ID are grouped into one row, with null modes and purchased_next_h = 0.
CREATE_SNAPSHOT_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {SNAPSHOT_FUNCTION}(
    cutoff DATE, horizon INT DEFAULT {HORIZON_DAYS}
)
RETURNS TABLE
COMMENT 'Customer features up to the midnight that starts cutoff, and labels from the days after'
RETURN
WITH aged AS (
    SELECT *, CAST(cutoff AS TIMESTAMP_NTZ) - order_purchase_timestamp AS age
    FROM {ENRICHED_VIEW}
    WHERE order_purchase_timestamp <= CAST(date_add(cutoff, horizon) AS TIMESTAMP_NTZ)
),
tallies AS (
    SELECT
        customer_unique_id, is_past, customer_state, top_category, payment_type,
        is_past AND grouping(customer_state) + grouping(top_category) + grouping(payment_type) = 3
            AS is_total,
        is_past AND customer_unique_id IS NOT NULL AS may_vote,
        count(*) AS n_orders,
        extract(DAY FROM min(age)) AS recency_days,
        extract(DAY FROM max(age)) AS tenure_days,
        CAST(sum(order_value) AS DECIMAL(18, 2)) AS monetary,
        max(payment_installments) AS installments,
        avg(n_items) AS items,
        avg(double(order_value)) AS order_value,
        avg(double(freight_value)) AS freight,
        avg(review_score) AS review,
        avg(delay_days) AS delay,
        avg(is_late) AS late,
        avg(distance_km) AS distance
    FROM (SELECT *, age >= INTERVAL 0 SECONDS AS is_past FROM aged)
    GROUP BY
        customer_unique_id, is_past,
        GROUPING SETS ((), (customer_state), (top_category), (payment_type))
),
persons AS (
    SELECT
        customer_unique_id,
        max(recency_days) FILTER (WHERE is_total) AS recency_days,
        max(n_orders) FILTER (WHERE is_total) AS frequency,
        max(monetary) FILTER (WHERE is_total) AS monetary,
        max(tenure_days) FILTER (WHERE is_total) AS tenure_days,
        max(items) FILTER (WHERE is_total) AS avg_items,
        max(order_value) FILTER (WHERE is_total) AS avg_order_value,
        max(freight) FILTER (WHERE is_total) AS avg_freight_value,
        max(installments) FILTER (WHERE is_total) AS max_installments,
        max_by(customer_state, (n_orders, customer_state))
            FILTER (WHERE may_vote AND customer_state IS NOT NULL) AS customer_state,
        max_by(top_category, (n_orders, top_category))
            FILTER (WHERE may_vote AND top_category IS NOT NULL) AS top_category,
        max_by(payment_type, (n_orders, payment_type))
            FILTER (WHERE may_vote AND payment_type IS NOT NULL) AS payment_type,
        max(review) FILTER (WHERE is_total) AS avg_review_score,
        max(delay) FILTER (WHERE is_total) AS avg_delay_days,
        max(late) FILTER (WHERE is_total) AS pct_late_deliveries,
        max(distance) FILTER (WHERE is_total) AS avg_distance_km,
        int(customer_unique_id IS NOT NULL AND bool_or(NOT is_past)) AS purchased_next_h
    FROM tallies
    GROUP BY customer_unique_id
)
SELECT
    cutoff AS snapshot_date,
    horizon AS horizon_days,
    *,
    1 - purchased_next_h AS is_churn,
    CASE WHEN frequency = 1 THEN purchased_next_h END AS is_repeat
FROM persons
WHERE frequency > 0
"""


def register_views(spark: SparkSession, tables: ShopTables) -> None:
    """Register the five per-order views, the enriched orders view and the snapshot function.

    Existing definitions with the same names are replaced.
    """
    views = {
        "order_item_totals": order_parts.aggregate_item_totals(tables, WAREHOUSE_RULES),
        "order_top_category": order_parts.get_top_categories(tables, WAREHOUSE_RULES),
        "order_payment_summary": order_parts.summarize_payments(
            tables, WAREHOUSE_RULES
        ),
        "order_review_score": order_parts.summarize_reviews(tables),
        "order_distance": orders.measured_distances(tables),
        ENRICHED_VIEW: orders.build_enriched_orders(tables, WAREHOUSE_RULES),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(CREATE_SNAPSHOT_FUNCTION)
