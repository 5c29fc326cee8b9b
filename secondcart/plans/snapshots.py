"""Point-in-time customer snapshots: features as of a cutoff, labels from the horizon after it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.config import (
    HORIZON_DAYS,
    LABEL_COL,
    CUSTOMER_COL,
    PURCHASE_TS_COL,
    SNAPSHOT_COL,
)
from secondcart.functions.dates import (
    ceil_to_cutoff,
    in_label_window,
    midnight,
    add_days,
    days_between,
)
from secondcart.functions.numbers import MONEY_TYPE, to_indicator, money_sum
from secondcart.operators.grouping import most_frequent
from secondcart.operators.joins import left_join_summaries

# Maps each customer feature to the enriched order column it averages.
MEAN_FEATURES = {
    "avg_items": "n_items",
    "avg_order_value": "order_value",
    "avg_freight_value": "freight_value",
    "avg_review_score": "review_score",
    "avg_delay_days": "delay_days",
    "pct_late_deliveries": "is_late",
    "avg_distance_km": "distance_km",
}

# Customer features computed as the mode of the column with the same name.
MODE_FEATURES = ("customer_state", "top_category", "payment_type")

MASTER_COLUMNS = (
    SNAPSHOT_COL,
    "horizon_days",
    CUSTOMER_COL,
    "recency_days",
    "frequency",
    "monetary",
    "tenure_days",
    "avg_items",
    "avg_order_value",
    "avg_freight_value",
    "max_installments",
    *MODE_FEATURES,
    "avg_review_score",
    "avg_delay_days",
    "pct_late_deliveries",
    "avg_distance_km",
    "purchased_next_h",
    "is_churn",
    LABEL_COL,
)


def label_columns(purchased_again: Column) -> dict[str, Column]:
    """Return the three label expressions. ``is_repeat`` is defined for first-time buyers only."""
    purchased = to_indicator(purchased_again)
    return {
        "purchased_next_h": purchased,
        "is_churn": 1 - purchased,
        LABEL_COL: F.when(F.col("frequency") == 1, purchased),
    }


def aggregate_activity_at_cutoff(
    purchases: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute recency, frequency, tenure and labels for customers with a purchase by ``cutoff``.

    Features and labels share one aggregation. ``next_purchase_ts`` is the first purchase in the
    label window. ``extra_aggs`` adds named aggregates, computed only over orders up to the cutoff.
    """
    cutoff_ts = midnight(cutoff)
    purchase_ts = F.col(PURCHASE_TS_COL)
    is_past = purchase_ts <= cutoff_ts
    filtered = purchases.filter(
        F.col(CUSTOMER_COL).isNotNull()
        & (purchase_ts <= add_days(cutoff_ts, horizon_days))
    )
    masked = filtered.select(
        CUSTOMER_COL,
        F.when(~is_past, purchase_ts).alias("next_purchase_ts"),
        *[
            F.when(is_past, F.col(name)).alias(name)
            for name in filtered.drop(CUSTOMER_COL).columns
        ],
    )
    return (
        masked.groupBy(CUSTOMER_COL)
        .agg(
            days_between(F.max(purchase_ts), cutoff_ts).alias("recency_days"),
            F.count(purchase_ts).alias("frequency"),
            days_between(F.min(purchase_ts), cutoff_ts).alias("tenure_days"),
            F.min("next_purchase_ts").alias("next_purchase_ts"),
            *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
        )
        .filter(F.col("frequency") > 0)
        .withColumns(label_columns(F.col("next_purchase_ts").isNotNull()))
    )


def build_master_table(
    enriched_orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build the customer master table as of ``cutoff``.

    ``enriched_orders`` is scanned twice, so it should be materialized first.
    """
    metrics = aggregate_activity_at_cutoff(
        enriched_orders,
        cutoff,
        horizon_days,
        monetary=money_sum("order_value"),
        max_installments=F.max("payment_installments"),
        **{
            name: F.avg(F.col(source).cast("double"))
            for name, source in MEAN_FEATURES.items()
        },
    )
    past_orders = enriched_orders.filter(F.col(PURCHASE_TS_COL) <= midnight(cutoff))
    modes = most_frequent(past_orders, CUSTOMER_COL, MODE_FEATURES, ties_to_last=True)
    return (
        left_join_summaries(metrics, CUSTOMER_COL, modes)
        .withColumns({SNAPSHOT_COL: F.lit(cutoff), "horizon_days": F.lit(horizon_days)})
        .select(*MASTER_COLUMNS)
    )


def snapshot_history(
    purchases: DataFrame, cutoffs: Sequence[date], horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each customer's recency, frequency, spend and labels at the given month-end cutoffs.

    Orders are scanned once regardless of the number of cutoffs. They are pre-aggregated to one row
    per customer and month, which bounds each window partition by the number of months. Each monthly
    row then applies to all cutoffs until the customer's next purchase.
    """
    month = ceil_to_cutoff(F.col(PURCHASE_TS_COL), min(cutoffs, default=date.max))
    monthly_totals = purchases.groupBy(CUSTOMER_COL, month.alias("month")).agg(
        F.count("*").alias("n_orders"),
        money_sum("order_value").alias("spend"),
        F.min(PURCHASE_TS_COL).alias("earliest"),
        F.max(PURCHASE_TS_COL).alias("latest"),
    )
    history_window = Window.partitionBy(CUSTOMER_COL).orderBy("month")
    running_totals = monthly_totals.withColumns(
        {
            "frequency": F.sum("n_orders").over(history_window),
            "monetary": F.sum("spend").over(history_window).cast(MONEY_TYPE),
            "first": F.min("earliest").over(history_window),
            "next": F.lead("earliest").over(history_window),
        }
    )
    cutoff_ts = midnight(F.col(SNAPSHOT_COL))
    next_ts = F.col("next")
    labels = label_columns(in_label_window(next_ts, F.col(SNAPSHOT_COL), horizon_days))
    return (
        expand_by_cutoff(running_totals, cutoffs)
        .filter(
            (F.col("month") <= F.col(SNAPSHOT_COL))
            & (next_ts.isNull() | (next_ts > cutoff_ts))
        )
        .select(
            SNAPSHOT_COL,
            CUSTOMER_COL,
            "frequency",
            days_between(F.col("latest"), cutoff_ts).alias("recency_days"),
            days_between(F.col("first"), cutoff_ts).alias("tenure_days"),
            "monetary",
            *[label.alias(name) for name, label in labels.items()],
        )
    )


def expand_by_cutoff(df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Explode each row into one row per cutoff, with the cutoff in ``snapshot_date``."""
    return df.withColumn(
        SNAPSHOT_COL, F.explode(F.lit(list(cutoffs)).cast("array<date>"))
    )
