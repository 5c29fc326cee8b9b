"""Entry points for the exploratory reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.config import HORIZON_DAYS, PURCHASE_TS_COL, REPORT_CUTOFF, SNAPSHOT_COL
from secondcart.exploration import distributions, retention
from secondcart.functions.dates import month_start
from secondcart.functions.numbers import clip_lower, at_most, money_sum, safe_divide
from secondcart.operators.joins import left_join_summaries
from secondcart.operators.quantiles import MEDIAN, exact_quantiles
from secondcart.operators.reshape import melt, union_by_name, global_window
from secondcart.plans import order_parts, orders
from secondcart.plans.published import load_or_build_labels
from secondcart.plans.sequences import get_first_orders, label_first_orders
from secondcart.plans.snapshots import aggregate_activity_at_cutoff
from secondcart.sources.scratch import materialize
from secondcart.sources.tables import ShopTables

# Values are capped at these limits so that a long tail does not distort the chart scale.
TAIL_LIMITS = {
    "delivery_days": 60,
    "days_to_second": 400,
    "n_items": 6,
    "payment_installments": 12,
    "frequency": 6,
}

# Number of top values to report per dimension; None means no limit.
TOP_VALUE_LIMITS = {"customer_state": 10, "top_category": 12, "payment_type": None}


def rfm_summary(
    spark: SparkSession, data_dir: str, *, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Summarize recency, frequency, spend and tenure across the customer base at a cutoff."""
    customers = _spending_at(_sales_with_totals(ShopTables.at(spark, data_dir)), cutoff)
    features = ("recency_days", "frequency", "monetary", "tenure_days")
    return distributions.describe(customers, features)


def value_histograms(
    spark: SparkSession, data_dir: str, *, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Compute histograms of recency, spend, order value, delivery time and days to second order."""
    tables = ShopTables.at(spark, data_dir)
    customer_measures = {
        "recency_days": F.col("recency_days"),
        "log_monetary": _log_money("monetary"),
    }
    order_measures = {
        "log_order_value": _log_money("order_value"),
        **_capped_columns("delivery_days"),
    }
    sources = (
        (_spending_at(_sales_with_totals(tables), cutoff), customer_measures),
        (_orders_with_totals(tables), order_measures),
        (get_first_orders(orders.purchases(tables)), _capped_columns("days_to_second")),
    )
    return distributions.compute_histograms(
        union_by_name(melt(*source, "measure") for source in sources)
    )


def capped_counts(
    spark: SparkSession, data_dir: str, *, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Count orders by items, installments and review score, and customers by order count."""
    tables = ShopTables.at(spark, data_dir)
    sales = left_join_summaries(
        _orders_with_totals(tables),
        "order_id",
        order_parts.summarize_payments(tables),
        order_parts.summarize_reviews(tables),
    )
    order_measures = {
        **_capped_columns("n_items", "payment_installments"),
        "review_score": F.bround("review_score").cast("int"),
    }
    customers = aggregate_activity_at_cutoff(orders.purchases(tables), cutoff)
    sources = ((sales, order_measures), (customers, _capped_columns("frequency")))
    return distributions.value_counts(
        union_by_name(melt(*source, "measure") for source in sources)
    )


def order_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median order value, the median delivery time and the share of late deliveries."""
    measures = _order_measures()
    order_totals = _orders_with_totals(ShopTables.at(spark, data_dir))
    sales = materialize(order_totals.select(*measures, "is_late"), "sales")
    quantiles = exact_quantiles(melt(sales, measures, "measure"), ["measure"], MEDIAN)
    medians = {row.measure: row.median for row in quantiles.collect()}
    return sales.agg(
        F.count("*").alias("n_orders"),
        *[
            F.lit(medians.get(name)).cast("double").alias(f"median_{name}")
            for name in measures
        ],
        F.avg("is_late").alias("late_share"),
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue by month."""
    by_month = _orders_with_month(ShopTables.at(spark, data_dir)).groupBy("order_month")
    return by_month.agg(
        F.count("*").alias("n_orders"), money_sum("order_value").alias("revenue")
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's quartiles of order value and delivery time, for monitoring."""
    sales = _orders_with_month(ShopTables.at(spark, data_dir))
    values = melt(sales, _order_measures(), "measure", keep=["order_month"])
    return distributions.estimate_quartiles(values, ["order_month", "measure"])


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyer counts."""
    return retention.estimate_distinct_buyers(
        orders.purchases(ShopTables.at(spark, data_dir))
    )


def leading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top customer states, categories and payment methods by order count."""
    tables = ShopTables.at(spark, data_dir)
    summaries = order_parts.get_top_categories(tables), order_parts.summarize_payments(
        tables
    )
    return distributions.get_top_values(
        left_join_summaries(orders.sales(tables), "order_id", *summaries),
        TOP_VALUE_LIMITS,
    )


def repeat_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of revenue from repeat customers, excluding freight."""
    return retention.revenue_by_loyalty(
        _sales_with_totals(ShopTables.at(spark, data_dir))
    )


def reorder_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repeat buyers' time to second order, to support the choice of horizon."""
    return retention.summarize_reorder_gaps(
        get_first_orders(orders.purchases(ShopTables.at(spark, data_dir)))
    )


def churn_by_horizon(
    spark: SparkSession, data_dir: str, *, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Compare churn rates across horizon lengths at a single cutoff."""
    return retention.churn_per_horizon(
        orders.purchases(ShopTables.at(spark, data_dir)), cutoff
    )


def segment_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = REPORT_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compare churn across customer segments to help select the modelling population."""
    purchases = orders.purchases(ShopTables.at(spark, data_dir))
    return retention.segment_rates(
        aggregate_activity_at_cutoff(purchases, cutoff, horizon_days)
    )


def cohort_repeat_rate(
    spark: SparkSession, data_dir: str, *, min_persons: int = 200
) -> DataFrame:
    """Compute repeat rates by monthly acquisition cohort, flagging those large enough to report."""
    labelled = label_first_orders(ShopTables.at(spark, data_dir))
    cohort = month_start(F.col("first_purchase_ts")).alias("cohort_month")
    overall_rate = safe_divide(
        *[F.sum(name).over(global_window()) for name in ("n_repeat", "n_persons")]
    )
    return retention.repeat_rates(labelled, cohort).withColumns(
        {"is_reported": F.col("n_persons") >= min_persons, "overall_rate": overall_rate}
    )


def category_repeat_rate(
    spark: SparkSession, data_dir: str, *, min_persons: int = 800, n_best: int = 12
) -> DataFrame:
    """Compute repeat rates by first-order category and rank the top categories."""
    tables = ShopTables.at(spark, data_dir)
    first_orders = label_first_orders(tables).withColumnRenamed(
        "first_order_id", "order_id"
    )
    categorized = first_orders.join(order_parts.get_top_categories(tables), "order_id")
    below_min_size = F.col("n_persons") < min_persons
    rank_window = global_window().orderBy(
        below_min_size, F.desc("repeat_rate"), "top_category"
    )
    rank = F.row_number().over(rank_window)
    rates = retention.repeat_rates(categorized, "top_category")
    return rates.withColumn(
        "best_rank", F.when(~below_min_size & (rank <= n_best), rank)
    )


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the size and repeat rate of the modelling population across snapshots."""
    labels = load_or_build_labels(ShopTables.at(spark, data_dir))
    rates = retention.repeat_rates(labels, SNAPSHOT_COL, "split")
    return rates.withColumnRenamed("n_repeat", "n_positive")


def _orders_with_totals(tables: ShopTables) -> DataFrame:
    valid_orders = orders.filter_valid_orders(tables["shop_orders"]).withColumns(
        orders.delivery_columns()
    )
    return orders.with_item_totals(valid_orders, tables)


def _orders_with_month(tables: ShopTables) -> DataFrame:
    dated_orders = _orders_with_totals(tables).filter(
        F.col(PURCHASE_TS_COL).isNotNull()
    )
    return dated_orders.withColumn("order_month", month_start(F.col(PURCHASE_TS_COL)))


def _sales_with_totals(tables: ShopTables) -> DataFrame:
    return orders.with_item_totals(orders.sales(tables), tables)


def _spending_at(sales_with_totals: DataFrame, cutoff: date) -> DataFrame:
    return aggregate_activity_at_cutoff(
        sales_with_totals, cutoff, monetary=money_sum("order_value")
    )


def _order_measures() -> dict[str, Column]:
    return {
        name: F.col(name).cast("double") for name in ("order_value", "delivery_days")
    }


def _capped_columns(*names: str) -> dict[str, Column]:
    return {name: at_most(name, TAIL_LIMITS[name]).cast("int") for name in names}


def _log_money(name: str) -> Column:
    return F.log10(clip_lower(name, 1))
