"""Customer retention metrics: repeat rates, time to reorder and churn by segment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.config import LABEL_COL, CUSTOMER_COL, PURCHASE_TS_COL
from secondcart.functions.dates import in_label_window, month_start
from secondcart.functions.numbers import money_sum, zero_if_null, safe_divide
from secondcart.operators.quantiles import quantile_from_cumulative_counts
from secondcart.operators.reshape import explode_records, global_window
from secondcart.plans.snapshots import aggregate_activity_at_cutoff

HORIZONS = (30, 60, 90, 120, 180)
ACTIVE_WINDOW_DAYS = 180

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
BUYER_SKETCH_BITS = 14


def segment_conditions() -> dict[str, Column]:
    """Return the snapshot filter condition for each customer segment. Segments overlap."""
    is_recurrent = F.col("frequency") >= 2
    is_recent = F.col("recency_days") <= ACTIVE_WINDOW_DAYS
    return {
        "all": F.lit(True),
        "first_time": F.col("frequency") == 1,
        "recurrent": is_recurrent,
        "recent": is_recent,
        "recent_recurrent": is_recent & is_recurrent,
    }


def segment_rates(snapshot: DataFrame) -> DataFrame:
    """Compute size, purchase rate and churn rate per segment, including empty segments."""
    purchased = F.col("purchased_next_h") == 1
    segment_structs = [
        F.struct(
            F.lit(name).alias("segment"),
            F.count_if(in_segment).alias("n_persons"),
            F.count_if(in_segment & purchased).alias("n_purchased"),
        )
        for name, in_segment in segment_conditions().items()
    ]
    rate = safe_divide("n_purchased", "n_persons")
    return (
        snapshot.agg(F.array(*segment_structs).alias("lines"))
        .select(F.inline("lines"))
        .withColumns({"purchase_rate": rate, "churn_rate": 1 - rate})
    )


def churn_per_horizon(
    purchases: DataFrame, cutoff: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the churn rate for each horizon from a single snapshot at ``cutoff``."""

    def count_churned(days: int) -> Column:
        is_retained = in_label_window(F.col("next_purchase_ts"), cutoff, days)
        return F.count_if(~is_retained).alias(f"churned_{days}")

    snapshot = aggregate_activity_at_cutoff(purchases, cutoff, max(horizons))
    counts = snapshot.agg(F.count("*").alias("n"), *map(count_churned, horizons))
    records = [
        {
            "horizon_days": days,
            "n_active": F.col("n"),
            "n_churned": F.col(f"churned_{days}"),
        }
        for days in horizons
    ]
    return explode_records(counts, records).withColumn(
        "churn_rate", safe_divide("n_churned", "n_active")
    )


def summarize_reorder_gaps(
    first_orders: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute repeat buyers' median days to second order and the share within each horizon.

    Gaps are whole days, so the date range bounds their cardinality and a global window is safe.
    """
    gap = F.col("days_to_second")
    count = F.col("count")
    gap_counts = first_orders.filter(gap.isNotNull()).groupBy(gap).count()
    cumulative_counts = gap_counts.withColumns(
        {
            "seen": F.sum(count).over(global_window().orderBy(gap)),
            "total": F.sum(count).over(global_window()),
        }
    )
    summary = cumulative_counts.agg(
        F.sum(count).alias("n"),
        quantile_from_cumulative_counts(
            gap.cast("double"), F.col("seen"), F.col("total"), 0.5
        ).alias("median"),
        *[
            F.sum(F.when(gap <= days, count)).alias(f"within_{days}")
            for days in horizons
        ],
    )
    return explode_records(
        summary,
        [
            {
                "horizon_days": days,
                "n_repeaters": zero_if_null("n"),
                "median_gap_days": F.col("median"),
                "n_within": zero_if_null(f"within_{days}"),
                "share_within": safe_divide(zero_if_null(f"within_{days}"), "n"),
            }
            for days in horizons
        ],
    )


def repeat_rates(labelled: DataFrame, *groups: str | Column) -> DataFrame:
    """Compute the customer count, repeat buyer count and repeat rate per group."""
    return labelled.groupBy(*groups).agg(
        F.count("*").alias("n_persons"),
        F.sum(LABEL_COL).alias("n_repeat"),
        F.avg(LABEL_COL).alias("repeat_rate"),
    )


def revenue_by_loyalty(orders: DataFrame) -> DataFrame:
    """Aggregate customers, orders and item revenue for ``repeat`` and ``single`` buyers.

    Orders with a null customer ID are assigned to ``single``.
    """
    customers = orders.groupBy(CUSTOMER_COL).agg(
        F.count("*").alias("n"), F.sum("price").alias("spend")
    )
    is_repeat = F.col(CUSTOMER_COL).isNotNull() & (F.col("n") > 1)
    return (
        customers.groupBy(
            F.when(is_repeat, "repeat").otherwise("single").alias("segment")
        )
        .agg(
            F.count(CUSTOMER_COL).alias("n_persons"),
            F.sum("n").alias("n_orders"),
            money_sum("spend").alias("revenue"),
        )
        .withColumn(
            "revenue_share",
            safe_divide("revenue", F.sum("revenue").over(global_window())),
        )
    )


def estimate_distinct_buyers(purchases: DataFrame) -> DataFrame:
    """Count orders per month and estimate monthly and cumulative distinct buyers.

    Builds one HyperLogLog sketch per month; a running union gives the cumulative count.
    """
    monthly = purchases.groupBy(
        month_start(F.col(PURCHASE_TS_COL)).alias("order_month")
    ).agg(
        F.count("*").alias("n_orders"),
        F.hll_sketch_agg(CUSTOMER_COL, BUYER_SKETCH_BITS).alias("buyers"),
    )
    cumulative_sketch = F.hll_union_agg("buyers").over(
        global_window().orderBy("order_month")
    )
    return monthly.select(
        "order_month",
        "n_orders",
        F.hll_sketch_estimate("buyers").alias("n_buyers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_buyers_to_date"),
    )
