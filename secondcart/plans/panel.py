"""The modelling panel: one row per first-time buyer, at the first cutoff at or after the purchase.

A customer's order count never decreases, so they can only enter the panel at that cutoff. Their
first two purchases therefore determine membership and label, without building full snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.config import (
    BACKTEST,
    DEFAULT_TIMELINE,
    LABEL_COL,
    CUSTOMER_COL,
    SNAPSHOT_COL,
    TRAIN,
    VALIDATION,
    Features,
    Timeline,
)
from secondcart.functions.dates import (
    ceil_to_cutoff,
    in_label_window,
    midnight,
    days_between,
)
from secondcart.functions.numbers import MONEY_TYPE, zero_if_null
from secondcart.plans import orders
from secondcart.plans.sequences import get_first_orders
from secondcart.plans.snapshots import (
    MASTER_COLUMNS,
    MEAN_FEATURES,
    expand_by_cutoff,
    label_columns,
)
from secondcart.sources.scratch import materialize
from secondcart.sources.tables import ShopTables

LABEL_COLUMNS = (
    CUSTOMER_COL,
    SNAPSHOT_COL,
    "first_order_id",
    "first_purchase_ts",
    LABEL_COL,
    "split",
)
BUYER_COLUMNS = (
    *MASTER_COLUMNS,
    "first_order_id",
    "first_purchase_ts",
    *orders.CHECKOUT_FEATURES,
)

_ENRICHED_FIRST_ORDERS_KEY = "described-first-orders"


def assign_split(snapshot_date: Column, timeline: Timeline) -> Column:
    """Return the out-of-time split for a snapshot date."""
    return (
        F.when(snapshot_date <= F.lit(timeline.train_end), TRAIN)
        .when(snapshot_date <= F.lit(timeline.validation_end), VALIDATION)
        .otherwise(BACKTEST)
    )


def get_cutoffs(
    tables: ShopTables, timeline: Timeline = DEFAULT_TIMELINE
) -> list[date]:
    """Return the timeline's cutoff dates, inferring the last one from the orders if unset."""
    data_end_ts = (
        None if timeline.last_cutoff else orders.data_end(tables["shop_orders"])
    )
    return timeline.cutoffs(data_end_ts)


def assign_first_buyer_snapshots(
    first_orders_df: DataFrame, cutoffs: Sequence[date], timeline: Timeline
) -> DataFrame:
    """Filter first orders to panel members and add the snapshot date, labels and split."""
    entry_cutoff = ceil_to_cutoff(F.col("first_purchase_ts"), timeline.first_cutoff)
    last_cutoff = F.lit(max(cutoffs, default=None)).cast("date")
    snapshots_df = first_orders_df.withColumn(SNAPSHOT_COL, entry_cutoff).filter(
        F.col(SNAPSHOT_COL) <= last_cutoff
    )
    return _as_of_snapshot(snapshots_df, timeline.horizon_days).withColumn(
        "split", assign_split(F.col(SNAPSHOT_COL), timeline)
    )


def build_panel_labels(
    tables: ShopTables, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Build the panel without features, using only the orders and customers tables."""
    return _get_panel_first_orders(tables, timeline).select(*LABEL_COLUMNS)


def build_panel(tables: ShopTables, timeline: Timeline = DEFAULT_TIMELINE) -> DataFrame:
    """Build the panel with all candidate features, the labels and the split."""
    return _select_buyer_columns(
        _with_features(_get_panel_first_orders(tables, timeline), tables), "split"
    )


def get_first_buyers_at_cutoffs(
    tables: ShopTables, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Return customers with exactly one lifetime purchase as of each cutoff, with features."""
    min_cutoff, max_cutoff = (
        midnight(F.lit(agg_fn(cutoffs, default=None))) for agg_fn in (min, max)
    )
    second_ts = F.col("second_purchase_ts")
    is_candidate = (F.col("first_purchase_ts") <= max_cutoff) & (
        second_ts.isNull() | (second_ts > min_cutoff)
    )
    enriched_df = _with_features(_get_first_orders(tables).filter(is_candidate), tables)
    return _select_buyer_columns(
        _as_of_snapshot(expand_by_cutoff(enriched_df, cutoffs), horizon_days)
    )


def precompute_first_order_features(
    tables: ShopTables, features: Features
) -> ShopTables:
    """Return the tables with first-order features materialized, for jobs that reuse them.

    Panels and buyer datasets built from the result need no further joins, and their features are
    limited to ``features`` and ``monetary``.
    """
    enriched_df = _with_features(_get_first_orders(tables), tables)
    required_cols = {*LABEL_COLUMNS, "second_purchase_ts", "monetary", *features.names}
    columns = [name for name in enriched_df.columns if name in required_cols]
    return tables.with_derived(
        _ENRICHED_FIRST_ORDERS_KEY,
        materialize(enriched_df.select(columns), _ENRICHED_FIRST_ORDERS_KEY),
    )


def _get_first_orders(tables: ShopTables) -> DataFrame:
    return tables.derived.get(_ENRICHED_FIRST_ORDERS_KEY) or get_first_orders(
        orders.purchases(tables)
    )


def _get_panel_first_orders(tables: ShopTables, timeline: Timeline) -> DataFrame:
    return assign_first_buyer_snapshots(
        _get_first_orders(tables), get_cutoffs(tables, timeline), timeline
    )


def _select_buyer_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        *[name for name in BUYER_COLUMNS if name in df.columns], *extra_cols
    )


def _as_of_snapshot(first_orders_df: DataFrame, horizon_days: int) -> DataFrame:
    """Keep customers with exactly one purchase at their snapshot and add point-in-time columns."""
    first_ts = F.col("first_purchase_ts")
    second_ts = F.col("second_purchase_ts")
    snapshot_ts = midnight(F.col(SNAPSHOT_COL))
    days_since_purchase = days_between(first_ts, snapshot_ts)
    return (
        first_orders_df.filter(
            (first_ts <= snapshot_ts) & (second_ts.isNull() | (second_ts > snapshot_ts))
        )
        .withColumns(
            {
                "horizon_days": F.lit(horizon_days),
                "frequency": F.lit(1).cast("long"),
                "recency_days": days_since_purchase,
                "tenure_days": days_since_purchase,
            }
        )
        .withColumns(
            label_columns(in_label_window(second_ts, F.col(SNAPSHOT_COL), horizon_days))
        )
    )


def _with_features(first_orders_df: DataFrame, tables: ShopTables) -> DataFrame:
    """Add features unless precomputed. With a single order, customer aggregates equal its values."""
    if _ENRICHED_FIRST_ORDERS_KEY in tables.derived:
        return first_orders_df
    enriched_df = orders.with_checkout_features(
        orders.with_enrichment(first_orders_df, tables)
    )
    return enriched_df.withColumns(
        {
            "monetary": zero_if_null("order_value").cast(MONEY_TYPE),
            "max_installments": F.col("payment_installments"),
            **{
                name: F.col(source_col).cast("double")
                for name, source_col in MEAN_FEATURES.items()
            },
        }
    )
