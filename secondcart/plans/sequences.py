"""Per-customer purchase sequences, ordered by timestamp with order ID as the tiebreaker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from secondcart.config import HORIZON_DAYS, LABEL_COL, CUSTOMER_COL, PURCHASE_TS_COL
from secondcart.functions.dates import timestamp_literal, add_days, days_between
from secondcart.functions.numbers import to_indicator
from secondcart.operators.ordering import running_sums
from secondcart.operators.reshape import explode_records
from secondcart.plans import orders
from secondcart.sources.scratch import materialize
from secondcart.sources.stored import KeyedTable
from secondcart.sources.tables import ShopTables


def _purchase_history_window() -> WindowSpec:
    return Window.partitionBy(CUSTOMER_COL).orderBy(PURCHASE_TS_COL, "order_id")


def get_first_two_purchases(purchases: DataFrame) -> DataFrame:
    """Return each customer's first two purchases, numbered by ``order_rank``.

    Spark also applies the rank limit before the shuffle, so each task emits at most two rows per
    customer, regardless of how many orders that customer has.
    """
    ranked = purchases.withColumn(
        "order_rank", F.row_number().over(_purchase_history_window())
    )
    return ranked.filter(F.col("order_rank") <= 2)


def get_first_orders(purchases: DataFrame) -> DataFrame:
    """Return each customer's first order with the second order's ID, timestamp and gap in days."""
    history_window = _purchase_history_window()
    second_purchase_ts = F.lead(PURCHASE_TS_COL).over(history_window)
    return (
        get_first_two_purchases(purchases)
        .withColumns(
            {
                "first_order_id": F.col("order_id"),
                "first_purchase_ts": F.col(PURCHASE_TS_COL),
                "second_order_id": F.lead("order_id").over(history_window),
                "second_purchase_ts": second_purchase_ts,
            }
        )
        .filter(F.col("order_rank") == 1)
        .drop("order_rank")
        .withColumn(
            "days_to_second",
            days_between(F.col(PURCHASE_TS_COL), F.col("second_purchase_ts")),
        )
    )


def upsert_first_orders(table: KeyedTable, purchases: DataFrame) -> None:
    """Upsert new purchases into the table of each customer's first two orders.

    The upsert is idempotent and does not depend on the order in which batches arrive.
    """
    candidates = purchases.select(CUSTOMER_COL, "order_id", PURCHASE_TS_COL)
    if table.exists():
        incoming = materialize(
            get_first_two_purchases(candidates).drop("order_rank"), "arrivals"
        )
        order_records = [
            {
                CUSTOMER_COL: F.col(CUSTOMER_COL),
                "order_id": F.col(f"{prefix}_order_id"),
                PURCHASE_TS_COL: F.col(f"{prefix}_purchase_ts"),
            }
            for prefix in ("first", "second")
        ]
        matched = table.read_around(incoming).join(incoming, CUSTOMER_COL, "left_semi")
        existing = explode_records(matched, order_records).dropna()
        # At most four rows per customer, so deduplication and ranking can share one shuffle.
        candidates = incoming.unionByName(existing).repartition(CUSTOMER_COL).distinct()
    table.upsert(get_first_orders(candidates).drop("order_id", PURCHASE_TS_COL))


def build_order_sequence(purchases: DataFrame) -> DataFrame:
    """Return each purchase with its per-customer rank and the days since the previous purchase."""
    ranked = running_sums(
        purchases.select("order_id", CUSTOMER_COL, PURCHASE_TS_COL),
        groups=[CUSTOMER_COL],
        order=[PURCHASE_TS_COL, "order_id"],
        sums={"order_rank": F.lit(1)},
        lag=PURCHASE_TS_COL,
    )
    gap_days = days_between(
        F.col(f"previous_{PURCHASE_TS_COL}"), F.col(PURCHASE_TS_COL)
    )
    return ranked.select(
        "order_id",
        CUSTOMER_COL,
        PURCHASE_TS_COL,
        "order_rank",
        gap_days.alias("days_since_previous"),
    )


def label_first_orders(
    tables: ShopTables, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Label first orders that have a complete label window by whether a second order fell within it.

    The window starts at the first purchase. This label is for exploratory analysis; models train on
    the label whose window starts at a month-end cutoff.
    """
    latest_observable = add_days(
        timestamp_literal(orders.data_end(tables["shop_orders"])), -horizon_days
    )
    return (
        get_first_orders(orders.purchases(tables))
        .filter(F.col("first_purchase_ts") <= latest_observable)
        .select(
            CUSTOMER_COL,
            "first_order_id",
            "first_purchase_ts",
            "days_to_second",
            to_indicator(F.col("days_to_second") <= horizon_days).alias(LABEL_COL),
        )
    )
