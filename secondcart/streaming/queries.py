"""Entry points for the streaming jobs.

Each job reads one table in the data folder as a stream and the others as static tables, processes
all available files, and stops. If ``store`` is set, the next run resumes from its checkpoint and
rereads the static tables. An order's customer and items must arrive no later than the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secondcart.config import CUSTOMER_COL
from secondcart.sources.stored import Store
from secondcart.sources.tables import ShopTables
from secondcart.streaming import sinks
from secondcart.streaming.feeds import (
    MAX_BATCH_BYTES,
    run_available_now,
    read_table_stream,
)


def stream_state_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    store: str | None = None,
) -> DataFrame:
    """Incrementally update monthly order counts and revenue per customer state."""
    tables = ShopTables.at(spark, data_dir)
    target = Store(spark, store)
    return _run_sink(
        sinks.StateTrend(tables, target), data_dir, target, max_batch_bytes
    )


def stream_customer_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    store: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's first and last purchase, order count and spend."""
    tables = ShopTables.at(spark, data_dir)
    target = Store(spark, store)
    return _run_sink(
        sinks.CustomerActivity(tables, target), data_dir, target, max_batch_bytes
    )


def stream_second_purchase(
    spark: SparkSession,
    data_dir: str,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    store: str | None = None,
) -> DataFrame:
    """Detect each customer's second purchase on arrival, so campaigns can stop targeting them."""
    tables = ShopTables.at(spark, data_dir)
    target = Store(spark, store)
    return _run_sink(
        sinks.SecondPurchases(tables, target), data_dir, target, max_batch_bytes
    )


def stream_item_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    store: str | None = None,
) -> DataFrame:
    """Enforce foreign keys on incoming order items: store valid rows and quarantine the rest."""
    tables = ShopTables.at(spark, data_dir)
    target = Store(spark, store)
    items_df = _run_sink(
        sinks.ItemValidation(tables, target), data_dir, target, max_batch_bytes
    )
    return items_df.drop("shipping_limit_date", "price", "freight_value")


def _run_sink(
    sink: sinks.Sink, data_dir: str, store: Store, max_batch_bytes: int
) -> DataFrame:
    stream_df = read_table_stream(store.spark, data_dir, sink.source, max_batch_bytes)
    run_available_now(sink.writer(stream_df), store, sink.name)
    return sink.read()
