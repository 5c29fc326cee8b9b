"""Streaming sinks that define each job's transformations and output tables.

Every sink handles a replayed micro-batch idempotently, giving exactly-once results across
restarts. No watermarks are used, so late-arriving orders are never dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from secondcart.config import HORIZON_DAYS, CUSTOMER_COL, PURCHASE_TS_COL
from secondcart.functions.dates import month_start
from secondcart.functions.numbers import money_sum
from secondcart.modeling.models import PropensityModel
from secondcart.operators.joins import flag_orphan_keys, prefilter_by_keys
from secondcart.plans import orders
from secondcart.plans.sequences import upsert_first_orders
from secondcart.scoring.rankings import with_decision
from secondcart.sources.scratch import checkpoint_reliably, materialize
from secondcart.sources.stored import Store
from secondcart.sources.tables import ShopTables

UNKNOWN_STATE = "missing"

# Foreign key checks that can quarantine an item: (flag column, key column, parent table).
ITEM_CHECKS = (
    ("missing_order", "order_id", "shop_orders"),
    ("missing_product", "product_id", "products"),
    ("missing_seller", "seller_id", "sellers"),
)


class Sink(ABC):
    """Base class for a stored output ``name`` updated from a stream of the ``source`` table."""

    name: ClassVar[str]
    source: ClassVar[str]

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a configured writer for ``stream_df`` without starting the query."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""


class OrderTotals(Sink, ABC):
    """Running order aggregates by ``keys``. Each batch updates only the keys it contains."""

    source = "shop_orders"
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, tables: ShopTables, store: Store) -> None:
        self._tables = tables
        self._table = store.keyed_table(self.name, *self.keys)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.add)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the stored totals, unless it is a replay of the last batch."""
        orders_df = self._per_order(
            orders.filter_tables_for_batch(self._tables, batch_df)
        )
        totals_df = orders_df.groupBy(*self.keys).agg(*self._totals())
        if self._table.exists():
            new_df = materialize(totals_df.withColumn("touched", F.lit(True)), "totals")
            union_df = new_df.unionByName(
                self._table.read_around(new_df), allowMissingColumns=True
            )
            in_batch = F.max("touched").alias("touched")
            merged_df = union_df.groupBy(*self.keys).agg(*self._totals(), in_batch)
            totals_df = merged_df.filter("touched").drop("touched")
        self._table.upsert(totals_df, origin=f"batch {batch_id}")

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _per_order(self, tables: ShopTables) -> DataFrame:
        """Return one row per qualifying order, with its grouping keys and measures."""

    @abstractmethod
    def _totals(self) -> list[Column]:
        """Return the aggregate expressions that merge partial totals."""


class StateTrend(OrderTotals):
    """Order count and revenue per month and customer state."""

    name, keys = "state_trend", ("order_month", "customer_state")

    def _per_order(self, tables: ShopTables) -> DataFrame:
        sales_df = orders.sales(tables).filter(F.col(PURCHASE_TS_COL).isNotNull())
        return orders.with_item_totals(sales_df, tables).select(
            month_start(F.col(PURCHASE_TS_COL)).alias("order_month"),
            F.coalesce("customer_state", F.lit(UNKNOWN_STATE)).alias("customer_state"),
            F.lit(1).alias("n_orders"),
            F.col("order_value").alias("revenue"),
        )

    def _totals(self) -> list[Column]:
        return [
            F.sum("n_orders").alias("n_orders"),
            money_sum("revenue").alias("revenue"),
        ]


class CustomerActivity(OrderTotals):
    """Each customer's first and last purchase, order count and spend."""

    name, keys = "customer_activity", (CUSTOMER_COL,)

    def _per_order(self, tables: ShopTables) -> DataFrame:
        return orders.with_item_totals(orders.purchases(tables), tables).select(
            CUSTOMER_COL,
            F.col(PURCHASE_TS_COL).alias("first_purchase_ts"),
            F.col(PURCHASE_TS_COL).alias("last_purchase_ts"),
            F.lit(1).alias("frequency"),
            F.col("order_value").alias("monetary"),
        )

    def _totals(self) -> list[Column]:
        return [
            F.min("first_purchase_ts").alias("first_purchase_ts"),
            F.max("last_purchase_ts").alias("last_purchase_ts"),
            F.sum("frequency").alias("frequency"),
            money_sum("monetary").alias("monetary"),
            (F.sum("frequency") == 1).alias("is_first_time"),
        ]


class SecondPurchases(Sink):
    """Customers with a second purchase. A late-arriving earlier order updates the customer's row.

    State is kept in a stored table of each customer's two earliest orders. Unlike per-key state in
    Python, this allows a customer's orders to be reduced before the shuffle.
    """

    name, source = "second_purchases", "shop_orders"

    def __init__(
        self, tables: ShopTables, store: Store, horizon_days: int = HORIZON_DAYS
    ) -> None:
        self._tables = tables
        self._horizon_days = horizon_days
        self._table = store.keyed_table(self.name, CUSTOMER_COL)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            purchases_df = orders.purchases(
                orders.filter_tables_for_batch(self._tables, batch_df)
            )
            upsert_first_orders(self._table, purchases_df)

        return stream_df.writeStream.foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        converted_df = self._table.read().filter(F.col("second_order_id").isNotNull())
        within_horizon = F.col("days_to_second") <= self._horizon_days
        return converted_df.drop("first_purchase_ts").withColumn(
            "within_horizon", within_horizon
        )


class ItemValidation(Sink):
    """Accept order items whose order, product and seller exist, and quarantine the rest."""

    name, source = "item_validation", "order_items"

    def __init__(self, tables: ShopTables, store: Store) -> None:
        self._tables = tables
        self.accepted = store.table("accepted_items")
        self.quarantined = store.table("quarantined_items")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.route)

    def route(self, items_df: DataFrame, batch_id: int) -> None:
        """Flag a batch's orphan keys and append each item to the accepted or quarantine table."""
        items_df = batch_df = materialize(items_df, "delivery")
        for flag, column, parent in ITEM_CHECKS:
            parent_df = prefilter_by_keys(self._tables[parent], batch_df, column)
            items_df = flag_orphan_keys(items_df, parent_df, column, flag)
        is_valid = ~F.greatest(*[flag for flag, _, _ in ITEM_CHECKS])
        # Checkpoint instead of caching so that the last join can still split skewed seller keys.
        flagged_df = checkpoint_reliably(items_df.withColumn("accepted", is_valid))
        self.accepted.append(flagged_df.filter("accepted"), origin=f"batch {batch_id}")
        self.quarantined.append(
            flagged_df.filter("NOT accepted"), origin=f"batch {batch_id}"
        )

    def read(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantined.read())


class ListScoring(Sink):
    """Score incoming customer rows and write them exactly once using Spark's file sink."""

    name, source = "streamed_scores", "scoring_batch"

    def __init__(self, model: PropensityModel, store: Store) -> None:
        self._model, self._store = model, store

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scored_df = with_decision(self._model, stream_df)
        return scored_df.writeStream.format("parquet").option(
            "path", self._store.path(self.name)
        )

    def read(self) -> DataFrame:
        return self._store.spark.read.parquet(self._store.path(self.name))
