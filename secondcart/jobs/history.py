"""Backfills and incremental updates for the customer history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.config import DEFAULT_TIMELINE, CUSTOMER_COL, SNAPSHOT_COL, Timeline
from secondcart.functions.dates import ceil_to_cutoff
from secondcart.plans import orders
from secondcart.plans.panel import (
    LABEL_COLUMNS,
    get_cutoffs,
    assign_first_buyer_snapshots,
)
from secondcart.plans.sequences import upsert_first_orders
from secondcart.plans.snapshots import snapshot_history
from secondcart.sources.scratch import materialize
from secondcart.sources.stored import Store, VersionedFolder
from secondcart.sources.tables import ShopTables

# Number of snapshots computed and written per pass. An interrupted run loses at most this many.
SNAPSHOTS_PER_PASS = 24


def backfill_snapshots(
    tables: ShopTables,
    store: Store,
    timeline: Timeline = DEFAULT_TIMELINE,
    rebuild: bool = False,
    per_pass: int = SNAPSHOTS_PER_PASS,
) -> DataFrame:
    """Backfill missing snapshots, or all with ``rebuild``, and return the timeline's snapshots.

    Each horizon has its own table, partitioned by snapshot date. Partitions outside the timeline
    are not modified.
    """
    table = store.table(f"customer_snapshots_{timeline.horizon_days}d")
    cutoffs = get_cutoffs(tables, timeline)
    missing = cutoffs if rebuild else sorted(set(cutoffs) - table.partitions())
    batches = [
        missing[start : start + per_pass] for start in range(0, len(missing), per_pass)
    ]
    if not batches and not table.exists():
        batches = [[]]
    purchases = orders.with_item_totals(orders.purchases(tables), tables)
    for batch_cutoffs in batches:
        snapshots = snapshot_history(purchases, batch_cutoffs, timeline.horizon_days)
        table.replace_partitions(snapshots, SNAPSHOT_COL, batch_cutoffs)
    return table.read().filter(F.col(SNAPSHOT_COL).isin(cutoffs))


class LabelHistory:
    """First-buyer labels, updated incrementally with each batch of orders.

    Labels depend only on each customer's first two purchases and on the data end timestamp. Both
    are persisted, so a refresh never rereads an earlier batch.
    """

    def __init__(self, store: Store, timeline: Timeline = DEFAULT_TIMELINE) -> None:
        self._timeline = timeline
        self._labels = store.keyed_table("first_buyer_labels", CUSTOMER_COL)
        self._firsts = store.keyed_table("first_buyer_orders", CUSTOMER_COL)
        self._deliveries = VersionedFolder(
            store.spark, store.path("first_buyer_deliveries")
        )

    def read(self) -> DataFrame:
        """Return the current labels, each with the run that first inserted the customer."""
        return self._labels.read().filter(~F.col("withdrawn")).drop("withdrawn")

    def refresh(self, delivery: ShopTables, run: int) -> DataFrame:
        """Merge a batch of orders and return the updated labels. Reruns are idempotent.

        An incremental refresh only recomputes customers whose label window has closed, and those
        whom a late-arriving order may correct or remove from the panel. Only changed rows are
        upserted.
        """
        prev_manifest = self._deliveries.manifest() if self._deliveries.exists() else {}
        tables = orders.filter_tables_for_batch(delivery, delivery["shop_orders"])
        purchases = materialize(orders.purchases(tables), "purchases")
        upsert_first_orders(self._firsts, purchases)

        prev_end = prev_manifest.get("data_end") and datetime.fromisoformat(
            prev_manifest["data_end"]
        )
        end_timestamps = prev_end, orders.data_end(tables["shop_orders"])
        data_end = max(filter(None, end_timestamps), default=None)
        cutoffs = self._timeline.cutoffs(data_end)
        if not self._labels.exists():
            changes = self._label(self._firsts.read(), cutoffs, run)
        elif prev_manifest.get("timeline") != repr(self._timeline):
            changes = _diff_labels(
                self._label(self._firsts.read(), cutoffs, run), self.read()
            )
        else:
            affected_ids = self._due(
                purchases, cutoffs[len(self._timeline.cutoffs(prev_end)) :]
            )
            first_orders, stored = (
                table.read_around(affected_ids).join(
                    affected_ids, CUSTOMER_COL, "left_semi"
                )
                for table in (self._firsts, self._labels)
            )
            changes = _diff_labels(
                self._label(first_orders, cutoffs, run), stored.filter("NOT withdrawn")
            )
        self._labels.upsert(changes)

        manifest = {"run": run, "data_end": data_end, "timeline": repr(self._timeline)}
        self._deliveries.commit(self._deliveries.next_version(), manifest)
        return self.read()

    def _due(self, purchases: DataFrame, closed_cutoffs: Sequence[date]) -> DataFrame:
        """Return customers with a new purchase or a possible panel entry at a newly closed cutoff."""
        entry_cutoff = ceil_to_cutoff(
            F.col("first_purchase_ts"), self._timeline.first_cutoff
        )
        entrant_ids = (
            self._firsts.revisions()
            .filter(entry_cutoff.isin(*closed_cutoffs))
            .select(CUSTOMER_COL)
        )
        return materialize(
            purchases.select(CUSTOMER_COL).union(entrant_ids).distinct(), "due"
        )

    def _label(
        self, first_orders: DataFrame, cutoffs: Sequence[date], run: int
    ) -> DataFrame:
        return assign_first_buyer_snapshots(
            first_orders, cutoffs, self._timeline
        ).select(
            *LABEL_COLUMNS,
            F.lit(run).alias("added_in_run"),
            F.lit(False).alias("withdrawn"),
        )


def _diff_labels(new_labels: DataFrame, stored_labels: DataFrame) -> DataFrame:
    """Return new and changed labels, plus a tombstone for each label that no longer exists."""
    value_cols = [name for name in LABEL_COLUMNS if name != CUSTOMER_COL]
    previous = stored_labels.select(
        CUSTOMER_COL,
        F.struct(*value_cols).alias("stored"),
        F.col("added_in_run").alias("stored_in_run"),
    )
    return (
        new_labels.join(previous, CUSTOMER_COL, "full")
        .filter(~F.struct(*value_cols).eqNullSafe(F.col("stored")))
        .select(
            *LABEL_COLUMNS,
            F.coalesce("stored_in_run", "added_in_run").alias("added_in_run"),
            F.col("withdrawn").isNull().alias("withdrawn"),
        )
    )
