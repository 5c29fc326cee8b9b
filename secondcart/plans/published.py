"""Publish the enriched orders and the panel for downstream jobs to reuse until they are stale."""

from __future__ import annotations

from pyspark.sql import DataFrame

from secondcart.config import DEFAULT_TIMELINE, SNAPSHOT_COL, Timeline
from secondcart.plans.orders import build_enriched_orders
from secondcart.plans.panel import LABEL_COLUMNS, build_panel, build_panel_labels
from secondcart.plans.panel_audit import audit_panel
from secondcart.sources.scratch import materialize
from secondcart.sources.stored import Store
from secondcart.sources.tables import ShopTables

ENRICHED_TABLE = "order_enrichment"
PANEL_TABLE = "first_buyer_panel"


def publish_enriched_orders(tables: ShopTables, store: Store) -> DataFrame:
    """Build and store the enriched orders."""
    lineage = tables.origin()
    return store.table(ENRICHED_TABLE).replace(
        build_enriched_orders(tables), origin=lineage
    )


def publish_panel(
    tables: ShopTables, store: Store, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Build and write the panel, partitioned by snapshot. Publish it only if the audit passes."""
    lineage = tables.origin(timeline)
    return store.table(PANEL_TABLE).replace(
        build_panel(tables, timeline).hint("rebalance", SNAPSHOT_COL),
        partition_by=[SNAPSHOT_COL],
        check=lambda staged_df: audit_panel(staged_df, tables, timeline),
        origin=lineage,
    )


def load_or_build_enriched_orders(tables: ShopTables) -> DataFrame:
    """Load the published enriched orders, or build and materialize them as a scratch table."""
    return tables.published(ENRICHED_TABLE) or materialize(
        build_enriched_orders(tables), "enriched"
    )


def load_or_build_panel(
    tables: ShopTables, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Load the published panel for this timeline, or return a lazy plan that builds it."""
    return tables.published(PANEL_TABLE, timeline) or build_panel(tables, timeline)


def load_or_build_labels(
    tables: ShopTables, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Like ``load_or_build_panel``, but without the feature columns."""
    panel_df = tables.published(PANEL_TABLE, timeline) or build_panel_labels(
        tables, timeline
    )
    return panel_df.select(*LABEL_COLUMNS)
