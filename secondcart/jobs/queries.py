"""Entry points for scheduled jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.concurrency import run_concurrently
from secondcart.config import (
    BACKTEST,
    CANDIDATE_FEATURES,
    DEFAULT_TIMELINE,
    HORIZON_DAYS,
    LABEL_COL,
    CUSTOMER_COL,
    PRODUCTION_FEATURES,
    REPORT_CUTOFF,
    SEED,
    SNAPSHOT_COL,
    TRAIN,
    VALIDATION,
    Timeline,
    get_features_by_name,
)
from secondcart.jobs.history import LabelHistory, backfill_snapshots
from secondcart.jobs.walk_forward import replay_retraining
from secondcart.modeling.learners import MAX_FIT_ROWS, Logistic
from secondcart.modeling.registry import load_first_available
from secondcart.modeling.training_set import (
    TrainingSet,
    build_train_validation_sets,
    filter_splits,
    build_modelling_rows,
)
from secondcart.plans.panel import get_cutoffs
from secondcart.sources.stored import Store
from secondcart.sources.tables import ShopTables

SIXTY_DAY_TIMELINE = Timeline(
    horizon_days=60,
    first_cutoff=date(2017, 3, 31),
    train_end=date(2018, 2, 28),
    validation_end=date(2018, 5, 31),
)


def walk_forward_retraining(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    replay_start: date = date(2018, 1, 1),
    replay_end: date = date(2018, 12, 31),
    features: tuple[str, ...] = PRODUCTION_FEATURES.names,
    store: str | None = None,
) -> DataFrame:
    """Retrain at each month end on the labels available then, and score that month's new buyers."""
    tables = ShopTables.at(spark, data_dir)
    output_store = Store(spark, store)
    cutoffs = [
        day
        for day in get_cutoffs(tables, timeline)
        if replay_start <= day <= replay_end
    ]
    return replay_retraining(
        tables, output_store, cutoffs, get_features_by_name(features), timeline
    )


def monthly_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    rebuild: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Backfill and return the history of monthly customer snapshots."""
    tables = ShopTables.at(spark, data_dir)
    return backfill_snapshots(tables, Store(spark, store), timeline, rebuild)


def refresh_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    run: int = 1,
    timeline: Timeline = DEFAULT_TIMELINE,
    store: str | None = None,
) -> DataFrame:
    """Update the stored first-buyer labels from one batch of orders and their customers."""
    return LabelHistory(Store(spark, store), timeline).refresh(
        ShopTables.at(spark, data_dir), run
    )
