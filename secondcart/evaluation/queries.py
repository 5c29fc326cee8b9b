"""Evaluation reports for the historical model scores in the ``score_log`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.concurrency import run_concurrently
from secondcart.config import (
    DECISION_THRESHOLD,
    DEFAULT_TIMELINE,
    HORIZON_DAYS,
    CUSTOMER_COL,
    SNAPSHOT_COL,
)
from secondcart.evaluation import metrics
from secondcart.evaluation.calibration import calibrate, with_brier_scores
from secondcart.evaluation.outcomes import MODEL_COL, deduplicate_scores, with_outcome
from secondcart.functions.numbers import money_sum, safe_divide
from secondcart.plans import orders
from secondcart.plans.panel import build_panel_labels
from secondcart.sources.scratch import materialize
from secondcart.sources.tables import ShopTables

# When snapshots are pooled, a customer can appear more than once per model.
POOLED_TIEBREAK_COLS = (CUSTOMER_COL, SNAPSHOT_COL)


def score_outcomes(
    spark: SparkSession, data_dir: str, *, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Label each logged score with whether the customer purchased within the horizon."""
    tables = ShopTables.at(spark, data_dir)
    return with_outcome(
        deduplicate_scores(tables["score_log"]), orders.purchases(tables), horizon_days
    )


def score_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute exact AUC, average precision, recall, precision and F1 for each model."""
    return metrics.ranking_metrics(
        score_outcomes(spark, data_dir), [MODEL_COL], threshold
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct score."""
    return metrics.roc_points(score_outcomes(spark, data_dir), [MODEL_COL])


def auc_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's AUC stability across snapshots."""
    return metrics.auc_by_snapshot(score_outcomes(spark, data_dir), [MODEL_COL]).drop(
        "n_positive"
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.002 without sorting its scores."""
    return metrics.estimate_auc(score_outcomes(spark, data_dir), [MODEL_COL])


def probability_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    fit_end: date = DEFAULT_TIMELINE.validation_end,
) -> DataFrame:
    """Calibrate each model on snapshots through ``fit_end`` and evaluate on later snapshots."""
    outcomes = materialize(score_outcomes(spark, data_dir), "outcomes")
    is_train = F.col(SNAPSHOT_COL) <= fit_end
    return with_brier_scores(
        calibrate(outcomes.filter(is_train), outcomes.filter(~is_train), MODEL_COL),
        MODEL_COL,
    )


def _mean_order_value(tables: ShopTables) -> float | None:
    first_orders = build_panel_labels(tables).select(
        F.col("first_order_id").alias("order_id")
    )
    order_totals = orders.with_item_totals(first_orders, tables)
    return order_totals.agg(
        safe_divide(money_sum("order_value"), F.count("*"))
    ).first()[0]
