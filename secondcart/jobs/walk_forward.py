"""Walk-forward retraining: each month's model is trained only on labels available at its cutoff."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.concurrency import map_concurrently
from secondcart.config import LABEL_COL, CUSTOMER_COL, SNAPSHOT_COL, Features, Timeline
from secondcart.evaluation.metrics import auc_by_snapshot
from secondcart.modeling.learners import Logistic
from secondcart.modeling.models import PropensityModel
from secondcart.modeling.registry import ModelRegistry, describe_target
from secondcart.modeling.run_log import logged_run
from secondcart.modeling.training_set import TrainingSet, build_modelling_rows
from secondcart.operators.reshape import create_report_df, union_by_name
from secondcart.sources.scratch import materialize
from secondcart.sources.stored import Store
from secondcart.sources.tables import ShopTables

WALK_FORWARD_MODELS = "walk_forward_models"
SCHEMA = (
    f"{CUSTOMER_COL} string, {SNAPSHOT_COL} date, {LABEL_COL} int, n_fit bigint, n_fit_positive bigint, "
    "score double, auc double"
)


def replay_retraining(
    tables: ShopTables,
    store: Store,
    cutoffs: Sequence[date],
    features: Features,
    timeline: Timeline,
) -> DataFrame:
    """At each cutoff, fit a logistic model on the closed label windows and score the new buyers.

    Each model is registered as a separate version, and each cutoff is logged as a child run. If
    the training data lacks either class, no model is registered, and score and AUC are null.
    """
    spark, learner = store.spark, Logistic()
    if not cutoffs:
        return create_report_df(spark, [], SCHEMA)
    panel = build_modelling_rows(tables, features, timeline=timeline)
    registry = ModelRegistry(spark, store.path(WALK_FORWARD_MODELS))

    def get_new_buyers(cutoff: date) -> DataFrame:
        return panel.filter(F.col(SNAPSHOT_COL) == cutoff)

    def retrain(cutoff: date) -> tuple[TrainingSet, PropensityModel, dict]:
        train_end = cutoff - timedelta(days=timeline.horizon_days)
        train_df = panel.filter(F.col(SNAPSHOT_COL) <= train_end).withColumn(
            "split", F.lit("train")
        )
        training = TrainingSet.learn(train_df, features)
        fit_timeline = replace(timeline, train_end=train_end, validation_end=train_end)
        target = describe_target(train_df, fit_timeline, learner, features) | {
            "retrained_at": cutoff
        }
        return training, learner.fit(training), target

    with logged_run(store.table("run_log"), "walk_forward_retraining") as run:
        run.log_parameters(horizon_days=timeline.horizon_days, features=features.names)
        fits = dict(zip(cutoffs, map_concurrently(spark, retrain, cutoffs)))
        scored = union_by_name(
            model.score_labelled(get_new_buyers(day))
            for day, (_, model, _) in fits.items()
        )
        scores = materialize(
            scored.select(CUSTOMER_COL, SNAPSHOT_COL, LABEL_COL, "label", "score"),
            "replay",
        )

        summary_rows = []
        for metrics in sorted(auc_by_snapshot(scores).collect()):
            cutoff = metrics[SNAPSHOT_COL]
            training, model, target = fits[cutoff]
            n_fit, n_positive = training.balance.n_rows, training.balance.n_positive
            auc, child_run = metrics.auc if training.can_teach else None, run.child(
                str(cutoff)
            )
            child_run.log_metrics(n_fit=n_fit, auc=auc, base_rate=metrics.base_rate)
            if training.can_teach:
                registered = registry.register(
                    model, target, training.rows, get_new_buyers(cutoff)
                )
                child_run.log_parameters(model_version=registered.version)
            summary_rows.append((cutoff, n_fit, n_positive, training.can_teach, auc))
        run.log_status(f"replayed {len(summary_rows)} cutoffs")

    summary_schema = f"{SNAPSHOT_COL} date, n_fit bigint, n_fit_positive bigint, fitted boolean, auc double"
    score = F.when(F.col("fitted"), F.col("score")).alias("score")
    joined = scores.join(
        F.broadcast(create_report_df(spark, summary_rows, summary_schema)), SNAPSHOT_COL
    )
    return joined.select(
        CUSTOMER_COL, SNAPSHOT_COL, LABEL_COL, "n_fit", "n_fit_positive", score, "auc"
    )
