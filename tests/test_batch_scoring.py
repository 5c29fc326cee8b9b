"""Tests that batch scoring and evaluation within tasks match row-by-row scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from secondcart.config import LABEL_COL
from secondcart.evaluation import metrics
from secondcart.evaluation.metrics import ranking_metrics
from secondcart.modeling import queries
from secondcart.modeling.models import ForestModel, LinearModel
from secondcart.modeling.sweep import Subset, held_out_aucs
from tests.made_up import SYNTHETIC_FEATURES


def test_held_out_aucs_do_not_use_ordered_window(training, validation, monkeypatch):
    preprocessor = training.preparation
    solutions = np.random.default_rng(0).normal(
        size=(3, 2, len(preprocessor.column_owners) + 1)
    )
    conditions = F.col(LABEL_COL) == 0, F.lit(False), F.col("left") > 0
    models = [
        LinearModel(preprocessor, solution[:-1].tolist(), 0.0)
        for solution in solutions[2]
    ]
    scored_dfs = [
        model.score_labelled(validation.filter(conditions[2])) for model in models
    ]
    expected = [ranking_metrics(df).first().auc for df in scored_dfs]
    monkeypatch.delattr(metrics, "running_sums")
    aucs = held_out_aucs(
        validation, [Subset(c, preprocessor) for c in conditions], solutions
    )
    assert np.isnan(aucs[:2]).all() and list(aucs[2]) == pytest.approx(expected)


def test_forest_propensity_scores_panel_in_batches(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(ForestModel, "_score", None)
    scores = [row.score for row in queries.forest_propensity(spark, odd_dir).collect()]
    assert len(set(scores)) > 1 and all(0 <= score <= 1 for score in scores)
