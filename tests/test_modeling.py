"""Tests for preprocessing, learners, tuning and model persistence on a known-signal panel."""

import random
import re
from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from secondcart.config import DEFAULT_TIMELINE, LABEL_COL, CUSTOMER_COL, Features
from secondcart.modeling import kernels
from secondcart.modeling.learners import Boosting, Dummy, Forest, Logistic
from secondcart.modeling.models import LinearModel
from secondcart.modeling.preparation import fit_preprocessor
from secondcart.modeling.registry import (
    ModelRegistry,
    ReloadMismatchError,
    describe_target,
    load_first_available,
    with_reloaded_score,
)
from secondcart.modeling.run_log import logged_run
from secondcart.modeling.training_set import TrainingSet
from secondcart.operators import vectors
from tests import brute_force
from tests.made_up import SYNTHETIC_FEATURES
from tests.support import get_physical_plan

SMALL_FOREST = Forest(n_trees=20)


@pytest.fixture(scope="module")
def train(training):
    return training.rows.toPandas()


def test_preprocessor_imputes_scales_and_one_hot_encodes(spark):
    train_df = spark.createDataFrame(
        [(1, 5, "b"), (2, 5, "a"), (3, 5, "c"), (4, None, "B"), (None, 5, None)],
        "x int, flat int, kind string",
    )
    preprocessor = fit_preprocessor(
        train_df, Features(("x", "flat"), ("kind",)), min_level_rows=2
    )
    (x, flat), (kind,) = preprocessor.numeric, preprocessor.categorical
    assert (x.fill, x.mean, x.deviation) == pytest.approx((2.5, 2.5, 1.0))
    assert (kind.fill, kind.own, kind.pooled, flat.varies) == (
        "B",
        ["B"],
        ["a", "b", "c"],
        False,
    )

    test_df = spark.createDataFrame(
        [(None, 7, None), (4, 5, "c"), (4, 5, "unseen")], train_df.schema
    )
    feature_vectors = [
        row[0] for row in test_df.select(preprocessor.columns()).collect()
    ]
    assert np.allclose(feature_vectors, [[0, 2, 1, 0], [1.5, 0, 0, 1], [1.5, 0, 0, 0]])


def test_rejects_high_cardinality_categorical_feature(planted):
    with pytest.raises(ValueError, match="100 levels"):
        fit_preprocessor(planted, Features(categorical=(CUSTOMER_COL,)), max_levels=100)


def test_expressions_and_kernels_build_same_design_matrix(training, train, validation):
    preprocessor = training.preparation
    table = validation.select(
        *preprocessor.raw_columns(), preprocessor.columns().alias("x")
    ).toArrow()
    expected = brute_force.design(train, table.to_pandas(), SYNTHETIC_FEATURES)
    (batch,) = table.combine_chunks().to_batches()
    assert preprocessor.column_owners == list(expected.columns.get_level_values(0))
    assert np.allclose(table["x"].to_pylist(), expected)
    assert np.allclose(
        kernels.build_design_matrix(batch, asdict(preprocessor), expected.shape[1]).T,
        expected,
    )


@pytest.mark.parametrize(
    "learner", [Logistic(), Logistic(0.001), Logistic(0.02, "l1")], ids=repr
)
def test_logistic_converges_to_optimum(training, train, validation, learner):
    scored = learner.fit(training).score(validation).toPandas()
    expected = brute_force.fit_and_score_logistic(
        train, scored, SYNTHETIC_FEATURES, **asdict(learner)
    )
    assert np.abs(scored.score - expected).max() < 1e-4


def test_logistic_matches_spark_ml(training):
    spark_ml_model = LogisticRegression(
        weightCol="weight",
        regParam=10 / training.balance.n_rows,
        standardization=False,
        tol=1e-10,
    ).fit(training.design)
    model = Logistic(c=0.1).fit(training)
    assert np.allclose(
        model.coefficients, spark_ml_model.coefficients.toArray(), atol=1e-3
    )


def test_strong_l1_penalty_zeroes_all_coefficients(training):
    assert not any(Logistic(1e-5, "l1").fit(training).coefficients)


def test_logistic_handles_separable_data_with_outlier(spark):
    rows = [(-3.0, 0), (-2.0, 0), (-1.0, 0), (1.0, 1), (2.0, 1), (400.0, 1)]
    df = spark.createDataFrame(rows, f"x double, {LABEL_COL} int").coalesce(1)
    scored_df = (
        Logistic(100, "l1").fit(TrainingSet.learn(df, Features(("x",)))).score(df)
    )
    assert all((row.score > 0.5) == row.is_repeat for row in scored_df.collect())


def test_single_class_training_set_yields_constant_score(planted):
    negatives = TrainingSet.learn(
        planted.where(F.col(LABEL_COL) == 0), Features(("signal",))
    )
    assert {
        row.score for row in SMALL_FOREST.fit(negatives).score(planted).collect()
    } == {0.5}


def test_two_stage_aggregation_yields_same_coefficients(training, monkeypatch):
    baseline = Logistic().fit(training)
    monkeypatch.setattr(vectors, "FAN_IN", 1)
    assert Logistic().fit(training).coefficients == pytest.approx(baseline.coefficients)


def leaf_sizes(tree):
    """Return the row count of each leaf, including duplicates from bootstrap sampling."""

    def collect_leaf_sizes(node):
        if node.subtreeDepth() == 0:
            return [node.impurityStats().rawCount()]
        return collect_leaf_sizes(node.leftChild()) + collect_leaf_sizes(
            node.rightChild()
        )

    return collect_leaf_sizes(tree._java_obj.rootNode())


def test_forest_respects_hyperparameters_and_scores_without_python_udfs(training):
    model = Forest(n_trees=30, min_leaf_rows=4).fit(training)
    assert (
        len(model.ensemble.trees) == 30
        and max(t.depth for t in model.ensemble.trees) > 16
    )
    assert min(leaf_sizes(model.ensemble.trees[0])) == 4
    assert {
        tree.depth for tree in Forest(5, max_depth=3).fit(training).ensemble.trees
    } == {3}
    assert not re.search("Python|Arrow", get_physical_plan(model.score(training.rows)))


def test_boosting_respects_hyperparameters_and_early_stopping_patience(training):
    noiseless_df = training.rows.withColumn(LABEL_COL, (F.col("both") > 0).cast("int"))
    noiseless_training = TrainingSet.learn(noiseless_df, Features(("left", "right")))
    full_ensemble = (
        Boosting(max_trees=15, min_leaf_rows=30).fit(noiseless_training).ensemble
    )
    assert len(full_ensemble.trees) == 15 and {
        tree.depth for tree in full_ensemble.trees
    } == {5}
    assert min(size for tree in full_ensemble.trees for size in leaf_sizes(tree)) == 30

    early_stopped = Boosting(learning_rate=0.9, max_leaves=33).fit(training).ensemble
    losses = early_stopped.evaluateEachIteration(training.design.where("spare"))
    assert (
        np.argmin(losses) + 10 < len(early_stopped.trees) < 100
        and early_stopped.trees[0].depth == 6
    )


def test_max_fit_rows_limits_training_but_not_scoring(training):
    learner = Forest(n_trees=5, min_leaf_rows=50, max_fit_rows=300)
    sample = learner.rows_to_fit(training)
    model = learner.fit(training)
    weights = dict(sample.design.groupBy("label").sum("weight").collect())
    assert weights == pytest.approx({0: 150, 1: 150})
    assert all(240 < sum(leaf_sizes(tree)) < 360 for tree in model.ensemble.trees)
    assert (
        model.score(training.rows).where("score >= 0").count()
        == training.balance.n_rows
    )


def test_sampled_hyperparameters_stay_within_search_space():
    rng = random.Random(0)
    for _ in range(200):
        logistic, forest, boosting = (
            learner_cls().draw(rng) for learner_cls in (Logistic, Forest, Boosting)
        )
        assert 0.001 <= logistic.c <= 100
        assert 200 <= forest.n_trees <= 599 and 10 <= forest.min_leaf_rows <= 59
        assert 0.01 <= boosting.learning_rate <= 0.3 and 15 <= boosting.max_leaves <= 62


def test_registry_loads_only_verified_versions(
    spark, planted, training, validation, store, monkeypatch
):
    registry = ModelRegistry(spark, store.path("model"))
    timeline = replace(DEFAULT_TIMELINE, horizon_days=60)
    target = describe_target(planted, timeline, Logistic(), SYNTHETIC_FEATURES)
    learners = (Dummy(), SMALL_FOREST, Boosting(max_trees=3), Logistic())
    models = [learner.fit(training) for learner in learners]
    for model in models:
        registry.register(model, target, planted, verify_on=validation)
    for version, model in enumerate(models, 1):
        comparison_df = with_reloaded_score(
            model.score(validation), registry.load(version).model
        )
        assert all(row.score == row.reloaded_score for row in comparison_df.collect())

    constant_model_state = LinearModel.undecided(training.preparation).save("unused")
    monkeypatch.setattr(LinearModel, "save", lambda model, folder: constant_model_state)
    with pytest.raises(ReloadMismatchError):
        registry.register(models[-1], target, planted, verify_on=validation)
    with pytest.raises(FileNotFoundError):
        registry.load(5)

    artifact = load_first_available(spark, [store.path("absent"), registry.path])
    assert (artifact.version, artifact.timeline) == (4, timeline)
    assert artifact.target["splits"]["validation"]["first_snapshot"] == "2018-01-31"
    with pytest.raises(FileNotFoundError, match="absent"):
        load_first_available(spark, [store.path("absent")])


def test_failed_run_is_logged(store):
    with pytest.raises(ZeroDivisionError), logged_run(
        store.table("log"), "doomed"
    ) as run:
        run.log_metrics(auc=1 / 0)
    assert store.table("log").read().first().text_value.startswith("failed")
