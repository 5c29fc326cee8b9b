"""Tests for the aggregates and resource usage of each Newton pass in the logistic solver."""

import tracemalloc
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from secondcart.config import Features
from secondcart.modeling import kernels, sweep
from secondcart.modeling.learners import Logistic
from secondcart.modeling.preparation import CategoryEncoding, NumericScale, Preparation


def test_log_loss_sums_match_dense_reference_without_materializing_matrix():
    rng, n_rows = np.random.default_rng(0), 20_000
    levels = [f"level {i}" for i in range(200)]
    encodings = [
        CategoryEncoding("wide", levels[0], levels[:190], levels[190:195]),
        CategoryEncoding("narrow", "a", ["a", "b"]),
    ]
    preprocessor = asdict(Preparation([NumericScale("x", 0.0, 0.1, 2.0)], encodings))
    n_params = 195
    y = rng.integers(2, size=n_rows)
    subset_masks = rng.random((2, n_rows)) < 0.9
    batch = pa.record_batch(
        {
            "label": y,
            "x": rng.normal(size=n_rows),
            "wide": rng.choice([*levels, None], n_rows),
            "narrow": rng.choice(["a", "b", "unseen"], n_rows),
            "in_0": subset_masks[0],
            "in_1": subset_masks[1],
        }
    )
    param_vectors = rng.normal(size=(2, n_params))
    class_weights = np.array([[1.0, 3.0], [0.5, 2.0]])
    x = kernels.build_design_matrix(batch, preprocessor, n_params)
    x[-1] = 1.0

    tracemalloc.start()
    (actual,) = kernels.log_loss_sums(
        [preprocessor] * 2, np.arange(2), class_weights, param_vectors, [batch]
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < x.nbytes / 2

    for sums, params, weight in zip(
        actual["sums"].to_pylist(), param_vectors, class_weights[:, y] * subset_masks
    ):
        score = 1 / (1 + np.exp(-params @ x))
        loss = -weight @ np.log(np.where(y, score, 1 - score))
        hessian = (x * weight * score * (1 - score)) @ x.T
        expected = [
            loss,
            *x @ (weight * (score - y)),
            *hessian[np.triu_indices(n_params)],
        ]
        assert np.allclose(sums, expected)


def test_excluded_features_are_not_read(training, monkeypatch):
    selected_features = Features(("signal",), ("kind",))
    columns_read = set()
    original_sum = sweep.sum_over_partitions
    expected = Logistic().fit(training.only(selected_features)).coefficients

    def spy_sum_over_partitions(df, *args):
        columns_read.update(df.columns)
        return original_sum(df, *args)

    monkeypatch.setattr(sweep, "sum_over_partitions", spy_sum_over_partitions)
    all_rows = sweep.Subset(F.lit(True), training.preparation)
    column_mask = np.isin(training.preparation.column_owners, selected_features.names)
    solver = sweep.LogisticSweep(
        training.rows, [all_rows], [training.balance], [(1.0, "l2")]
    )
    assert np.allclose(solver.fit(column_mask)[0, 0, :-1][column_mask], expected)
    assert columns_read == {"label", "in_0", *selected_features.names}


@pytest.mark.parametrize("n_rows", [1e4, 1e6, 1e7])
def test_lasso_iterations_do_not_grow_with_row_count(n_rows, monkeypatch):
    rng = np.random.default_rng(0)
    level_weights = 1 / np.arange(1, 32)
    numeric = rng.normal(size=(3000, 3))
    one_hot = [
        np.eye(31)[rng.choice(31, 3000, p=level_weights / level_weights.sum())]
        for _ in range(2)
    ]
    hessian = n_rows * np.cov(np.hstack([numeric, numeric[:, :1], *one_hot]).T)
    linear_term = rng.normal(0.2, 0.3, (4, len(hessian))) @ hessian

    monkeypatch.setattr(sweep, "MAX_COORDINATE_SWEEPS", 200)
    coefs = sweep._solve_lasso(
        np.array([hessian] * 4),
        linear_term,
        np.zeros_like(linear_term),
        np.full(4, 1e-14),
    )
    neg_gradient = linear_term - coefs @ hessian
    assert np.abs(neg_gradient).max() <= 1.001
    assert neg_gradient[coefs != 0] == pytest.approx(
        np.sign(coefs[coefs != 0]), abs=0.001
    )


def test_fits_with_identical_coefficients_are_evaluated_once(training, monkeypatch):
    param_grid = [(0.01, "l1"), (0.1, "l2"), (5.0, "l1")]
    evals_per_pass = []
    original_sum = sweep.sum_over_partitions
    expected = [
        Logistic(*hyperparams).fit(training).coefficients for hyperparams in param_grid
    ]

    def spy_sum_over_partitions(df, kernel, shape):
        evals_per_pass.append(shape[0])
        return original_sum(df, kernel, shape)

    monkeypatch.setattr(sweep, "sum_over_partitions", spy_sum_over_partitions)
    all_rows = sweep.Subset(F.lit(True), training.preparation)
    solver = sweep.LogisticSweep(
        training.rows, [all_rows], [training.balance], param_grid
    )
    assert np.allclose(solver.fit()[0, :, :-1], expected, atol=1e-4)
    assert evals_per_pass[:2] == [1, 3]
