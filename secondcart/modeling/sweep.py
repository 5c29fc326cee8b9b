"""Batched logistic regression using Newton's method, with data passes shared across fits.

Grid search and feature elimination need hundreds of fits that differ only in rows, columns and
penalty. Spark ML would scan the data about fifty times per fit. Here one Spark job aggregates the
loss, gradient and Hessian of every fit, and about five such jobs reach convergence. Only those
aggregates, whose size depends on the number of columns, are sent to the driver.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.config import LABEL_COL
from secondcart.evaluation.many_aucs import exact_aucs
from secondcart.modeling import kernels
from secondcart.modeling.preparation import Preparation
from secondcart.modeling.training_set import ClassBalance
from secondcart.operators.vectors import sum_over_partitions

# A fit converges when a Newton step changes the log odds by less than this (weighted RMS).
TOLERANCE = 1e-3
MAX_PASSES = 50
MAX_COORDINATE_SWEEPS = 50_000

# A linear solve costs as much as many coordinate sweeps, so it is only used after this many.
PLAIN_SWEEPS = 100

# Relative diagonal damping that keeps collinear systems solvable. It does not change the optimum.
DAMPING = 1e-9


class ConvergenceError(RuntimeError):
    """Raised when a regression fails to converge."""


@dataclass(frozen=True)
class Subset:
    """A row filter and the preprocessor that produces the model columns for those rows."""

    condition: Column
    preparation: Preparation


class LogisticSweep:
    """Fits every setting on every subset of a materialized DataFrame, with balanced class weights.

    A setting is the inverse regularisation strength ``c`` and the penalty, ``l1`` or ``l2``.
    """

    def __init__(
        self,
        df: DataFrame,
        subsets: Sequence[Subset],
        balances: Sequence[ClassBalance],
        settings: Sequence[tuple[float, str]],
    ) -> None:
        self._rows, self._preparations = _task_inputs(df, subsets)
        self._inputs = subsets[0].preparation.features.names
        self._owners = [subset.preparation.column_owners for subset in subsets]
        self._grid = (len(subsets), len(settings))
        self._subset, setting_ids = np.indices(self._grid).reshape(2, -1)
        c = np.array([c for c, _ in settings])[setting_ids]
        self._sparse = np.array([penalty == "l1" for _, penalty in settings])[
            setting_ids
        ]
        self._c = c
        self._label_weights = np.array([b.weights for b in balances])
        self._mass = c * np.array([b.n_rows for b in balances])[self._subset]

        # Per fit: the last accepted iterate (intercept last), and its loss gradient and Hessian.
        n_params = 1 + max(len(subset.preparation.column_owners) for subset in subsets)
        self._anchor = np.zeros((len(c), n_params))
        self._gradient = np.zeros_like(self._anchor)
        self._curvature = np.tile(np.eye(n_params), (len(c), 1, 1))

    def fit(
        self, column_mask: np.ndarray | bool = True, may_fail: bool = False
    ) -> np.ndarray:
        """Return the coefficients, followed by the intercept, indexed by subset and setting.

        ``column_mask`` uses the same layout to select each fit's columns. Later calls warm-start
        from earlier ones, so refitting after dropping a few columns takes one or two passes.
        A fit that does not converge raises ``ConvergenceError``, or is all NaN with ``may_fail``.
        """
        n_cols = self._anchor.shape[1] - 1
        column_mask = np.broadcast_to(column_mask, (*self._grid, n_cols)).reshape(
            -1, n_cols
        )
        df = self._rows_for(column_mask)
        pending = np.arange(len(column_mask))
        best_objective = np.full(len(pending), np.inf)
        solution = self._newton_point(pending, column_mask)
        for _ in range(MAX_PASSES):
            trial = solution[pending]
            loss, grad, hessian = self._measure(df, pending, trial)
            objective = loss + self._penalty(pending, trial)
            improved = objective <= best_objective[pending]
            accepted = pending[improved]
            rejected = pending[~improved]

            best_objective[accepted], self._anchor[accepted] = (
                objective[improved],
                trial[improved],
            )
            self._gradient[accepted], self._curvature[accepted] = (
                grad[improved],
                hessian[improved],
            )
            solution[accepted] = self._newton_point(accepted, column_mask[accepted])
            solution[rejected] = (solution[rejected] + self._anchor[rejected]) / 2

            step = (solution - self._anchor)[pending]
            step_norm_sq = np.einsum(
                "ki,kij,kj->k", step, self._curvature[pending], step
            )
            pending = pending[step_norm_sq > TOLERANCE**2 * self._mass[pending]]
            if not pending.size:
                break
        solution[pending] = np.nan
        if np.isnan(solution).any() and not may_fail:
            raise ConvergenceError(
                "a logistic regression did not converge; try a smaller c"
            )
        return solution.reshape(*self._grid, -1)

    def _rows_for(self, column_mask: np.ndarray) -> DataFrame:
        """Prune input columns that no fit uses, so that Spark does not read them."""
        unused = set(self._inputs)
        for subset_id, fit_mask in zip(self._subset, column_mask):
            unused -= set(itertools.compress(self._owners[subset_id], fit_mask))
        return self._rows.drop(*unused)

    def _measure(
        self, df: DataFrame, fit_ids: np.ndarray, params: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute each fit's loss, gradient and Hessian at ``params`` in one pass over the data.

        Fits with the same subset and parameters, as on the first pass, differ only by the factor c,
        so they are evaluated once.
        """
        subset_ids = self._subset[fit_ids]
        keys = np.column_stack([subset_ids, params])
        _, unique_idx, inverse_idx = np.unique(
            keys, return_index=True, return_inverse=True, axis=0
        )
        sum_partition = functools.partial(
            kernels.log_loss_sums,
            self._preparations,
            subset_ids[unique_idx],
            self._label_weights[subset_ids[unique_idx]],
            params[unique_idx],
        )
        n_fits, n_params = params.shape
        i, j = np.triu_indices(n_params)
        sums = sum_over_partitions(
            df, sum_partition, (len(unique_idx), 1 + n_params + len(i))
        )
        sums = sums[inverse_idx.ravel()] * self._c[fit_ids, None]
        hessian = np.empty((n_fits, n_params, n_params))
        hessian[:, i, j] = hessian[:, j, i] = sums[:, n_params + 1 :]
        return sums[:, 0], sums[:, 1 : n_params + 1], hessian

    def _penalty(self, fit_ids: np.ndarray, params: np.ndarray) -> np.ndarray:
        abs_coef = np.abs(params[:, :-1])
        return np.where(
            self._sparse[fit_ids], abs_coef.sum(axis=1), (abs_coef**2).sum(axis=1) / 2
        )

    def _newton_point(self, fit_ids: np.ndarray, column_mask: np.ndarray) -> np.ndarray:
        """Minimise the penalised quadratic approximation of the loss at the current iterate."""
        hessian = self._curvature[fit_ids]
        params = self._anchor[fit_ids]
        rhs = np.einsum("kij,kj->ki", hessian, params) - self._gradient[fit_ids]

        # The intercept is unpenalised, so eliminate it from the quadratic (Schur complement).
        intercept_hess = np.maximum(hessian[:, -1, -1:], 1e-12)
        means = hessian[:, -1, :-1] / intercept_hess
        square = hessian[:, :-1, :-1] - means[:, :, None] * hessian[:, None, -1, :-1]
        square = square * (column_mask[:, :, None] & column_mask[:, None, :])
        linear = (rhs[:, :-1] - means * rhs[:, -1:]) * column_mask

        slopes = np.linalg.solve(square + np.eye(square.shape[1]), linear[..., None])[
            ..., 0
        ]
        is_l1 = self._sparse[fit_ids]
        initial = (params[:, :-1] * column_mask)[is_l1]
        tolerance = (TOLERANCE / 1000) ** 2 * self._mass[fit_ids][is_l1]
        slopes[is_l1] = _solve_lasso(square[is_l1], linear[is_l1], initial, tolerance)
        intercept = rhs[:, -1:] / intercept_hess - (means * slopes).sum(
            axis=1, keepdims=True
        )
        return np.hstack([slopes, intercept])


def held_out_aucs(
    df: DataFrame, subsets: Sequence[Subset], solutions: np.ndarray
) -> np.ndarray:
    """Return each solution's exact AUC on its subset; NaN for a failed fit or a missing class."""
    input_df, preprocessors = _task_inputs(df, subsets)
    slopes = np.nan_to_num(solutions[..., :-1])
    score_fn = functools.partial(kernels.linear_scores, preprocessors, slopes)
    aucs = np.full(solutions.shape[:2], np.nan)
    for fit_id, auc in exact_aucs(input_df, lambda x: x, score_fn).items():
        aucs[np.unravel_index(fit_id, aucs.shape)] = auc
    return np.where(np.isnan(solutions).any(axis=2), np.nan, aucs)


def _task_inputs(
    df: DataFrame, subsets: Sequence[Subset]
) -> tuple[DataFrame, list[dict]]:
    """Return the raw inputs with subset membership flags, and the preprocessors as dicts.

    The flags let each row be transferred once, however many subsets contain it.
    """
    input_df = df.select(
        F.col(LABEL_COL).alias("label"),
        *subsets[0].preparation.raw_columns(),
        *[subset.condition.alias(f"in_{i}") for i, subset in enumerate(subsets)],
    )
    return input_df, [asdict(subset.preparation) for subset in subsets]


def _solve_lasso(
    square: np.ndarray, linear: np.ndarray, initial: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Minimise w'Aw / 2 - b'w + |w| for a batch of small problems, by coordinate descent.

    A is ``square`` and b is ``linear``. A problem converges once a sweep's curvature-weighted
    squared step is within ``tolerance``. Problems that never converge return NaN.
    See Friedman, Hastie and Tibshirani (2010), Journal of Statistical Software 33(1).
    """
    result, pending, slopes = (
        np.full_like(initial, np.nan),
        np.arange(len(initial)),
        initial.copy(),
    )
    for n_sweeps in range(1, MAX_COORDINATE_SWEEPS + 1):
        diagonal = np.maximum(np.diagonal(square, axis1=1, axis2=2), 1e-12)
        prev_slopes = slopes.copy()
        for j in range(slopes.shape[1]):
            off_diag = (
                np.einsum("ki,ki->k", square[:, j], slopes)
                - diagonal[:, j] * slopes[:, j]
            )
            residual = linear[:, j] - off_diag
            slopes[:, j] = (residual - residual.clip(-1, 1)) / diagonal[:, j]
        step = slopes - prev_slopes
        converged = (diagonal * step**2).sum(axis=1) <= tolerance[pending]
        result[pending[converged]] = slopes[converged]
        slopes = _line_search(square, linear, slopes, step * (slopes != 0))
        pending, square, linear, slopes = (
            x[~converged] for x in (pending, square, linear, slopes)
        )
        if not pending.size:
            break
        if n_sweeps >= PLAIN_SWEEPS:
            slopes = np.array(list(map(_solve_active_set, square, linear, slopes)))
    return result


def _solve_active_set(
    square: np.ndarray, linear: np.ndarray, slopes: np.ndarray
) -> np.ndarray:
    """Solve jointly for one problem's nonzero slopes; any that reach zero leave the active set.

    The penalty shifts a single coordinate by 1 / curvature, and curvature grows with the row count.
    Coordinate descent therefore slows down on larger datasets, while a linear solve does not.
    """
    slopes = slopes.copy()
    while (active := np.flatnonzero(slopes)).size:
        coef = slopes[active]
        hessian = square[np.ix_(active, active)]
        damping = np.diag(DAMPING * np.maximum(hessian.diagonal(), 1.0))
        step = np.linalg.solve(
            hessian + damping, linear[active] - np.sign(coef) - hessian @ coef
        )
        breakpoints = np.divide(
            -coef, step, out=np.full_like(coef, np.inf), where=coef * step < 0
        )
        step_size = min(1.0, breakpoints.min())
        slopes[active] = np.where(
            breakpoints <= step_size, 0.0, coef + step_size * step
        )
        if step_size == 1:
            break
    return slopes


def _line_search(
    square: np.ndarray, linear: np.ndarray, slopes: np.ndarray, step: np.ndarray
) -> np.ndarray:
    """Minimise the objective along ``step``, stopping before any slope changes sign.

    A feature's one-hot columns sum to one, creating a flat direction in which coordinate descent
    converges slowly.
    """
    grad = np.einsum("kij,kj->ki", square, slopes) - linear + np.sign(slopes)
    curvature = np.einsum("ki,kij,kj->k", step, square, step)
    with np.errstate(divide="ignore", invalid="ignore"):
        optimal_step_size = -(grad * step).sum(axis=1) / np.abs(curvature)
        max_step_size = np.where(slopes * step < 0, -slopes / step, np.inf).min(axis=1)
    step_size = np.nan_to_num(
        np.minimum(optimal_step_size, max_step_size), posinf=0
    ).clip(0)
    return slopes + step_size[:, None] * step
