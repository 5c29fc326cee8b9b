"""Numerical kernels that run on executors, one Arrow batch of raw features at a time.

This module needs only NumPy and Arrow and is pickled by value with each job, so executors do not
need the package installed. A ``preparation`` is a ``Preprocessor`` converted to a plain dict.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps original and donor batches to a row of baseline scores, then one row per swapped feature.
SwapScorer = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

# Rows permuted at a time. Bounds memory use, since each row is copied once per feature.
SWAPPED_ROWS = 5_000


def build_design_matrix(
    batch: pa.RecordBatch, preparation: Mapping[str, Any], n_columns: int
) -> np.ndarray:
    """Encode a batch in the same way as ``Preprocessor.columns``.

    The result is transposed, with one row per encoded column, zero-padded to ``n_columns`` rows.
    """
    x, col_idx = np.zeros((n_columns, len(batch))), 0
    for scaler in preparation["numeric"]:
        x[col_idx] = _standardise(batch, scaler)
        col_idx += 1
    for encoder, columns in _category_columns(preparation):
        slots = _slot_indices(batch, encoder)
        known_rows = np.flatnonzero(slots < len(columns))
        x[columns[slots[known_rows]], known_rows] = 1.0
    return x


def log_loss_sums(
    preparations: Sequence[Mapping[str, Any]],
    subsets: np.ndarray,
    label_weights: np.ndarray,
    points: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the weighted log loss, gradient and Hessian upper triangle per point over a partition.

    Each point is a coefficient vector with the intercept last. It is evaluated on the rows where
    ``in_<subset>`` is true, using that subset's preprocessor. Features missing from the batch
    are encoded as zeros.
    """
    n_params = points.shape[1]
    triu_rows, triu_cols = np.triu_indices(n_params)
    sums = np.zeros((len(points), 1 + n_params + len(triu_rows)))
    # Group subsets with identical preprocessors so their rows are encoded only once.
    preprocessor_ids = np.array([preparations.index(p) for p in preparations])[subsets]
    for batch in batches:
        flags = [
            batch[f"in_{subset}"].fill_null(False)
            for subset in range(len(preparations))
        ]
        subset_masks = np.array([flag.to_numpy(zero_copy_only=False) for flag in flags])
        for preprocessor_id in np.unique(preprocessor_ids):
            point_indices = np.flatnonzero(preprocessor_ids == preprocessor_id)
            point_masks = subset_masks[subsets[point_indices]]
            if not (row_mask := point_masks.any(axis=0)).any():
                continue
            rows = batch.filter(row_mask)
            weights = (
                label_weights[point_indices].T[rows["label"].to_numpy()]
                * point_masks.T[row_mask]
            )
            loss, gradient, hessian = _log_loss(
                rows, preparations[preprocessor_id], weights, points[point_indices]
            )
            sums[point_indices] += np.column_stack(
                [loss, gradient, hessian[:, triu_rows, triu_cols]]
            )
    nonzero_indices = np.flatnonzero(sums.any(axis=1))
    if nonzero_indices.size:
        yield pa.record_batch(
            {"line": nonzero_indices, "sums": list(sums[nonzero_indices])}
        )


def linear_scores(
    preparations: Sequence[Mapping[str, Any]], slopes: np.ndarray, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(ranking_id, labels, scores)`` per subset and coefficient vector in ``slopes``."""
    for subset, (preparation, models) in enumerate(zip(preparations, slopes)):
        rows = batch.filter(batch[f"in_{subset}"])
        labels = rows["label"].to_numpy()
        columns = build_design_matrix(rows, preparation, len(models.T))
        for ranking_id, scores in enumerate(models @ columns, subset * len(models)):
            yield ranking_id, labels, scores


def swapped_linear_scores(
    preparation: Mapping[str, Any],
    slopes: np.ndarray,
    intercept: float,
    own: pa.RecordBatch,
    donors: pa.RecordBatch,
) -> np.ndarray:
    """Compute baseline and permuted scores for a logistic model; see ``SwapScorer``.

    Terms are summed in a fixed order so that identical rows get exactly the same score.
    """

    def compute_terms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for scaler, coefficient in zip(preparation["numeric"], slopes):
            yield _standardise(batch, scaler) * coefficient
        for encoder, columns in _category_columns(preparation):
            yield np.append(slopes[columns], 0.0)[_slot_indices(batch, encoder)]

    term_pairs = list(zip(compute_terms(own), compute_terms(donors)))
    permuted_idx = np.arange(-1, len(term_pairs))[:, None]
    log_odds = sum(
        np.where(permuted_idx == i, donor, original)
        for i, (original, donor) in enumerate(term_pairs)
    )
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-(log_odds + intercept)))


def permutation_scores(
    scorer: SwapScorer, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(ranking_id, labels, scores)`` for the baseline (0) and each repeat and feature."""
    for start in range(0, len(batch), SWAPPED_ROWS):
        rows = batch.slice(start, SWAPPED_ROWS)
        originals, donors = (
            pa.RecordBatch.from_struct_array(rows[name]) for name in ("own", "donor")
        )
        baseline, *permuted = scorer(originals, donors)
        labels = rows["label"].to_numpy()
        repeats = rows["repeat"].to_numpy()
        for repeat in np.unique(repeats).tolist():
            row_indices = np.flatnonzero(repeats == repeat)
            if repeat == 1:
                yield 0, labels[row_indices], baseline[row_indices]
            for ranking_id, scores in enumerate(
                permuted, 1 + (repeat - 1) * len(permuted)
            ):
                yield ranking_id, labels[row_indices], scores[row_indices]


def _log_loss(
    batch: pa.RecordBatch,
    preparation: Mapping[str, Any],
    weights: np.ndarray,
    points: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compute the loss, gradient and Hessian at each point, given ``weights`` per row and point.

    Categorical features stay as indices and their one-hot vectors are never materialized. The cost
    per row therefore scales with the number of input features, not the number of encoded columns.
    """
    n_points, n_params = points.shape
    input_cols = batch.schema.names
    scalers = {
        i: scaler
        for i, scaler in enumerate(preparation["numeric"])
        if scaler["name"] in input_cols
    }
    categoricals = [
        (columns, _slot_indices(batch, encoder))
        for encoder, columns in _category_columns(preparation)
        if encoder["name"] in input_cols
    ]
    dense_cols = np.array([*scalers, n_params - 1])
    y = batch["label"].to_numpy()[:, None]
    x_t = np.array(
        [*[_standardise(batch, scaler) for scaler in scalers.values()], np.ones(len(y))]
    )
    x = np.ascontiguousarray(x_t.T)

    log_odds = x @ points[:, dense_cols].T
    for columns, slots in categoricals:
        log_odds += np.vstack([points.T[columns], np.zeros(n_points)]).take(
            slots, axis=0
        )
    softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
    probs = np.exp(log_odds - softplus)
    residuals = weights * (probs - y)
    hess_weights = weights * probs * (1 - probs)
    hess_weights_t = np.ascontiguousarray(hess_weights.T)

    gradient = np.zeros((n_points, n_params))
    hessian = np.zeros((n_points, n_params, n_params))
    gradient[:, dense_cols] = residuals.T @ x
    hessian[:, dense_cols[:, None], dense_cols] = [
        (x_t * w) @ x for w in hess_weights_t
    ]
    for columns, slots in categoricals:
        by_slot = zip(
            columns, *_split_by_slot(slots, len(columns), residuals, hess_weights, x)
        )
        for column, slot_residuals, slot_hess_weights, slot_x in by_slot:
            cross_terms = slot_hess_weights.T @ slot_x
            hessian[:, column, dense_cols] = hessian[:, dense_cols, column] = (
                cross_terms
            )
            gradient[:, column], hessian[:, column, column] = (
                slot_residuals.sum(axis=0),
                cross_terms[:, -1],
            )
    for (columns, slots), (other_columns, other_slots) in itertools.combinations(
        categoricals, 2
    ):
        shape = len(columns) + 1, len(other_columns) + 1
        cells = np.ravel_multi_index((slots, other_slots), shape)
        cross_terms = [
            np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in hess_weights_t
        ]
        hessian[:, columns[:, None], other_columns] = np.array(cross_terms)[:, :-1, :-1]
    return np.einsum("ij,ij->j", weights, softplus - y * log_odds), gradient, hessian


def _split_by_slot(
    slots: np.ndarray, n_slots: int, *arrays: np.ndarray
) -> list[list[np.ndarray]]:
    """Group the rows of each array by one-hot index."""
    order = np.argsort(slots.astype(np.min_scalar_type(n_slots)), kind="stable")
    offsets = slots[order].searchsorted(np.arange(n_slots + 1)).tolist()
    sorted_arrays = [array.take(order, axis=0) for array in arrays]
    return [
        [array[start:end] for start, end in itertools.pairwise(offsets)]
        for array in sorted_arrays
    ]


def _standardise(batch: pa.RecordBatch, scaler: Mapping[str, Any]) -> np.ndarray:
    if scaler["fill"] is None:
        return np.zeros(len(batch))
    values = batch[scaler["name"]].to_numpy(zero_copy_only=False)
    imputed = np.where(np.isfinite(values), values, scaler["fill"])
    return (imputed - scaler["mean"]) / (scaler["deviation"] or 1.0)


def _slot_indices(batch: pa.RecordBatch, encoder: Mapping[str, Any]) -> np.ndarray:
    """Return each row's one-hot index. Levels unseen in training map to one past the last index."""
    frequent = encoder["own"]
    infrequent = encoder["pooled"]
    levels = pc.fill_null(batch[encoder["name"]], encoder["fill"])
    indices = (
        pc.index_in(levels, pa.array([*frequent, *infrequent], levels.type))
        .fill_null(-1)
        .to_numpy()
    )
    return np.where(
        indices < 0,
        len(frequent) + bool(infrequent),
        np.minimum(indices, len(frequent)),
    )


def _category_columns(
    preparation: Mapping[str, Any],
) -> Iterator[tuple[Mapping, np.ndarray]]:
    """Yield each categorical feature's encoder and the indices of its encoded columns."""
    start = len(preparation["numeric"])
    for encoder in preparation["categorical"]:
        end = start + len(encoder["own"]) + bool(encoder["pooled"])
        yield encoder, np.arange(start, end)
        start = end
