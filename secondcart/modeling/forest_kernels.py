"""Random forest inference on Arrow batches. This module is pickled by value with each job.

A large forest does not fit in the CPU cache, so row-by-row scoring is memory-bound. These kernels
instead score a whole batch one tree at a time. Votes are summed in the same order as in Spark ML,
so the scores match exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from secondcart.modeling.kernels import build_design_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of traversal steps to take before filtering out rows that have reached a leaf.
STRIDE = 4


class Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node, with parents before children.

    A row goes right if its bin in ``column`` is greater than ``cut``. Both ``children`` of a leaf
    point to the leaf itself. ``votes`` holds the two class probabilities.
    """

    column: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    is_split: np.ndarray
    votes: np.ndarray


class FlatForest(NamedTuple):
    """Flattened trees and the ascending bin thresholds of each encoded column."""

    trees: Sequence[Tree]
    thresholds: Sequence[np.ndarray]


def flatten(nodes: pa.Table, n_columns: int) -> FlatForest:
    """Build a forest from a table with one row per node. A negative ``column`` marks a leaf."""
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    node, column, threshold = (
        nodes[name].to_numpy() for name in ("node", "column", "threshold")
    )
    split_bins = np.zeros(len(nodes), int)
    thresholds = []
    for col_idx in range(n_columns):
        split_nodes = np.flatnonzero(column == col_idx)
        unique_thresholds, split_bins[split_nodes] = np.unique(
            threshold[split_nodes], return_inverse=True
        )
        thresholds.append(unique_thresholds)
    is_split = column >= 0
    children = np.column_stack(
        [np.where(is_split, nodes[side], node) for side in ("left", "right")]
    )
    weights = np.column_stack([nodes["negative"], nodes["positive"]])
    total = weights.sum(axis=1, keepdims=True)
    votes = np.divide(weights, total, out=np.zeros_like(weights), where=total != 0)
    fields = (
        column.clip(0),
        split_bins.astype(_bin_type(thresholds)),
        children,
        is_split,
        votes,
    )
    roots = np.flatnonzero(node == 0)[1:]
    return FlatForest(
        list(map(Tree, *[np.split(field, roots) for field in fields])), thresholds
    )


def scored_rows(
    preparation: Mapping[str, Any],
    forest: FlatForest,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the passthrough column ``kept`` and each row's ``score``."""
    for batch in batches:
        bins = _bin_features(preparation, forest, batch)
        n_rows, n_columns = bins.shape
        row_offsets = np.arange(n_rows) * n_columns
        roots = np.zeros(n_rows, np.intp)
        votes = np.zeros((n_rows, 2))
        for tree in map(_widen_indices, forest.trees):
            votes += tree.votes.take(
                _find_leaves(tree, bins, row_offsets, roots), axis=0
            )
        yield pa.record_batch(
            {"kept": batch["kept"], "score": votes[:, 1] / votes.sum(axis=1)}
        )


def swapped_scores(
    preparation: Mapping[str, Any],
    forest: FlatForest,
    owners: np.ndarray,
    own: pa.RecordBatch,
    donors: pa.RecordBatch,
) -> np.ndarray:
    """Return a row of baseline scores, then one row per feature swapped in from ``donors``.

    ``owners`` maps each encoded column to its input feature index. In most trees a permuted row
    reaches the same leaf as the original. Only rows whose paths diverge are traversed again,
    starting at the first node where they differ.
    """
    bins = _bin_features(preparation, forest, own)
    donor_bins = _bin_features(preparation, forest, donors)
    n_rows, n_columns = bins.shape
    n_features = len(preparation["numeric"]) + len(preparation["categorical"])
    permuted_bins = np.where(
        owners == np.arange(-1, n_features)[:, None, None], donor_bins, bins
    )
    votes = np.zeros((len(permuted_bins) * n_rows, 2))
    for tree in map(_widen_indices, forest.trees):
        row, node, goes_right, baseline_leaves = _decision_paths(tree, bins)
        column = tree.column.take(node)
        diverged = np.flatnonzero(
            (donor_bins.take(row * n_columns + column) > tree.cut.take(node))
            != goes_right
        )
        leaves = np.tile(baseline_leaves, len(permuted_bins))
        np.minimum.at(
            leaves,
            (owners[column[diverged]] + 1) * n_rows + row[diverged],
            node[diverged],
        )
        rerouted = np.flatnonzero(tree.is_split.take(leaves))
        leaves[rerouted] = _find_leaves(
            tree, permuted_bins, rerouted * n_columns, leaves[rerouted]
        )
        votes += tree.votes.take(leaves, axis=0)
    return (votes[:, 1] / votes.sum(axis=1)).reshape(len(permuted_bins), n_rows)


def _bin_type(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))


def _bin_features(
    preparation: Mapping[str, Any], forest: FlatForest, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the bin index (number of thresholds below the value) per row and encoded column."""
    columns = build_design_matrix(batch, preparation, len(forest.thresholds))
    bins = np.empty(columns.shape[::-1], _bin_type(forest.thresholds))
    for col_idx, thresholds in enumerate(forest.thresholds):
        bins[:, col_idx] = thresholds.searchsorted(columns[col_idx])
    return bins


def _widen_indices(tree: Tree) -> Tree:
    """Cast the compact serialized indices to ``intp`` once, so NumPy does not cast at each step."""
    return tree._replace(
        column=tree.column.astype(np.intp), children=tree.children.astype(np.intp)
    )


def _find_leaves(
    tree: Tree, bins: np.ndarray, row_offsets: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Return the leaf each row reaches from ``node``, given its flat offset into ``bins``."""
    leaves = np.empty_like(node)
    row_indices = np.arange(len(node))
    while row_indices.size:
        for _ in range(STRIDE):
            goes_right = bins.take(
                row_offsets + tree.column.take(node)
            ) > tree.cut.take(node)
            node = tree.children.take(2 * node + goes_right)
        leaves[row_indices] = node
        active = np.flatnonzero(tree.is_split.take(node))
        row_indices = row_indices.take(active)
        row_offsets = row_offsets.take(active)
        node = node.take(active)
    return leaves


def _decision_paths(tree: Tree, bins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row, node and branch direction of every traversal step, plus each row's leaf."""
    n_rows, n_columns = bins.shape
    row = np.arange(n_rows)
    node = np.zeros(n_rows, np.intp)
    steps = []
    leaves = np.empty_like(node)
    while row.size:
        goes_right = bins.take(
            row * n_columns + tree.column.take(node)
        ) > tree.cut.take(node)
        steps.append((row, node, goes_right))
        leaves[row] = node = tree.children.take(2 * node + goes_right)
        active = np.flatnonzero(tree.is_split.take(node))
        row, node = row.take(active), node.take(active)
    return *map(np.concatenate, zip(*steps)), leaves
