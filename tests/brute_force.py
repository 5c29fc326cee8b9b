"""Naive single-machine reference implementations for verifying the Spark jobs' statistics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from secondcart.config import Features


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean(np.sign(score_diffs)) + 1) / 2


def deciles(n_rows: int) -> list[int]:
    """Assign each ascending rank to the first decile whose upper bound it does not exceed."""
    k = min(10, n_rows)
    return [
        min(d for d in range(1, k + 1) if i * k <= d * (n_rows - 1))
        for i in range(n_rows)
    ]


def design(
    train_df: pd.DataFrame, df: pd.DataFrame, features: Features
) -> pd.DataFrame:
    """Build the design matrix for ``df`` with preprocessing fitted on ``train_df``.

    Columns are labelled (feature, level).
    """
    columns = {}
    for name in features.numeric:
        train_values, values = (
            frame[name].astype(float).replace([np.inf, -np.inf], np.nan)
            for frame in (train_df, df)
        )
        median = train_values.quantile(0.5)
        imputed = train_values.fillna(median)
        scale = imputed.std(ddof=0) if train_values.nunique() > 1 else 1.0
        columns[name, ""] = ((values.fillna(median) - imputed.mean()) / scale).fillna(
            0.0
        )
    for name in features.categorical:
        mode = min(train_df[name].mode())
        counts = train_df[name].fillna(mode).value_counts().sort_index()
        for level in counts.index[counts >= 200]:
            columns[name, level] = df[name].fillna(mode) == level
        if (counts < 200).any():
            columns[name, "(pooled)"] = (
                df[name].fillna(mode).isin(counts.index[counts < 200])
            )
    return pd.DataFrame(columns).astype(float)


def logistic(
    x: np.ndarray, y: np.ndarray, c: float = 1.0, penalty: str = "l2"
) -> np.ndarray:
    """Fit class-balanced logistic regression using accelerated proximal gradient descent.

    Return the coefficients with the intercept last.
    """
    x = np.column_stack([x, np.ones(len(x))])
    y = np.asarray(y)
    weight = c * np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    step = 4 / np.linalg.eigvalsh(x.T @ (x * weight[:, None])).max()
    current = lookahead = np.zeros(x.shape[1])
    for _ in range(50_000):
        updated = lookahead - step * x.T @ (
            weight * (1 / (1 + np.exp(-x @ lookahead)) - y)
        )
        slopes = updated[:-1]
        updated[:-1] = (
            slopes / (1 + step)
            if penalty == "l2"
            else slopes - slopes.clip(-step, step)
        )
        if np.abs(updated - lookahead).max() < 1e-9:
            break
        current, lookahead = updated, updated + 0.95 * (updated - current)
    return updated


def fit_and_score_logistic(
    train_df: pd.DataFrame, df: pd.DataFrame, features: Features, **settings: object
) -> np.ndarray:
    """Fit preprocessing and logistic regression on ``train_df``, then score ``df``."""
    coef = logistic(
        design(train_df, train_df, features).to_numpy(), train_df.is_repeat, **settings
    )
    log_odds = (design(train_df, df, features).to_numpy() * coef[:-1]).sum(axis=1)
    return 1 / (1 + np.exp(-log_odds - coef[-1]))
