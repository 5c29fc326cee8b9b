"""Tests for statistical functions, using inputs small enough to verify by hand."""

import math

import numpy as np
import pytest

from secondcart.evaluation.calibration import calibrate, with_brier_scores
from secondcart.evaluation.metrics import roc_points
from secondcart.evaluation.queries import probability_calibration, score_outcomes
from secondcart.exploration.distributions import compute_histograms
from secondcart.exploration.queries import capped_counts
from secondcart.operators.reshape import create_report_df
from secondcart.sources.schemas import TABLES
from tests.made_up import make_purchase_histories, write_tables
from tests.support import assert_same_rows

SCORE_SCHEMA = "model string, score double, label int"


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(spark):
    rows = [("m", value) for value in (0, 1, 2, 7, 8)]
    values_df = create_report_df(spark, rows, "measure string, value double")
    bins = compute_histograms(values_df, 4).orderBy("bin").collect()
    assert [row[2:] for row in bins] == [(0, 2, 2), (2, 4, 1), (4, 6, 0), (6, 8, 2)]


def test_mean_review_scores_round_half_to_even(spark, tmp_path):
    pairs = {"a1": (1, 2), "b1": (2, 3), "c1": (3, 4), "d1": (4, 5)}
    reviews = [
        {"order_id": o, "review_score": n}
        for o, scores in pairs.items()
        for n in scores
    ]
    tables = make_purchase_histories(**dict.fromkeys("abcd", ["2018-01-01"])) | {
        "order_reviews": reviews
    }
    counts = capped_counts(
        spark, write_tables(tmp_path, dict.fromkeys(TABLES, ()) | tables)
    )
    assert dict(counts.where("measure = 'review_score'")["value", "n"].collect()) == {
        2: 2,
        4: 2,
    }


def test_tied_scores_form_one_diagonal_roc_segment(spark):
    scores = [("m", 0.9, 1), ("m", 0.5, 1), ("m", 0.5, 0), ("m", 0.1, 0)]
    curve = roc_points(create_report_df(spark, scores, SCORE_SCHEMA)).orderBy("point")
    expected = [(None, 0, 0), (0.9, 0, 0.5), (0.5, 0.5, 1), (0.1, 1, 1)]
    assert curve["threshold", "fpr", "tpr"].collect() == expected


def test_calibration_pools_adjacent_violators_and_interpolates(spark):
    fit_rows = [
        ("m", 1, 0),
        ("m", 2, 1),
        ("m", 3, 0),
        ("m", 3, 0),
        ("m", 3, 0),
        ("m", 5, 1),
    ]
    holdout_rows = [
        ("m", 0, 0),
        ("m", 2.5, 0),
        ("m", 4, 1),
        ("m", 9, 1),
        ("new", 0.5, 1),
    ]
    calibrated = calibrate(
        *[create_report_df(spark, r, SCORE_SCHEMA) for r in (fit_rows, holdout_rows)],
        "model"
    )
    brier_scores = (2.5**2 + 3**2 + 8**2) / 4, (0.25**2 + 0.375**2) / 4
    expected = [
        (*row, p, *brier_scores)
        for row, p in zip(holdout_rows, (0.0, 0.25, 0.625, 1.0))
    ]
    actual = with_brier_scores(calibrated, "model").collect()
    assert sorted(actual) == [*expected, (*holdout_rows[-1], None, 0.25, None)]


def test_calibration_report_matches_isotonic_max_min_formula(spark, odd_dir):
    outcomes = score_outcomes(spark, odd_dir).toPandas()
    fit_end = sorted(set(outcomes.snapshot_date))[2]
    expected = []
    for name, rows in outcomes.groupby("model_name"):
        counts = (
            rows[rows.snapshot_date <= fit_end]
            .groupby("score")
            .label.agg(["sum", "size"])
        )
        cum_positives, cum_sizes = (
            np.cumsum([0, *counts[column]]) for column in counts
        )
        means = (cum_positives[1:] - cum_positives[:-1, None]) / np.maximum(
            cum_sizes[1:] - cum_sizes[:-1, None], 1
        )
        curve = [means[: i + 1, i:].min(axis=1).max() for i in range(len(counts))]
        for score in rows.score[rows.snapshot_date > fit_end]:
            expected.append(
                (name, score, np.interp(score, counts.index, curve) if curve else None)
            )
    actual = probability_calibration(spark, odd_dir, fit_end=fit_end)
    assert_same_rows(actual["model_name", "score", "probability"].collect(), expected)
