"""The approximate reports stay within their documented error bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest

from secondcart.evaluation.metrics import ranking_metrics, estimate_auc
from secondcart.evaluation.queries import approx_auc, score_metrics
from secondcart.exploration.queries import approx_active_buyers, approx_order_quantiles
from secondcart.plans.queries import approx_zip_centroids
from secondcart.statements import definition
from tests import brute_force
from tests.support import collect_by_key, connect_duckdb, get_sample_dir


def assert_near_rank(estimate, values, probability, rank_tolerance):
    values, n = sorted(values), len(values)
    lower_bound = values[max(1, math.floor((probability - rank_tolerance) * n)) - 1]
    upper_bound = values[min(n, math.ceil((probability + rank_tolerance) * n) + 1) - 1]
    assert lower_bound <= estimate <= upper_bound


@pytest.fixture(scope="module")
def sample_orders():
    with connect_duckdb(get_sample_dir("sf0.1")) as connection:
        orders = connection.sql(definition("order_enrichment")).df()
    month = orders.order_purchase_timestamp.dt.to_period("M").dt.start_time.dt.date
    return orders.assign(month=month).dropna(subset="month")


def test_ranking_metrics_match_hand_computed_values(spark):
    rows = [("mixed", i / 5, label) for i, label in enumerate([None, 0, 1, 0, 1, 2])]
    scored = spark.createDataFrame(
        [*rows, ("none", 0.1, 0)], "g string, score double, label int"
    )
    metrics = collect_by_key(ranking_metrics(scored, ["g"]), "g")
    assert metrics["mixed"][1:] == pytest.approx((4, 2, 0.75, 5 / 6, 2, 0.5, 0.5, 0.5))
    assert metrics["none"][1:] == (1, 0, None, None, 0, 0, 0, 0)


def test_estimate_auc_handles_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(30_000) < 0.05).astype("int32")
    scores = rng.normal(size=len(labels)) + labels
    cases = {
        "smooth": (labels, scores),
        "tied": (labels, scores.round()),
        "crowded": (labels, np.where(scores > 3, 1e9, 0.5 + 1e-12 * scores)),
        "tiny": (np.array([0, 1, 0, 1, 1, 0, 0], "int32"), np.arange(7.0) // 2),
        "one label": (np.zeros(3, "int32"), np.arange(3.0)),
    }
    tables = [
        pa.table({"g": [g] * len(y), "label": y, "score": s})
        for g, (y, s) in cases.items()
    ]
    estimates = collect_by_key(
        estimate_auc(spark.createDataFrame(pa.concat_tables(tables)), ["g"]), "g"
    )
    assert estimates.pop("one label")[1:] == (3, 0, None)
    for name, row in estimates.items():
        assert (row.n, row.n_positive) == (len(cases[name][0]), cases[name][0].sum())
        assert row.auc == pytest.approx(brute_force.auc(*cases[name]), abs=0.0014)


def test_approx_auc_is_close_to_exact_auc(spark, odd_dir):
    estimates = collect_by_key(approx_auc(spark, odd_dir), "model_name")
    exact = collect_by_key(score_metrics(spark, odd_dir), "model_name")
    assert set(estimates) == set(exact)
    for name, row in exact.items():
        assert estimates[name][1:] == pytest.approx(
            (row.n, row.n_positive, row.auc), abs=0.002
        )


def test_approx_zip_centroids_are_within_rank_tolerance(spark, odd_dir, odd_rows):
    key = "geolocation_zip_code_prefix"
    centroids = collect_by_key(approx_zip_centroids(spark, odd_dir), key)
    assert sum(row.n_points for row in centroids.values()) == len(
        odd_rows["geolocation"]
    )
    assert centroids.pop("77777")[1:] == (1, None, None)
    for prefix, row in centroids.items():
        points = [
            point
            for point in odd_rows["geolocation"]
            if point[key].rjust(5, "0") == prefix
        ]
        for axis in ("lat", "lng"):
            values = np.array([point[f"geolocation_{axis}"] for point in points], float)
            assert_near_rank(row[axis], values[np.isfinite(values)], 0.5, 0.01)


def test_approx_order_quantiles_are_within_rank_tolerance(spark, sample_orders):
    rows = approx_order_quantiles(spark, get_sample_dir("sf0.1")).collect()
    assert len(rows) == 2 * sample_orders.month.nunique()
    for row in rows:
        values = sample_orders[sample_orders.month == row.order_month][
            row.measure
        ].dropna()
        assert row.n == len(values)
        for name, probability in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert_near_rank(row[name], values, probability, 0.005)


def test_approx_active_buyers_are_close_to_exact_distinct_counts(spark, sample_orders):
    known_orders = sample_orders.dropna(subset="customer_unique_id")
    rows = approx_active_buyers(spark, get_sample_dir("sf0.1")).collect()
    assert sum(row.n_orders for row in rows) == len(known_orders)
    for row in rows:
        monthly_buyers = known_orders.customer_unique_id[
            known_orders.month == row.order_month
        ].nunique()
        cumulative_buyers = known_orders.customer_unique_id[
            known_orders.month <= row.order_month
        ].nunique()
        assert row[2:] == pytest.approx((monthly_buyers, cumulative_buyers), rel=0.05)
