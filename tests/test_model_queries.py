"""End-to-end tests for selection and modeling queries against brute-force reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from secondcart.config import (
    CANDIDATE_FEATURES,
    DEFAULT_TIMELINE,
    LABEL_COL,
    CUSTOMER_COL,
    PRODUCTION_FEATURES,
)
from secondcart.modeling import queries as modeling
from secondcart.operators.sampling import uniform
from secondcart.plans.panel import build_panel
from secondcart.plans.published import PANEL_TABLE
from secondcart.selection import queries as selection
from secondcart.sources.stored import Store
from secondcart.sources.tables import ShopTables
from tests import brute_force


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory):
    """Store the edge-case panel, relabeled so that short lead times predict repeat purchases."""
    store = Store(spark, str(tmp_path_factory.mktemp("panel")))
    repeat_prob = F.when(F.col("promised_lead_days") < 7, 0.8).otherwise(0.1)
    tables = ShopTables.at(spark, odd_dir)
    relabeled_df = build_panel(tables).withColumn(
        LABEL_COL, (uniform(0, CUSTOMER_COL) < repeat_prob).cast("int")
    )
    store.table(PANEL_TABLE).replace(
        relabeled_df, origin=tables.origin(DEFAULT_TIMELINE)
    )
    return store.root


@pytest.fixture(scope="module")
def panel(spark, folder):
    return (
        Store(spark, folder)
        .table(PANEL_TABLE)
        .read()
        .toPandas()
        .set_index(CUSTOMER_COL)
    )


@pytest.fixture(scope="module")
def train(panel):
    return panel[panel.split == "train"]


@pytest.fixture
def run(spark, folder):
    def run_query(query, **options):
        result = query(spark, folder, **options).toPandas()
        return result.set_index(result.columns[0], verify_integrity=True)

    return run_query


def build_design_matrix(train, feature_names):
    return brute_force.design(
        train, train, CANDIDATE_FEATURES.only(feature_names)
    ).droplevel(1, axis=1)


def test_sample_and_folds_contain_only_training_customers(run, train):
    sample = run(modeling.training_sample, size=50)
    folds = run(modeling.stratified_folds)
    assert len(sample) == 50 and sample[LABEL_COL].equals(
        train[LABEL_COL][sample.index]
    )
    assert folds[LABEL_COL].sort_index().equals(train[LABEL_COL].sort_index())
    assert (
        np.ptp(pd.crosstab(folds[LABEL_COL], folds.fold).to_numpy(), axis=1).max() <= 1
    )


def test_logistic_propensity_matches_brute_force(run, panel, train):
    scored = run(modeling.logistic_propensity).loc[panel.index]
    expected = brute_force.fit_and_score_logistic(train, panel, PRODUCTION_FEATURES)
    assert np.allclose(scored.score, expected, atol=1e-4)
    assert list(scored.groupby(LABEL_COL).weight.sum()) == pytest.approx(
        [len(train) / 2] * 2
    )
    assert scored.weight.notna().equals(scored.split == "train")
