"""Training experiments on the panel of first-time buyers. None of them saves a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.config import (
    DEFAULT_TIMELINE,
    LABEL_COL,
    CUSTOMER_COL,
    PRODUCTION_FEATURES,
    SEED,
    SNAPSHOT_COL,
    TRAIN,
    Features,
    Timeline,
    get_features_by_name,
)
from secondcart.modeling.learners import (
    MAX_FIT_ROWS,
    Boosting,
    Forest,
    Learner,
    Logistic,
    create_learner,
)
from secondcart.modeling.preparation import MAX_LEVELS, MIN_LEVEL_ROWS, fit_preprocessor
from secondcart.modeling.training_set import (
    TrainingSet,
    build_train_validation_sets,
    filter_splits,
    build_modelling_rows,
)
from secondcart.operators.reshape import explode_records
from secondcart.operators.sampling import sample_exact_size, with_stratified_fold
from secondcart.plans.published import load_or_build_labels
from secondcart.sources.tables import ShopTables


def training_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    size: int = 25_000,
    seed: int = SEED,
) -> DataFrame:
    """Draw a reproducible uniform sample of customers from the training split."""
    return sample_exact_size(
        _train_labels(spark, data_dir, timeline), CUSTOMER_COL, size, seed
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    n_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign training customers to folds, stratified by label."""
    labels_df = _train_labels(spark, data_dir, timeline)
    return with_stratified_fold(labels_df, CUSTOMER_COL, LABEL_COL, n_folds, seed)


def numeric_preprocessing(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    features: tuple[str, ...] = PRODUCTION_FEATURES.names,
) -> DataFrame:
    """Impute and standardise numeric features using statistics from the training split only."""
    inputs = Features(numeric=get_features_by_name(features).numeric)
    panel = build_modelling_rows(
        ShopTables.at(spark, data_dir), inputs, timeline=timeline
    )
    scales = fit_preprocessor(filter_splits(panel, TRAIN), inputs).numeric
    return panel.select(
        CUSTOMER_COL,
        "split",
        *[scale.standardised().alias(scale.name) for scale in scales],
    )


def categorical_encoding(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    features: tuple[str, ...] = PRODUCTION_FEATURES.names,
    min_level_rows: int = MIN_LEVEL_ROWS,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Return the one-hot index per customer and feature, pooling levels rare in training."""
    inputs = Features(categorical=get_features_by_name(features).categorical)
    panel = build_modelling_rows(
        ShopTables.at(spark, data_dir), inputs, timeline=timeline
    )
    preprocessor = fit_preprocessor(
        filter_splits(panel, TRAIN), inputs, min_level_rows, max_levels
    )
    return explode_records(
        panel,
        [
            {
                CUSTOMER_COL: F.col(CUSTOMER_COL),
                "feature": enc.name,
                "split": F.col("split"),
                "level": enc.level(),
                "slot": enc.slot(),
                "is_pooled": enc.slot().eqNullSafe(len(enc.own)),
                "n_slots": enc.n_slots,
            }
            for enc in preprocessor.categorical
        ],
    )


def logistic_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    features: tuple[str, ...] = PRODUCTION_FEATURES.names,
) -> DataFrame:
    """Fit the class-balanced logistic model on the training split and score the whole panel."""
    return _score_panel(spark, data_dir, Logistic(), features, timeline)


def forest_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    features: tuple[str, ...] = PRODUCTION_FEATURES.names,
    max_fit_rows: int = MAX_FIT_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Fit the class-balanced random forest on the training split and score the whole panel."""
    forest = Forest(max_fit_rows=max_fit_rows, seed=seed)
    return _score_panel(spark, data_dir, forest, features, timeline).drop("weight")


def boosted_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    features: tuple[str, ...] = PRODUCTION_FEATURES.names,
    max_fit_rows: int = MAX_FIT_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Fit class-balanced boosted trees on the training split and score the whole panel."""
    boosting = Boosting(max_fit_rows=max_fit_rows, seed=seed)
    return _score_panel(spark, data_dir, boosting, features, timeline).drop("weight")


def _train_labels(spark: SparkSession, data_dir: str, timeline: Timeline) -> DataFrame:
    labels_df = load_or_build_labels(ShopTables.at(spark, data_dir), timeline)
    return filter_splits(labels_df, TRAIN).select(CUSTOMER_COL, SNAPSHOT_COL, LABEL_COL)


def _score_panel(
    spark: SparkSession,
    data_dir: str,
    learner: Learner,
    names: tuple[str, ...],
    timeline: Timeline,
) -> DataFrame:
    features = get_features_by_name(names)
    panel = build_modelling_rows(
        ShopTables.at(spark, data_dir), features, timeline=timeline
    )
    train_set = TrainingSet.learn(filter_splits(panel, TRAIN), features)
    weight = F.when(F.col("split") == TRAIN, train_set.balance.weight())
    return learner.fit(train_set).score_table(
        panel, CUSTOMER_COL, "split", LABEL_COL, weight.alias("weight")
    )
