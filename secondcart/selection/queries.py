"""Reports on the candidate features. Statistics come from the training split only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.config import (
    CANDIDATE_FEATURES,
    DEFAULT_TIMELINE,
    SEED,
    TRAIN,
    Features,
    Timeline,
    get_features_by_name,
)
from secondcart.modeling.learners import MAX_FIT_ROWS, Forest
from secondcart.modeling.models import PropensityModel
from secondcart.modeling.preparation import NumericScale, fit_preprocessor
from secondcart.modeling.training_set import (
    TrainingSet,
    build_train_validation_sets,
    filter_splits,
    build_modelling_rows,
)
from secondcart.operators.reshape import create_report_df
from secondcart.plans.published import load_or_build_panel
from secondcart.sources.tables import ShopTables


def _load_nonconstant_numeric_features(
    spark: SparkSession,
    data_dir: str,
    feature_names: tuple[str, ...],
    timeline: Timeline,
) -> tuple[DataFrame, list[NumericScale]]:
    numeric_features = Features(numeric=get_features_by_name(feature_names).numeric)
    train = build_modelling_rows(
        ShopTables.at(spark, data_dir), numeric_features, [TRAIN], timeline
    )
    return train, [
        scale
        for scale in fit_preprocessor(train, numeric_features).numeric
        if scale.varies
    ]


def _build_importance_report(spark: SparkSession, model: PropensityModel) -> DataFrame:
    source_features = model.preparation.column_owners
    ranking = sorted(model.importances().items(), key=lambda item: -item[1])
    return create_report_df(
        spark,
        [
            (name, source_features.count(name), importance)
            for name, importance in ranking
        ],
        "feature string, n_columns int, importance double",
    )
