"""Fitted models that bundle their preprocessor and score raw features in batch or streaming."""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import MLReadable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.config import LABEL_COL, CUSTOMER_COL, Features
from secondcart.modeling import forest_kernels, kernels
from secondcart.modeling.preparation import Preparation, with_all_features
from secondcart.operators.sampling import uniform
from secondcart.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class PropensityModel(ABC):
    """Base class for models that predict the probability of a repeat purchase."""

    preparation: Preparation

    @property
    def features(self) -> Features:
        """The raw input features, in the order the model expects."""
        return self.preparation.features

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, treating absent features as missing values. Other columns pass through."""
        return self._score(with_all_features(df, self.features))

    def score_labelled(self, df: DataFrame) -> DataFrame:
        """Add the ``score`` and ``label`` columns required for evaluation."""
        return self.score(df).withColumn("label", F.col(LABEL_COL))

    def score_table(self, df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
        """Like ``score``, but suited to large tables. Return ``passthrough_cols`` and ``score``."""
        return self.score(df).select(*passthrough_cols, "score")

    def swap_scorer(self, spark: SparkSession) -> kernels.SwapScorer | None:
        """Return a batch scorer that permutes each feature in turn, or ``None`` if unsupported."""
        return None

    @abstractmethod
    def importances(self) -> dict[str, float]:
        """Return the importance of each raw input feature."""

    @abstractmethod
    def save(self, model_dir: str) -> dict[str, Any]:
        """Write any model artifacts to ``model_dir`` and return the remaining state."""

    @classmethod
    def load(
        cls, preprocessor: Preparation, state: Mapping[str, Any], model_dir: str
    ) -> PropensityModel:
        """Restore a model from the state and artifacts produced by ``save``."""
        return cls(preprocessor, **state)

    @abstractmethod
    def _score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` to a DataFrame that contains every feature column."""


@dataclass(frozen=True)
class LinearModel(PropensityModel):
    """Logistic regression model scored as one column expression, without assembling a vector."""

    coefficients: Sequence[float]
    intercept: float

    @classmethod
    def undecided(cls, preprocessor: Preparation) -> LinearModel:
        """Return a model with all-zero coefficients that scores every row 0.5."""
        return cls(preprocessor, [0.0] * len(preprocessor.column_owners), 0.0)

    def importances(self) -> dict[str, float]:
        """Return the sum of absolute coefficients for each input feature."""
        return self.preparation.sum_by_feature(self.coefficients)

    def save(self, model_dir: str) -> dict[str, Any]:
        return {"coefficients": list(self.coefficients), "intercept": self.intercept}

    def swap_scorer(self, spark: SparkSession) -> kernels.SwapScorer:
        weights = np.array(self.coefficients), self.intercept
        return functools.partial(
            kernels.swapped_linear_scores, asdict(self.preparation), *weights
        )

    def _score(self, df: DataFrame) -> DataFrame:
        log_odds = self.preparation.weighted_sum(self.coefficients) + self.intercept
        return df.withColumn("score", 1 / (1 + F.exp(-log_odds)))


@dataclass(frozen=True)
class TreeModel(PropensityModel, ABC):
    """Base class for models backed by a Spark ML tree ensemble."""

    ensemble_type: ClassVar[type[MLReadable]]
    ensemble: GBTClassificationModel | RandomForestClassificationModel

    def importances(self) -> dict[str, float]:
        """Return each input feature's share of the total impurity reduction."""
        return self.preparation.sum_by_feature(
            self.ensemble.featureImportances.toArray()
        )

    def save(self, model_dir: str) -> dict[str, Any]:
        self.ensemble.save(f"{model_dir}/trees")
        return {}

    @classmethod
    def load(
        cls, preprocessor: Preparation, state: Mapping[str, Any], model_dir: str
    ) -> TreeModel:
        return cls(preprocessor, cls.ensemble_type.load(f"{model_dir}/trees"))

    def _score(self, df: DataFrame) -> DataFrame:
        vector = array_to_vector(self.preparation.columns())
        features_df = df.drop("score").select(
            F.struct("*").alias("row"), vector.alias("features")
        )
        predictions_df = self.ensemble.transform(features_df)
        return predictions_df.select(
            "row.*", vector_to_array("probability")[1].alias("score")
        )


class BoostedModel(TreeModel):
    """Gradient-boosted trees."""

    ensemble_type = GBTClassificationModel


class ForestModel(TreeModel):
    """A random forest."""

    ensemble_type = RandomForestClassificationModel

    def score_table(self, df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
        passthrough_struct = F.struct(*passthrough_cols).alias("kept")
        features_df = with_all_features(df, self.features)
        features_df = features_df.select(
            passthrough_struct, *self.preparation.raw_columns()
        )
        forest = self._flattened(df.sparkSession)
        score_batches = functools.partial(
            forest_kernels.scored_rows, asdict(self.preparation), forest
        )
        schema = features_df.select("kept", F.lit(0.0).alias("score")).schema
        return features_df.mapInArrow(score_batches, schema).select("kept.*", "score")

    def swap_scorer(self, spark: SparkSession) -> kernels.SwapScorer:
        feature_indices = np.array(
            [self.features.names.index(name) for name in self.preparation.column_owners]
        )
        return functools.partial(
            forest_kernels.swapped_scores,
            asdict(self.preparation),
            self._flattened(spark),
            feature_indices,
        )

    def _flattened(self, spark: SparkSession) -> forest_kernels.FlatForest:
        """Convert the trees to arrays by saving the Spark ML model and reading its node table."""
        model_dir = new_scratch_path(spark, "forest")
        self.ensemble.save(model_dir)
        node = F.col("nodeData")
        nodes_df = spark.read.parquet(f"{model_dir}/data").select(
            F.col("treeID").alias("tree"),
            node["id"].alias("node"),
            node["leftChild"].alias("left"),
            node["rightChild"].alias("right"),
            node["split"]["featureIndex"].alias("column"),
            F.get(node["split"]["leftCategoriesOrThreshold"], 0).alias("threshold"),
            node["impurityStats"][0].alias("negative"),
            node["impurityStats"][1].alias("positive"),
        )
        return forest_kernels.flatten(
            nodes_df.toArrow(), len(self.preparation.column_owners)
        )


@dataclass(frozen=True)
class ChanceModel(PropensityModel):
    """Random baseline that scores 1 with probability equal to the training base rate, else 0."""

    positive_rate: float
    seed: int

    def importances(self) -> dict[str, float]:
        """Return zero for every input feature."""
        return dict.fromkeys(self.features.names, 0.0)

    def save(self, model_dir: str) -> dict[str, Any]:
        return {"positive_rate": self.positive_rate, "seed": self.seed}

    def _score(self, df: DataFrame) -> DataFrame:
        is_positive = uniform(self.seed, CUSTOMER_COL) < self.positive_rate
        return df.withColumn("score", is_positive.cast("double"))


MODEL_TYPES = {
    cls.__name__: cls for cls in (LinearModel, ForestModel, BoostedModel, ChanceModel)
}
