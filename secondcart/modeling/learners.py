"""Model families with their hyperparameters, search spaces and training logic.

Repeat customers are rare, so every family uses balanced class weights.
"""

from __future__ import annotations

import logging
import math
import random
from abc import ABC, abstractmethod
from dataclasses import astuple, dataclass, replace
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from secondcart.config import SEED
from secondcart.modeling.models import (
    BoostedModel,
    ChanceModel,
    ForestModel,
    LinearModel,
    PropensityModel,
)
from secondcart.modeling.sweep import LogisticSweep, Subset
from secondcart.modeling.training_set import TrainingSet

logger = logging.getLogger(__name__)

PENALTIES = ("l1", "l2")

# Maximum tree depth supported by Spark ML.
MAX_TREE_DEPTH = 30

# A forest grows by about 20 nodes per training row and must fit in memory on a single machine.
MAX_FIT_ROWS = 100_000


@dataclass(frozen=True)
class Learner(ABC):
    """A model family configured with one set of hyperparameters."""

    name: ClassVar[str]

    def fit(self, training_set: TrainingSet) -> PropensityModel:
        """Fit a model. With no features or only one class, return one that always scores 0.5."""
        training_set = self.rows_to_fit(training_set)
        if training_set.can_teach:
            return self._fit(training_set)
        logger.warning("%s has no inputs or only one label to learn from", self.name)
        return LinearModel.undecided(training_set.preparation)

    def draw(self, rng: random.Random) -> Learner:
        """Return a learner of this family with hyperparameters sampled from its search space."""
        return self

    def drawn(self) -> dict[str, float | str]:
        """Return the hyperparameters that ``draw`` samples, keyed by their names in reports."""
        return {}

    def rows_to_fit(self, training_set: TrainingSet) -> TrainingSet:
        """Return the training set, downsampled if the family defines ``max_fit_rows``."""
        return training_set

    @abstractmethod
    def _fit(self, training_set: TrainingSet) -> PropensityModel:
        """Fit on a training set that contains both classes."""


@dataclass(frozen=True)
class Dummy(Learner):
    """Random baseline classifier."""

    name: ClassVar[str] = "dummy"
    seed: int = SEED

    def _fit(self, training_set: TrainingSet) -> ChanceModel:
        positive_rate = training_set.balance.n_positive / training_set.balance.n_rows
        return ChanceModel(training_set.preparation, positive_rate, self.seed)


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression that minimizes the penalty plus ``c`` times the weighted log loss.

    The ``l2`` penalty is half the sum of squared coefficients, and ``l1`` is the sum of their
    absolute values. The intercept is not regularized.
    """

    name: ClassVar[str] = "logistic"
    c: float = 1.0
    penalty: str = "l2"

    def __post_init__(self) -> None:
        if self.c <= 0 or self.penalty not in PENALTIES:
            raise ValueError(
                f"c must be positive and penalty one of {PENALTIES}: {self}"
            )

    def draw(self, rng: random.Random) -> Logistic:
        return Logistic(_log_uniform(rng, 0.001, 100), rng.choice(PENALTIES))

    def drawn(self) -> dict[str, float | str]:
        return {"c": self.c, "penalty": self.penalty}

    def _fit(self, training_set: TrainingSet) -> LinearModel:
        all_rows = Subset(F.lit(True), training_set.preparation)
        sweep = LogisticSweep(
            training_set.rows, [all_rows], [training_set.balance], [astuple(self)]
        )
        *coefficients, intercept = sweep.fit().ravel().tolist()
        return LinearModel(training_set.preparation, coefficients, intercept)


@dataclass(frozen=True, kw_only=True)
class TreeLearner(Learner, ABC):
    """Base class for tree ensembles.

    Training uses a random sample of at most ``max_fit_rows`` customers; scoring covers all of them.
    """

    max_fit_rows: int = MAX_FIT_ROWS
    seed: int = SEED

    def rows_to_fit(self, training_set: TrainingSet) -> TrainingSet:
        return training_set.at_most(self.max_fit_rows, self.seed)


@dataclass(frozen=True)
class Forest(TreeLearner):
    """Random forest that considers sqrt(n) of the n encoded columns at each split."""

    name: ClassVar[str] = "forest"
    n_trees: int = 300
    max_depth: int = MAX_TREE_DEPTH
    min_leaf_rows: int = 20

    def draw(self, rng: random.Random) -> Forest:
        return replace(
            self,
            n_trees=rng.randint(200, 599),
            max_depth=rng.choice((6, 10, 16, MAX_TREE_DEPTH)),
            min_leaf_rows=rng.randint(10, 59),
        )

    def drawn(self) -> dict[str, float | str]:
        return {
            "trees": self.n_trees,
            "depth": self.max_depth,
            "leaf_rows": self.min_leaf_rows,
        }

    def _fit(self, training_set: TrainingSet) -> ForestModel:
        classifier = RandomForestClassifier(
            weightCol="weight",
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=self.seed,
        )
        # Copy the model to drop its training summary, which references the session and its data.
        return ForestModel(
            training_set.preparation, classifier.fit(training_set.design).copy()
        )


@dataclass(frozen=True)
class Boosting(TreeLearner):
    """Gradient-boosted trees with early stopping on a 10% validation split.

    Training stops after ``patience`` trees without improvement. Spark ML grows trees level-wise,
    so the depth is the smallest that allows ``max_leaves``. It also has no warm start, so a model
    that is still improving is retrained with three times as many trees.
    """

    name: ClassVar[str] = "boosting"
    max_trees: int = 100
    learning_rate: float = 0.1
    max_leaves: int = 31
    min_leaf_rows: int = 20
    patience: int = 10

    def draw(self, rng: random.Random) -> Boosting:
        return replace(
            self,
            learning_rate=_log_uniform(rng, 0.01, 0.3),
            max_leaves=rng.randint(15, 62),
            min_leaf_rows=rng.randint(20, 79),
        )

    def drawn(self) -> dict[str, float | str]:
        return {
            "rate": self.learning_rate,
            "leaves": self.max_leaves,
            "leaf_rows": self.min_leaf_rows,
        }

    def _fit(self, training_set: TrainingSet) -> BoostedModel:
        classifier = GBTClassifier(
            weightCol="weight",
            stepSize=self.learning_rate,
            maxDepth=math.ceil(math.log2(self.max_leaves)),
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )
        train_df = training_set.design.filter("NOT spare")
        validation_df = training_set.design.filter("spare")
        n_trees = self.patience + 2
        while True:
            ensemble = classifier.setMaxIter(min(n_trees, self.max_trees)).fit(train_df)
            best_n_trees = 1 + np.argmin(ensemble.evaluateEachIteration(validation_df))
            if n_trees >= min(self.max_trees, best_n_trees + self.patience):
                return BoostedModel(training_set.preparation, ensemble)
            n_trees *= 3


def create_learner(
    name: str, seed: int = SEED, max_fit_rows: int = MAX_FIT_ROWS
) -> Learner:
    """Create a learner for the named model family with default hyperparameters."""
    tree_learners = [
        learner_cls(seed=seed, max_fit_rows=max_fit_rows)
        for learner_cls in (Forest, Boosting)
    ]
    families = {
        learner.name: learner for learner in (Dummy(seed), Logistic(), *tree_learners)
    }
    if name not in families:
        raise ValueError(
            f"the model family must be one of {list(families)}, not {name}"
        )
    return families[name]


def _log_uniform(rng: random.Random, low: float, high: float) -> float:
    return low * (high / low) ** rng.random()
