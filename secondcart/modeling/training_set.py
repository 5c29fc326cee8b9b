"""Labelled training data with its fitted preprocessor and class balance."""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.concurrency import run_concurrently
from secondcart.config import (
    DEFAULT_TIMELINE,
    LABEL_COL,
    CUSTOMER_COL,
    SNAPSHOT_COL,
    SPLITS,
    TRAIN,
    VALIDATION,
    Features,
    Timeline,
)
from secondcart.modeling.preparation import Preparation, fit_preprocessor
from secondcart.operators.sampling import sample_exact_size
from secondcart.plans.published import load_or_build_panel
from secondcart.sources.scratch import checkpoint_reliably, materialize
from secondcart.sources.tables import ShopTables

# Learners scan their data many times, so partitions should be neither tiny nor too big to cache.
MIN_TASK_ROWS = 2_000
MAX_TASK_ROWS = 250_000


@dataclass(frozen=True)
class ClassBalance:
    """Row counts of the negative and positive classes."""

    n_negative: int
    n_positive: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassBalance:
        """Count the rows of each class in ``df``."""
        return cls(
            *df.agg(
                *[F.count_if(F.col(LABEL_COL) == label) for label in (0, 1)]
            ).first()
        )

    @property
    def n_rows(self) -> int:
        """The total number of labelled rows."""
        return self.n_negative + self.n_positive

    @property
    def weights(self) -> list[float]:
        """Balanced class weights for labels 0 and 1, giving each class half of the total weight."""
        return [
            self.n_rows / (2 * n) if n else 0.0
            for n in (self.n_negative, self.n_positive)
        ]

    def weight(self) -> Column:
        """Return each row's class weight."""
        negative_weight, positive_weight = self.weights
        return F.when(F.col(LABEL_COL) == 1, positive_weight).otherwise(negative_weight)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with their preprocessor and class balance, reusable across learners."""

    rows: DataFrame
    preparation: Preparation
    balance: ClassBalance

    @classmethod
    def learn(cls, df: DataFrame, features: Features) -> TrainingSet:
        """Fit the preprocessor and compute the class balance.

        ``df`` should be materialized and contain the customer ID, the label and ``features``.
        """
        results = run_concurrently(
            df.sparkSession,
            lambda: fit_preprocessor(df, features),
            lambda: ClassBalance.of(df),
        )
        return cls(df, *results)

    @property
    def can_teach(self) -> bool:
        """Whether both classes are present and there is at least one model column."""
        counts = self.balance.n_negative, self.balance.n_positive
        return all(counts) and bool(self.preparation.column_owners)

    def only(self, features: Features) -> TrainingSet:
        """Return a training set with the same rows, restricted to ``features``."""
        return replace(self, preparation=self.preparation.only(features))

    def at_most(self, max_rows: int, seed: int) -> TrainingSet:
        """Downsample to at most ``max_rows`` customers, keeping the full set's preprocessor."""
        if self.balance.n_rows <= max_rows:
            return self
        df = self.rows.select(CUSTOMER_COL, LABEL_COL, *self.preparation.features.names)
        sample_df = materialize(
            sample_exact_size(df, CUSTOMER_COL, max_rows, seed), "fit-rows"
        )
        return TrainingSet(sample_df, self.preparation, ClassBalance.of(sample_df))

    @functools.cached_property
    def design(self) -> DataFrame:
        """The design matrix: customer ID, ``label``, ``weight``, ``features`` and ``spare``.

        ``spare`` flags every tenth row. Rows are partitioned and sorted by customer ID, so a seeded
        learner samples the same rows on every run. The checkpoint preserves that layout if an
        executor is lost.
        """
        n_partitions = choose_num_partitions(
            self.rows.sparkSession, self.balance.n_rows
        )
        return checkpoint_reliably(
            self.rows.repartition(n_partitions, CUSTOMER_COL)
            .sortWithinPartitions(CUSTOMER_COL)
            .select(
                CUSTOMER_COL,
                F.col(LABEL_COL).alias("label"),
                self.balance.weight().alias("weight"),
                array_to_vector(self.preparation.columns()).alias("features"),
                (F.monotonically_increasing_id() % 10 == 9).alias("spare"),
            )
        )


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose the partition count for an iterative learner training on ``n_rows`` rows."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // MIN_TASK_ROWS)
    return max(1, parallelism, math.ceil(n_rows / MAX_TASK_ROWS))


def filter_splits(panel: DataFrame, *splits: str) -> DataFrame:
    """Filter the panel to the given splits."""
    return panel.filter(F.col("split").isin(*splits))


def build_modelling_rows(
    tables: ShopTables,
    features: Features,
    splits: Sequence[str] = SPLITS,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Materialize the requested splits and features, plus ``monetary``, for repeated scans."""
    columns = dict.fromkeys(
        (CUSTOMER_COL, SNAPSHOT_COL, "split", LABEL_COL, "monetary", *features.names)
    )
    filtered_df = filter_splits(load_or_build_panel(tables, timeline), *splits)
    return materialize(filtered_df.select(*columns), "panel")


def build_train_validation_sets(
    tables: ShopTables, features: Features, timeline: Timeline = DEFAULT_TIMELINE
) -> tuple[TrainingSet, DataFrame]:
    """Return the training split as a ``TrainingSet`` and the validation split as a DataFrame."""
    panel = build_modelling_rows(tables, features, [TRAIN, VALIDATION], timeline)
    return TrainingSet.learn(filter_splits(panel, TRAIN), features), filter_splits(
        panel, VALIDATION
    )
