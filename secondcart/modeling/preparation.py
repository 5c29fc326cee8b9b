"""Feature preprocessing: median imputation and scaling, mode imputation and one-hot encoding.

The fitted state is a few constants per feature. Applying it is a plain projection, which works on
both batch and streaming DataFrames and needs no join.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from secondcart.concurrency import run_concurrently
from secondcart.config import Features
from secondcart.functions.lookups import map_lookup
from secondcart.functions.numbers import finite_or_null, zero_if_null
from secondcart.operators.quantiles import MEDIAN, exact_quantiles
from secondcart.operators.reshape import melt

MIN_LEVEL_ROWS = 200

# Levels are stored with the model. A column with more is treated as an identifier and rejected.
MAX_LEVELS = 100_000

_PART_COL = "_part"


@dataclass(frozen=True)
class NumericScale:
    """A numeric feature's fill value, and its training mean and population stddev once imputed."""

    name: str
    fill: float | None = None
    mean: float = 0.0
    deviation: float = 0.0

    @property
    def varies(self) -> bool:
        """Whether the feature has nonzero variance in the training data."""
        return self.deviation > 0

    def filled(self) -> Column:
        """Impute null, NaN and infinite values with the training median."""
        return F.coalesce(finite_or_null(self.name), F.lit(self.fill))

    def standardised(self) -> Column:
        """Return the z-score of the imputed value, or 0 if all training values were missing."""
        if self.fill is None:
            return F.lit(0.0)
        return (self.filled() - self.mean) / (self.deviation or 1.0)


@dataclass(frozen=True)
class CategoryEncoding:
    """A feature's one-hot encoding: ``own`` levels get a slot each, ``pooled`` levels share one."""

    name: str
    fill: str | None = None
    own: Sequence[str] = ()
    pooled: Sequence[str] = ()

    @property
    def n_slots(self) -> int:
        """The number of indicator columns for this feature."""
        return len(self.own) + bool(self.pooled)

    @property
    def slots(self) -> dict[str, int]:
        """The one-hot index of every level seen in training."""
        pooled_slots = dict.fromkeys(self.pooled, len(self.own))
        return {level: slot for slot, level in enumerate(self.own)} | pooled_slots

    def level(self) -> Column:
        """Return the value as a string, imputing nulls with the training mode."""
        return F.coalesce(F.col(self.name).cast("string"), F.lit(self.fill))

    def slot(self) -> Column:
        """Return the row's one-hot index, or null for a level not seen in training."""
        return map_lookup(self.level(), self.slots, "int")

    def indicators(self) -> Column:
        """Return the one-hot array, which is all zeros for an unseen level."""
        zeros = F.array_repeat(F.lit(0.0), self.n_slots)
        one_hot = F.array_insert(
            zeros, F.coalesce(self.slot(), F.lit(self.n_slots)) + 1, 1.0
        )
        return F.slice(one_hot, 1, self.n_slots)


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing for a model's inputs. Numeric columns precede the one-hot columns."""

    numeric: Sequence[NumericScale]
    categorical: Sequence[CategoryEncoding]

    @classmethod
    def from_dict(cls, state: Mapping[str, Any]) -> Preparation:
        """Rebuild a preprocessor from the output of ``dataclasses.asdict``."""
        return cls(
            [NumericScale(**entry) for entry in state["numeric"]],
            [CategoryEncoding(**entry) for entry in state["categorical"]],
        )

    @property
    def features(self) -> Features:
        """The raw input features."""
        return Features(
            tuple(scale.name for scale in self.numeric),
            tuple(enc.name for enc in self.categorical),
        )

    @property
    def column_owners(self) -> list[str]:
        """The source feature of each model column."""
        indicators = [enc.name for enc in self.categorical for _ in range(enc.n_slots)]
        return [*self.features.numeric, *indicators]

    def only(self, features: Features) -> Preparation:
        """Return a preprocessor restricted to ``features``, without refitting."""
        return Preparation(
            [scale for scale in self.numeric if scale.name in features.numeric],
            [enc for enc in self.categorical if enc.name in features.categorical],
        )

    def raw_columns(self) -> list[Column]:
        """Return the raw inputs, casting numeric ones to double and categorical ones to string."""
        numeric = [
            F.col(scale.name).cast("double").alias(scale.name) for scale in self.numeric
        ]
        return numeric + [
            F.col(c.name).cast("string").alias(c.name) for c in self.categorical
        ]

    def columns(self) -> Column:
        """Assemble a row's model columns into one array."""
        numeric = F.array(*[scale.standardised() for scale in self.numeric]).cast(
            "array<double>"
        )
        return F.concat(numeric, *[enc.indicators() for enc in self.categorical])

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the dot product of ``columns`` and ``weights`` without building the array."""
        weight_iter = iter(weights)
        terms = [scale.standardised() * next(weight_iter) for scale in self.numeric]
        for enc in self.categorical:
            slot_weights = [next(weight_iter) for _ in range(enc.n_slots)]
            level_weights = {
                level: slot_weights[slot] for level, slot in enc.slots.items()
            }
            terms.append(zero_if_null(map_lookup(enc.level(), level_weights, "double")))
        return sum(terms, F.lit(0.0))

    def sum_by_feature(self, values: Sequence[float]) -> dict[str, float]:
        """Sum absolute per-column values, such as coefficients, by source feature."""
        totals = dict.fromkeys(self.features.names, 0.0)
        for feature, value in zip(self.column_owners, values, strict=True):
            totals[feature] += abs(float(value))
        return totals


def with_all_features(df: DataFrame, features: Features) -> DataFrame:
    """Add any missing feature columns as typed nulls."""
    dtypes = {
        name: "double" if name in features.numeric else "string"
        for name in features.names
    }
    missing = {name: dtype for name, dtype in dtypes.items() if name not in df.columns}
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def fit_preprocessor(
    df: DataFrame,
    features: Features,
    min_level_rows: int = MIN_LEVEL_ROWS,
    max_levels: int = MAX_LEVELS,
) -> Preparation:
    """Fit imputation, scaling and one-hot encoding on ``df``, which is scanned several times.

    The preprocessor stores every level to distinguish rare levels from unseen ones, so none is
    dropped. Raises ``ValueError`` if categorical features average more than ``max_levels`` levels.
    """
    return fit_preprocessors(df, features, [F.lit(True)], min_level_rows, max_levels)[0]


def fit_preprocessors(
    df: DataFrame,
    features: Features,
    filters: Sequence[Column],
    min_level_rows: int = MIN_LEVEL_ROWS,
    max_levels: int = MAX_LEVELS,
) -> list[Preparation]:
    """Fit one preprocessor per nested subset. Each condition in ``filters`` must imply the next.

    Moments, level counts and value counts are computed once for the rows that each subset adds,
    then accumulated.
    """
    numeric = {name: finite_or_null(name) for name in features.numeric}
    categorical = {name: F.col(name).cast("string") for name in features.categorical}
    first_subset = F.coalesce(
        *[F.when(condition, i) for i, condition in enumerate(filters)]
    )
    tagged_df = df.filter(filters[-1]).withColumn(_PART_COL, first_subset)

    def collect_stats(stats_df: DataFrame) -> dict[tuple, Row]:
        return {(row[_PART_COL], row["feature"]): row for row in stats_df.collect()}

    def compute_medians() -> dict[tuple, Row]:
        long_df = melt(tagged_df, numeric, "feature", keep=[_PART_COL])
        medians_df = exact_quantiles(
            long_df, [_PART_COL, "feature"], MEDIAN, n_nested=len(filters)
        )
        return collect_stats(medians_df)

    def compute_moments() -> dict[tuple, Row]:
        return collect_stats(
            _moments(melt(tagged_df, numeric, "feature", keep=[_PART_COL]))
        )

    def count_levels() -> dict[tuple, Counter]:
        long_df = melt(tagged_df, categorical, "feature", keep=[_PART_COL])
        return _level_counts(long_df, features.categorical, len(filters), max_levels)

    medians, moments, counts = run_concurrently(
        df.sparkSession,
        compute_medians if numeric else dict,
        compute_moments if numeric else dict,
        count_levels if categorical else dict,
    )

    def fit_scale(subset: int, name: str) -> NumericScale:
        if (subset, name) not in medians:
            return NumericScale(name)
        partial_moments = [
            moments[i, name] for i in range(subset + 1) if (i, name) in moments
        ]
        return _fit_numeric_scale(
            name, medians[subset, name]["median"], partial_moments
        )

    def fit_encoding(subset: int, name: str) -> CategoryEncoding:
        return _fit_category_encoding(name, counts[subset, name], min_level_rows)

    return [
        Preparation(
            [fit_scale(i, n) for n in numeric],
            [fit_encoding(i, n) for n in categorical],
        )
        for i in range(len(filters))
    ]


def _moments(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy(_PART_COL, "feature").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_known"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def _fit_numeric_scale(name: str, median: float, groups: Sequence[Row]) -> NumericScale:
    """Derive the imputed column's mean and stddev from per-group moments and the median."""
    observed = [group for group in groups if group.n_known]
    if all(group.lowest == median == group.highest for group in observed):
        return NumericScale(name, median, median)
    n_rows = sum(group.n_rows for group in groups)
    mean = median + sum(
        group.n_known / n_rows * (group.mean - median) for group in observed
    )
    sum_sq = sum(
        group.n_known * (group.variance + (group.mean - mean) ** 2)
        for group in observed
    )
    sum_sq += (n_rows - sum(group.n_known for group in observed)) * (median - mean) ** 2
    return NumericScale(name, median, mean, math.sqrt(sum_sq / n_rows))


def _level_counts(
    long_df: DataFrame, feature_names: Sequence[str], n_subsets: int, max_levels: int
) -> dict[tuple, Counter]:
    """Count rows per level for each subset and feature, accumulating over the nested subsets."""
    max_rows = max_levels * len(feature_names) * n_subsets
    count_rows = (
        long_df.groupBy(_PART_COL, "feature", "value").count().take(max_rows + 1)
    )
    counts = {
        key: Counter() for key in itertools.product(range(n_subsets), feature_names)
    }
    for subset, feature, level, n_rows in count_rows:
        counts[subset, feature][level] = n_rows
    for (subset, feature), subset_counts in counts.items():
        subset_counts.update(counts.get((subset - 1, feature)))
    if sum(map(len, counts.values())) > max_rows:
        raise ValueError(
            f"categorical features may have {max_levels} levels each, no more"
        )
    return counts


def _fit_category_encoding(
    name: str, counts: Counter, min_level_rows: int
) -> CategoryEncoding:
    levels = sorted(level for level in counts if level is not None)
    mode = max(levels, key=counts.get, default=None)
    imputed_counts = counts + Counter({mode: counts[None]})
    return CategoryEncoding(
        name,
        mode,
        own=[level for level in levels if imputed_counts[level] >= min_level_rows],
        pooled=[level for level in levels if imputed_counts[level] < min_level_rows],
    )
