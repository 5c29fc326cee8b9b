"""Model registry. Each save creates a new version, and earlier versions stay loadable."""

from __future__ import annotations

import platform
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import secondcart
from secondcart.config import (
    CONTROL_FEATURES,
    LABEL_COL,
    CUSTOMER_COL,
    SNAPSHOT_COL,
    Features,
    Timeline,
)
from secondcart.modeling.learners import Learner
from secondcart.modeling.models import MODEL_TYPES, PropensityModel
from secondcart.modeling.preparation import Preparation
from secondcart.sources import files
from secondcart.sources.stored import VersionedFolder

MODEL_FILE = "model.json"
TARGET_FILE = "target.json"
EXAMPLE_ROWS = 5
RELOAD_TOLERANCE = 1e-8


class ReloadMismatchError(RuntimeError):
    """Raised when a reloaded model's scores differ from the original model's."""


@dataclass(frozen=True)
class ModelArtifact:
    """A loaded model with its target specification and version."""

    model: PropensityModel
    target: Mapping[str, Any]
    version: int

    @property
    def timeline(self) -> Timeline:
        """The horizon, cutoffs and splits that the model was trained with."""
        items = self.target["timeline"].items()
        return Timeline(
            **{k: date.fromisoformat(v) if isinstance(v, str) else v for k, v in items}
        )


class ModelRegistry(VersionedFolder):
    """Versioned storage for a single model."""

    def register(
        self,
        model: PropensityModel,
        target: Mapping[str, Any],
        input_df: DataFrame,
        verify_on: DataFrame,
    ) -> ModelArtifact:
        """Save a model with its target specification and an input example from ``input_df``.

        The saved model is reloaded and returned. If it scores any row of ``verify_on`` differently
        from the original, ``ReloadMismatchError`` is raised and the version is not committed.
        """
        version = self.next_version()
        folder = self.folder(version)
        files.write_json(self.spark, f"{folder}/{TARGET_FILE}", dict(target))
        numeric_cols = [F.col(name).cast("double") for name in model.features.numeric]
        example_df = input_df.orderBy(CUSTOMER_COL).limit(EXAMPLE_ROWS)
        example_rows = example_df.select(
            *numeric_cols, *model.features.categorical
        ).collect()
        metadata = {
            "model_type": type(model).__name__,
            "features": model.features.names,
            "preparation": asdict(model.preparation),
            "state": model.save(folder),
            "input_example": [row.asDict() for row in example_rows],
            "software": {
                "secondcart": secondcart.__version__,
                "spark": self.spark.version,
                "python": platform.python_version(),
                "numpy": np.__version__,
            },
        }
        files.write_json(self.spark, f"{folder}/{MODEL_FILE}", metadata)
        artifact = self._read(version)
        scores_match = (
            F.abs(F.col("score") - F.col("reloaded_score")) <= RELOAD_TOLERANCE
        )
        comparison_df = with_reloaded_score(model.score(verify_on), artifact.model)
        if n_mismatches := comparison_df.filter(~scores_match.eqNullSafe(True)).count():
            raise ReloadMismatchError(
                f"the reloaded model scores {n_mismatches} rows differently"
            )
        self.commit(version, {"saved_at": datetime.now(timezone.utc).isoformat()})
        return artifact

    def load(self, version: int | None = None) -> ModelArtifact:
        """Load a committed version, defaulting to the latest."""
        version = version or self.latest()
        if version is None or not self.is_complete(version):
            raise FileNotFoundError(f"no such saved model at {self.path}")
        return self._read(version)

    def _read(self, version: int) -> ModelArtifact:
        folder = self.folder(version)
        metadata = files.read_json(self.spark, f"{folder}/{MODEL_FILE}")
        preprocessor = Preparation.from_dict(metadata["preparation"])
        model = MODEL_TYPES[metadata["model_type"]].load(
            preprocessor, metadata["state"], folder
        )
        return ModelArtifact(
            model, files.read_json(self.spark, f"{folder}/{TARGET_FILE}"), version
        )


def load_first_available(spark: SparkSession, paths: Sequence[str]) -> ModelArtifact:
    """Load the latest version from the first of ``paths`` that contains a model."""
    for path in paths:
        registry = ModelRegistry(spark, path)
        if registry.exists():
            return registry.load()
    raise FileNotFoundError(f"no saved model at any of: {', '.join(paths)}")


def describe_target(
    panel: DataFrame, timeline: Timeline, learner: Learner, features: Features
) -> dict[str, Any]:
    """Describe the target, population, splits and features of a model fitted on ``panel``."""
    ranges = (
        panel.groupBy("split")
        .agg(F.min(SNAPSHOT_COL), F.max(SNAPSHOT_COL), F.count("*"))
        .collect()
    )
    return {
        "target": LABEL_COL,
        "definition": "a valid order after the cutoff and at most horizon_days later",
        "population": "buyers with exactly one valid order, at the first cutoff that sees them",
        "horizon_days": timeline.horizon_days,
        "snapshot_start": min((first for _, first, _, _ in ranges), default=None),
        "snapshot_end": max((last for _, _, last, _ in ranges), default=None),
        "splits": {
            split: {
                "first_snapshot": first,
                "last_snapshot": last,
                "n_persons": n_customers,
            }
            for split, first, last, n_customers in sorted(
                ranges, key=lambda row: row[1]
            )
        },
        "timeline": asdict(timeline),
        "model": learner.name,
        "settings": asdict(learner),
        "features": features.names,
        "controls": CONTROL_FEATURES,
    }


def with_reloaded_score(
    scored_df: DataFrame, reloaded_model: PropensityModel
) -> DataFrame:
    """Add ``reloaded_score`` to a DataFrame that already has a ``score`` column."""
    rescored_df = reloaded_model.score(
        scored_df.withColumnRenamed("score", "_original")
    )
    return rescored_df.withColumnsRenamed(
        {"score": "reloaded_score", "_original": "score"}
    )
