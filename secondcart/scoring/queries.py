"""Entry points that use the saved model.

``model_paths`` lists the locations to search, in order. If omitted, the store's production model is
used, and is released first if it does not exist. Models from other pipelines are never loaded.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.config import (
    CONTROL_FEATURES,
    DEFAULT_TIMELINE,
    LABEL_COL,
    CUSTOMER_COL,
    REPORT_CUTOFF,
    SEED,
    SNAPSHOT_COL,
    VALIDATION,
    Timeline,
)
from secondcart.modeling.registry import with_reloaded_score
from secondcart.modeling.training_set import filter_splits
from secondcart.operators.reshape import create_report_df
from secondcart.plans.panel import get_cutoffs
from secondcart.scoring import rankings
from secondcart.sources.scratch import materialize
from secondcart.sources.stored import Store, VersionedFolder
from secondcart.sources.tables import ShopTables

logger = logging.getLogger(__name__)

DECISION_COLUMNS = ("score", "churn_probability", "prioritise", "priority_bucket")


def _load_scoring_batch(
    spark: SparkSession, tables: ShopTables, path: str | None
) -> DataFrame:
    return rankings.read_customer_list(spark, path) if path else tables["scoring_batch"]
