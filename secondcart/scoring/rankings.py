"""Batch scoring and ranking of customers with a saved model. This module does no training."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.config import BACKTEST, DECISION_THRESHOLD, CUSTOMER_COL, SNAPSHOT_COL
from secondcart.evaluation.campaign import with_decile
from secondcart.evaluation.metrics import auc_by_snapshot, ranking_metrics
from secondcart.functions.dates import ceil_to_cutoff
from secondcart.modeling.models import PropensityModel
from secondcart.modeling.registry import ModelArtifact
from secondcart.plans.panel import get_first_buyers_at_cutoffs, assign_split
from secondcart.sources.csv_files import read_csv, write_csv
from secondcart.sources.schemas import TABLES
from secondcart.sources.scratch import materialize
from secondcart.sources.stored import VersionedFolder
from secondcart.sources.tables import ShopTables


def read_customer_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a customer list from Parquet, or from CSV with a header if the path ends in ``.csv``.

    Columns in the ``scoring_batch`` schema are cast to their declared types, or set to null if
    missing. Extra columns are left unchanged, since a model may have been trained on them.
    """
    is_csv = path.rstrip("/").endswith(".csv")
    df = read_csv(spark, path) if is_csv else spark.read.parquet(path)
    typed_cols = {}
    for name, data_type in TABLES["scoring_batch"].columns.items():
        column = F.col(name) if name in df.columns else F.lit(None)
        # Cast via double because spreadsheets export counts as 8.0, an invalid integer literal.
        typed_cols[name] = (
            column.cast("double") if data_type == "int" else column
        ).cast(data_type)
    return df.withColumns(typed_cols)


def with_decision(
    model: PropensityModel, customers: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``score``, its complement ``churn_probability``, and the ``prioritise`` flag."""
    score = F.col("score")
    return model.score(customers).withColumns(
        {"churn_probability": 1 - score, "prioritise": score >= threshold}
    )


def score_and_rank_customers(model: PropensityModel, customers: DataFrame) -> DataFrame:
    """Score every row, including duplicates, and add its rank and ``priority_bucket``."""
    scored = with_decision(model, customers).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    ranked = with_decile(scored, ties=[CUSTOMER_COL, "_row"])
    return ranked.drop("_row").withColumnRenamed("decile", "priority_bucket")


def export_ranking(
    ranked: DataFrame, columns: Sequence[str], target: VersionedFolder
) -> str:
    """Write a new version of CSV files, sorted by descending score when read in filename order."""
    version = target.next_version()
    write_csv(
        ranked.orderBy(F.desc("score_rank")).select(*columns), target.folder(version)
    )
    target.commit(version, {"format": "csv", "columns": list(columns)})
    return target.folder(version)


def score_with_auc(model: PropensityModel, customers: DataFrame) -> DataFrame:
    """Score a partially labelled batch and add the labelled subset's counts and AUC to every row."""
    scored = model.score_labelled(customers)
    metrics = ranking_metrics(scored).first()
    return scored.drop("label").withColumns(
        {
            "n_labelled": F.lit(metrics.n).cast("long"),
            "n_positive": F.lit(metrics.n_positive).cast("long"),
            "auc": F.lit(metrics.auc).cast("double"),
        }
    )


def rank_first_buyers(
    tables: ShopTables, artifact: ModelArtifact, cutoff: date
) -> DataFrame:
    """Return scores and deciles for customers with exactly one order at the cutoff, highest score first."""
    buyers = get_first_buyers_at_cutoffs(
        tables, [cutoff], artifact.timeline.horizon_days
    )
    scored = artifact.model.score(buyers)
    ranked = with_decile(
        scored.select(
            CUSTOMER_COL, SNAPSHOT_COL, "first_order_id", "recency_days", "score"
        )
    )
    return ranked.orderBy(SNAPSHOT_COL, F.desc("score_rank")).drop("score_rank")


def replay(
    tables: ShopTables, artifact: ModelArtifact, cutoffs: Sequence[date]
) -> DataFrame:
    """Backtest a frozen model on the first-time buyers at each monthly cutoff.

    All cutoffs are scored in one pass. ``n_in_sample`` counts customers the model was trained on.
    """
    timeline = artifact.timeline
    entry_cutoff = ceil_to_cutoff(F.col("first_purchase_ts"), timeline.first_cutoff)
    last_train_cutoff = F.lit(artifact.target["snapshot_end"]).cast("date")
    is_in_sample = (assign_split(entry_cutoff, timeline) != BACKTEST) & (
        entry_cutoff <= last_train_cutoff
    )
    scored = artifact.model.score_labelled(
        get_first_buyers_at_cutoffs(tables, cutoffs, timeline.horizon_days)
    )
    scores = materialize(
        scored.select(SNAPSHOT_COL, "label", "score", is_in_sample.alias("seen")),
        "replay",
    )
    in_sample_counts = scores.groupBy(SNAPSHOT_COL).agg(
        F.count_if("seen").alias("n_in_sample")
    )
    return (
        auc_by_snapshot(scores)
        .join(in_sample_counts, SNAPSHOT_COL)
        .withColumnRenamed("n", "n_persons")
        .select(
            SNAPSHOT_COL,
            "n_persons",
            "n_positive",
            "base_rate",
            "n_in_sample",
            "auc",
            "mean_auc",
        )
    )
