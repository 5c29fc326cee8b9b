"""Deduplicate logged scores and label them with observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.config import HORIZON_DAYS, CUSTOMER_COL, PURCHASE_TS_COL, SNAPSHOT_COL
from secondcart.functions.dates import ceil_to_day
from secondcart.functions.numbers import finite_or_null, to_indicator

MODEL_COL = "model_name"


def deduplicate_scores(score_log: DataFrame) -> DataFrame:
    """Return one finite score per model, snapshot and customer, taking the max across reruns."""
    valid_scores = score_log.filter(finite_or_null("score").isNotNull())
    return valid_scores.groupBy(MODEL_COL, SNAPSHOT_COL, CUSTOMER_COL).agg(
        F.max("score").alias("score")
    )


def with_outcome(
    scores: DataFrame, purchases: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add ``label``: 1 if the customer purchased within the horizon after the snapshot (00:00).

    Map-side aggregation reduces each customer's purchases to a set of dates, bounded by the date
    range regardless of order count. Each score then joins to at most one row.
    """
    purchase_days = purchases.groupBy(CUSTOMER_COL).agg(
        F.collect_set(ceil_to_day(F.col(PURCHASE_TS_COL))).alias("days")
    )
    purchased = F.exists(
        "days", lambda day: F.datediff(day, SNAPSHOT_COL).between(1, horizon_days)
    )
    return scores.join(purchase_days, CUSTOMER_COL, "left").select(
        *scores.columns, to_indicator(purchased).alias("label")
    )
