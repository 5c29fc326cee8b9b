"""Calibrate ranking scores to probabilities with isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.concurrency import map_concurrently
from secondcart.operators.joins import broadcast_if_small
from secondcart.operators.reshape import union_by_name
from secondcart.sources.scratch import materialize


def calibrate(train_df: DataFrame, test_df: DataFrame, model_col: str) -> DataFrame:
    """Fit a calibration curve per model on ``train_df`` and add ``probability`` to ``test_df``.

    The curve is the best non-decreasing fit of ``label`` on ``score``. It interpolates linearly
    between training scores and is constant outside them. Models with no training rows get null.
    """
    aggs = F.avg("label").alias("rate"), F.count("*").alias("n")
    score_rates = materialize(
        train_df.groupBy(model_col, "score").agg(*aggs), "score-rates"
    )
    models = [name for (name,) in score_rates.select(model_col).distinct().collect()]

    def calibrate_model(name: str) -> DataFrame:
        regression = IsotonicRegression(
            featuresCol="score",
            labelCol="rate",
            weightCol="n",
            predictionCol="probability",
        )
        model_filter = F.col(model_col) == name
        return regression.fit(score_rates.filter(model_filter)).transform(
            test_df.filter(model_filter)
        )

    null_prob = F.lit(None).cast("double")
    uncalibrated = test_df.filter(~F.col(model_col).isin(models)).withColumn(
        "probability", null_prob
    )
    return union_by_name(
        [uncalibrated, *map_concurrently(test_df.sparkSession, calibrate_model, models)]
    )


def with_brier_scores(calibrated: DataFrame, model_col: str) -> DataFrame:
    """Add each model's Brier scores (mean squared error) for ``score`` and ``probability``."""
    brier_scores = calibrated.groupBy(model_col).agg(
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier_raw"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_calibrated"),
    )
    return calibrated.join(
        broadcast_if_small(materialize(brier_scores, "brier")), model_col
    )
