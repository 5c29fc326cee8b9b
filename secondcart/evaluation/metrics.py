"""Per-group classification metrics for DataFrames with ``label`` and ``score`` columns.

Rows whose label is neither 0 nor 1 are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.config import DECISION_THRESHOLD, SNAPSHOT_COL
from secondcart.functions.numbers import zero_if_null, safe_divide
from secondcart.operators.ordering import running_sums

METRICS = ("auc", "average_precision", "recall", "precision", "f1")

# Each label's scores are approximated by GRID_POINTS quantiles. The AUC of the two grids is within
# 1 / GRID_POINTS + 2 / GRID_ACCURACY = 0.0014 of the exact AUC for any distribution.
GRID_POINTS = 1000
GRID_ACCURACY = 5000


def thresholds(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct score, ranked in ``point`` by descending score.

    ``positives`` and ``negatives`` count the rows at that score; ``true_positives`` and
    ``false_positives`` count the rows at or above it.
    """
    counts = _label_counts(scored.filter(F.col("label").isin(0, 1)), [*groups, "score"])
    sum_exprs = {
        "point": F.lit(1),
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    return running_sums(counts, groups, [-F.col("score")], sum_exprs)


def ranking_metrics(
    scored: DataFrame, groups: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute per-group exact AUC, average precision, and recall/precision/F1 at ``threshold``."""
    n_rows = F.col("positives") + F.col("negatives")
    positives = F.sum("positives")
    is_flagged = F.col("score") >= threshold
    n_flagged = zero_if_null(F.sum(F.when(is_flagged, n_rows)))
    true_positives = F.sum(F.when(is_flagged, F.col("positives")))
    precision_at_score = safe_divide(
        "true_positives", F.col("true_positives") + F.col("false_positives")
    )
    return (
        thresholds(scored, groups)
        .groupBy(*groups)
        .agg(
            zero_if_null(F.sum(n_rows)).alias("n"),
            zero_if_null(positives).alias("n_positive"),
            _auc().alias("auc"),
            safe_divide(
                F.sum(F.col("positives") * precision_at_score), positives
            ).alias("average_precision"),
            n_flagged.alias("n_flagged"),
            zero_if_null(safe_divide(true_positives, positives)).alias("recall"),
            zero_if_null(safe_divide(true_positives, n_flagged)).alias("precision"),
            zero_if_null(safe_divide(2 * true_positives, positives + n_flagged)).alias(
                "f1"
            ),
        )
    )


def counts_by_threshold(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return TP/FP counts and totals per group and ``threshold``; a null threshold flags no rows."""
    count_cols = ("point", "true_positives", "false_positives")
    point = F.struct(F.col("score").alias("threshold"), *count_cols)
    origin = F.struct(
        F.lit(None).alias("threshold"), *[F.lit(0).alias(name) for name in count_cols]
    )
    points = F.when(F.col("point") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    total_cols = "true_positives_total", "false_positives_total"
    return thresholds(scored, groups).select(*groups, *total_cols, F.inline(points))


def roc_points(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return each group's ROC curve: the origin plus one point per distinct score."""
    return counts_by_threshold(scored, groups).select(
        *groups,
        "point",
        "threshold",
        "true_positives",
        "false_positives",
        safe_divide("true_positives", "true_positives_total").alias("tpr"),
        safe_divide("false_positives", "false_positives_total").alias("fpr"),
    )


def auc_by_snapshot(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute counts, base rate and AUC per group and snapshot, plus group AUC mean and stddev."""
    group_window = Window.partitionBy(*groups or [F.lit(0)])
    return ranking_metrics(scored, [*groups, SNAPSHOT_COL]).select(
        *groups,
        SNAPSHOT_COL,
        "n",
        "n_positive",
        safe_divide("n_positive", "n").alias("base_rate"),
        "auc",
        F.avg("auc").over(group_window).alias("mean_auc"),
        F.stddev_samp("auc").over(group_window).alias("auc_std"),
    )


def estimate_auc(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Estimate AUC per group with one-pass sketches, without sorting the input. Counts are exact."""
    midpoints = ", ".join(f"{(i + 0.5) / GRID_POINTS}D" for i in range(GRID_POINTS))
    grid = F.percentile_approx("score", F.expr(f"array({midpoints})"), GRID_ACCURACY)
    quantiles = (
        scored.filter(F.col("label").isin(0, 1))
        .groupBy(*groups, "label")
        .agg(F.count("*").alias("size"), grid.alias("grid"))
        .select(*groups, "label", "size", F.explode("grid").alias("score"))
    )
    class_sizes = [
        F.max(F.when(F.col("label") == label, F.col("size"))).alias(f"size_{label}")
        for label in (0, 1)
    ]
    score_window = Window.partitionBy(*groups).orderBy(F.desc("score"))
    n_negative = zero_if_null(F.max("size_0"))
    n_positive = zero_if_null(F.max("size_1"))
    return (
        _label_counts(quantiles, [*groups, "score"], *class_sizes)
        .withColumn("true_positives", F.sum("positives").over(score_window))
        .groupBy(*groups)
        .agg(
            (n_negative + n_positive).alias("n"),
            n_positive.alias("n_positive"),
            _auc().alias("auc"),
        )
    )


def _label_counts(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        *extra_aggs,
    )


def _auc() -> Column:
    """Build the AUC aggregate: the share of concordant positive-negative pairs; ties count half."""
    u_statistic = F.sum(
        F.col("negatives") * (F.col("true_positives") - F.col("positives") / 2)
    )
    return safe_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    )
