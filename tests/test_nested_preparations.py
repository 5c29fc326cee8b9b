"""Tests that preprocessors fitted over nested subsets match statistics computed per subset."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from secondcart.config import Features
from secondcart.modeling.preparation import NumericScale, fit_preprocessors
from secondcart.operators.quantiles import exact_quantiles
from secondcart.operators.reshape import create_report_df

SCHEMA = "month int, drifting double, late double, stepping double, kind string"
FEATURES = Features(("drifting", "late", "stepping"), ("kind",))


def test_preprocessors_match_per_subset_statistics(spark):
    rng = random.Random(0)
    rows = [
        (
            month,
            rng.choice([None, 1e6 + rng.gauss(5 * month, 1)]),
            rng.random() if month in (2, 5) else None,
            0.1 * (1 + month // 2),
            rng.choice([None, "a", "a", *"bcdefg"[: month + 1]]),
        )
        for month in rng.choices([0, 1, 2, 4, 5, 6], k=400)
    ]
    cutoffs = [1, 2, 3, 4, 6]
    subset_filters = [F.col("month") < cutoff for cutoff in cutoffs]
    preprocessors = fit_preprocessors(
        create_report_df(spark, rows, SCHEMA), FEATURES, subset_filters, 20
    )

    for cutoff, preprocessor in zip(cutoffs, preprocessors, strict=True):
        _, *numeric_cols, kinds = zip(*[row for row in rows if row[0] < cutoff])
        for scale, values in zip(preprocessor.numeric, numeric_cols, strict=True):
            non_null = [value for value in values if value is not None]
            if not non_null:
                assert scale == NumericScale(scale.name)
                continue
            median = statistics.median(non_null)
            imputed = [median if value is None else value for value in values]
            expected = median, statistics.fmean(imputed), statistics.pstdev(imputed)
            assert (scale.fill, scale.mean, scale.deviation) == pytest.approx(
                expected, rel=1e-8
            )
            assert scale.varies == (len(set(non_null)) > 1)
        (encoding,), counts = preprocessor.categorical, Counter(
            kind or "a" for kind in kinds
        )
        assert encoding.fill == "a"
        assert encoding.own == sorted(kind for kind in counts if counts[kind] >= 20)
        assert encoding.pooled == sorted(kind for kind in counts if counts[kind] < 20)


def test_rejects_cumulative_cardinality_above_max_levels(spark):
    df = create_report_df(
        spark, [(i // 2, str(i)) for i in range(8)], "month int, kind string"
    )
    subset_filters = [F.col("month") <= month for month in range(4)]
    with pytest.raises(ValueError, match="levels"):
        fit_preprocessors(df, Features((), ("kind",)), subset_filters, max_levels=4)


def test_medians_are_exact_without_duplicating_rows_per_subset(spark, monkeypatch):
    rng = random.Random(0)
    month_sizes = [3, 4000, 0, 1501, 9000, 700]
    input_counts = []
    rows = [
        (month, rng.gauss((-2) ** month, 1), rng.random(), float(i % 2))
        for month, size in enumerate(month_sizes)
        for i in range(size)
    ]

    def spy_exact_quantiles(values_df, *args, **kwargs):
        input_counts.append(values_df.count())
        return exact_quantiles(values_df, *args, **kwargs)

    monkeypatch.setattr(
        "secondcart.modeling.preparation.exact_quantiles", spy_exact_quantiles
    )
    df = create_report_df(spark, [(*row, None) for row in rows], SCHEMA).repartition(4)
    subset_filters = [F.col("month") <= month for month in range(len(month_sizes))]
    preprocessors = fit_preprocessors(df, Features(FEATURES.numeric), subset_filters)

    for month, preprocessor in enumerate(preprocessors):
        _, *numeric_cols = zip(*[row for row in rows if row[0] <= month])
        assert [scale.fill for scale in preprocessor.numeric] == list(
            map(statistics.median, numeric_cols)
        )
    assert input_counts == [len(rows) * len(FEATURES.numeric)]
