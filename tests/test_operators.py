"""Skew-safe operators match their naive equivalents and split hot groups across tasks."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from secondcart.operators import joins, ordering, quantiles
from secondcart.operators.grouping import most_frequent
from secondcart.operators.joins import broadcast_if_small, prefilter_by_keys
from secondcart.operators.sampling import sample_exact_size, with_stratified_fold
from secondcart.sources.scratch import materialize
from tests import brute_force
from tests.support import assert_same_rows, collect_by_key, get_physical_plan, settings


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"g{rng.randrange(300)}"]),
            datetime(2018, 1, 1) + timedelta(microseconds=rng.randrange(400) * 700),
            event_id,
            rng.randrange(5),
        )
        for event_id in range(3000)
    ]
    return materialize(
        spark.createDataFrame(rows, "g string, t timestamp_ntz, id int, w int"), "t"
    )


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 50)
    monkeypatch.setattr(ordering, "MAX_SLICE_ROWS", 50)


@pytest.mark.parametrize("groups", [[], ["g"], ["g", "w"]])
@pytest.mark.parametrize("slice_rows", [5, 200, 2900, 5000])
def test_running_sums_match_window_functions(events, monkeypatch, groups, slice_rows):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", slice_rows)
    monkeypatch.setattr(ordering, "MAX_SLICE_ROWS", slice_rows)
    result = ordering.running_sums(
        events, groups, ["t", -F.col("id")], {"s": F.col("w")}, lag="t"
    )
    group_window = Window.partitionBy(*groups)
    ordered_window = group_window.orderBy("t", F.desc("id"))
    expected = events.select(
        "id",
        F.sum("w").over(ordered_window),
        F.sum("w").over(group_window),
        F.lag("t").over(ordered_window),
    )
    assert_same_rows(
        result["id", "s", "s_total", "previous_t"].collect(), expected.collect()
    )


def test_with_rank_splits_hot_group_across_tasks(spark, events, small_slices):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = ordering.with_rank(events, ["g"], ["id"])
        rows = ranked_df.select(
            "g", "rank", F.spark_partition_id().alias("task")
        ).collect()
    rows_per_task = Counter(row.task for row in rows if row.g == "hot")
    assert max(rows_per_task.values()) < 0.4 * rows_per_task.total()


def test_buckets_match_interpolated_quantiles(spark):
    ranks = spark.range(1, 120).select(
        "id", F.explode(F.sequence(F.lit(1), "id")).alias("rank")
    )
    buckets = ranks.select(
        "*", ordering.quantile_bucket(F.col("rank"), F.col("id"))
    ).collect()
    assert [row[2] for row in sorted(buckets)] == sum(
        map(brute_force.deciles, range(1, 120)), []
    )
    assert list(Counter(brute_force.deciles(13)).values()) == [
        2,
        1,
        1,
        1,
        2,
        1,
        1,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("narrowed_groups", [1, 100])
def test_quantiles_are_exact(spark, monkeypatch, small_slices, narrowed_groups):
    monkeypatch.setattr(quantiles, "MAX_NARROWED_GROUPS", narrowed_groups)
    rng = np.random.default_rng(2)
    samples = {
        "smooth": rng.lognormal(size=20_001),
        "tied": rng.integers(0, 3, 5000).astype(float),
        "two halves": np.concatenate([rng.random(1000), 1e9 + rng.random(1000)]),
        "barely narrowed": rng.normal(size=quantiles.MIN_ROWS_FOR_CLAMPING),
        None: np.array([1.0, 2.0, 3.0, 4.0]),
        "lone": np.array([7.0]),
    }
    group_names = [name for name, values in samples.items() for _ in values]
    all_values = np.concatenate(list(samples.values()))
    table = pa.table({"g": [*group_names, "empty"], "value": [*all_values, None]})
    probabilities = {"least": 0.0, **quantiles.QUARTILES, "close": 0.751, "most": 1.0}
    df = spark.createDataFrame(table).repartition(7)
    result = collect_by_key(quantiles.exact_quantiles(df, ["g"], probabilities), "g")
    assert set(result) == set(samples)
    for name, values in samples.items():
        expected = (len(values), *np.quantile(values, list(probabilities.values())))
        assert result[name][1:] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(("ties_to_last", "winner"), [(True, "SP"), (False, "RJ")])
def test_most_frequent_ignores_nulls_and_breaks_ties(spark, ties_to_last, winner):
    states = {1: ["RJ", "SP", None, None], 2: ["BA", "SP", "BA", "AC"], 3: [None]}
    df = spark.createDataFrame(
        [(k, v) for k in states for v in states[k]], "k int, state string"
    )
    assert dict(most_frequent(df, "k", ["state"], ties_to_last).collect()) == {
        1: winner,
        2: "BA",
    }


def test_broadcast_if_small_requires_known_size_within_limit(spark, events):
    def get_join_plan(lookup_df):
        return get_physical_plan(spark.range(10).join(lookup_df, "id"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_join_plan(broadcast_if_small(events))
        assert "BroadcastHashJoin" not in get_join_plan(
            broadcast_if_small(events, max_bytes=100)
        )
        assert "BroadcastHashJoin" not in get_join_plan(
            broadcast_if_small(spark.range(5))
        )


def test_prefilter_keeps_matching_rows_and_is_skipped_above_key_limit(
    events, monkeypatch
):
    keys_df = materialize(events.filter("id % 100 = 0"), "wanted")
    assert_same_rows(
        prefilter_by_keys(events, keys_df, "g", "id").collect(), keys_df.collect()
    )
    monkeypatch.setattr(joins, "MAX_NARROWING_KEYS", 5)
    assert prefilter_by_keys(events, keys_df, "id") is events


def test_sample_has_exact_size_and_is_independent_of_partitioning(events):
    def sample_ids(df, size, seed=42):
        return set(collect_by_key(sample_exact_size(df, "id", size, seed), "id"))

    sample = sample_ids(events, 500)
    assert len(sample) == 500
    assert abs(sum(event_id < 1500 for event_id in sample) - 250) < 50
    assert sample_ids(events.repartition(5), 500) == sample
    assert sample_ids(events, 500, seed=1) != sample
    assert len(sample_ids(events, 2999)) == 2999
    assert len(sample_ids(events, 5000)) == 3000


def test_stratified_folds_are_balanced_and_deterministic(events, small_slices):
    rows = with_stratified_fold(events, "id", "w", 3).collect()
    sizes = Counter((row.w, row.fold) for row in rows)
    assert all(
        np.ptp([sizes[label, fold] for fold in range(3)]) <= 1 for label in range(5)
    )
    assert_same_rows(
        with_stratified_fold(events.repartition(4), "id", "w", 3).collect(), rows
    )
