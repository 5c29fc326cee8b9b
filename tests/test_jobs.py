"""End-to-end tests for scheduled jobs, including reruns and restarts."""

import json
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from secondcart.config import LABEL_COL, CUSTOMER_COL, PRODUCTION_FEATURES, Timeline
from secondcart.jobs import history, queries
from secondcart.jobs.history import LabelHistory, backfill_snapshots
from secondcart.modeling.registry import ModelRegistry
from secondcart.sources.tables import ShopTables
from secondcart.statements import definition
from tests import brute_force
from tests.made_up import make_purchase_histories, make_shop_tables
from tests.support import assert_matches_sql, collect_by_key, connect_duckdb


def test_resumed_backfill_builds_only_missing_snapshots(
    spark, odd_dir, store, monkeypatch
):
    tables = ShopTables.at(spark, odd_dir)
    original_build = history.snapshot_history
    batch_sizes = []

    def fail_on_second_batch(purchases, cutoffs, horizon_days):
        batch_sizes.append(len(cutoffs))
        if len(batch_sizes) == 2:
            raise OSError("made-up outage")
        return original_build(purchases, cutoffs, horizon_days)

    monkeypatch.setattr(history, "snapshot_history", fail_on_second_batch)
    with pytest.raises(OSError, match="outage"):
        backfill_snapshots(tables, store, per_pass=7)
    backfill_snapshots(tables, store)
    june = Timeline(first_cutoff=date(2017, 6, 30), last_cutoff=date(2017, 6, 30))
    rebuilt_df = backfill_snapshots(tables, store, june, rebuild=True)
    assert {row.snapshot_date for row in rebuilt_df.collect()} == {june.first_cutoff}

    complete_df = backfill_snapshots(tables, store)
    assert batch_sizes == [7, 7, 11, 1]
    short_horizon_df = backfill_snapshots(tables, store, replace(june, horizon_days=10))
    assert (
        short_horizon_df.where("is_churn = 1").count()
        > rebuilt_df.where("is_churn = 1").count()
    )
    assert_matches_sql(complete_df, definition("monthly_snapshot_backfill"), odd_dir)


def test_refresh_inserts_updates_and_deletes_labels(spark, store):
    source_rows = make_purchase_histories(
        steady=["2017-01-10"],
        corrected=["2017-01-10", "2017-02-10"],
        withdrawn=["2017-01-10", "2017-01-20"],
        waiting=["2017-05-10"],
        newest=["2017-09-01"],
    )
    late_order_ids = ("corrected2", "withdrawn2", "newest1")

    def refresh(run_id, is_late):
        orders = [
            row
            for row in source_rows["shop_orders"]
            if (row["order_id"] in late_order_ids) == is_late
        ]
        batch_tables = make_shop_tables(spark, **{**source_rows, "shop_orders": orders})
        labels_df = LabelHistory(store).refresh(batch_tables, run_id)
        return {
            key: (row[LABEL_COL], row.added_in_run)
            for key, row in collect_by_key(labels_df, CUSTOMER_COL).items()
        }

    assert refresh(1, False) == {
        "steady": (0, 1),
        "corrected": (0, 1),
        "withdrawn": (0, 1),
    }
    final_labels = {"steady": (0, 1), "corrected": (1, 1), "waiting": (0, 2)}
    assert refresh(2, True) == final_labels
    assert refresh(3, True) == final_labels
    assert refresh(4, False) == final_labels


def test_out_of_order_refreshes_match_full_build(spark, odd_dir, store):
    tables = ShopTables.at(spark, odd_dir)
    for run_id in range(3):
        batch_df = tables["shop_orders"].where(f"pmod(hash(order_id), 3) = {run_id}")
        labels_df = LabelHistory(store).refresh(
            tables.replacing(shop_orders=batch_df), run_id
        )
    assert_matches_sql(
        labels_df.drop("added_in_run"), definition("first_buyer_labels"), odd_dir
    )


def test_walk_forward_trains_only_on_labels_available_at_cutoff(spark, odd_dir, store):
    replay_range = {"replay_start": date(2017, 4, 1), "replay_end": date(2017, 6, 30)}
    replay = queries.walk_forward_retraining(
        spark, odd_dir, store=store.root, **replay_range
    ).toPandas()
    with connect_duckdb(odd_dir) as connection:
        panel = (
            connection.sql(definition("first_buyer_panel"))
            .df()
            .sort_values(CUSTOMER_COL)
        )
    snapshot_dates = panel.snapshot_date.dt.date
    (_, first_month), *later_months = replay.sort_values(CUSTOMER_COL).groupby(
        "snapshot_date"
    )
    assert (
        first_month.score.isna().all()
        and first_month.auc.isna().all()
        and not first_month.n_fit.any()
    )

    run_log = collect_by_key(store.table("run_log").read(), "run_name", "key")
    for version, (cutoff, scored) in enumerate(later_months, 1):
        train = panel[snapshot_dates + timedelta(90) <= cutoff]
        holdout = panel[snapshot_dates == cutoff]
        expected = brute_force.fit_and_score_logistic(
            train, holdout, PRODUCTION_FEATURES
        )
        assert list(scored.score) == pytest.approx(list(expected), abs=1e-3)
        assert set(zip(scored.n_fit, scored.n_fit_positive)) == {
            (len(train), train[LABEL_COL].sum())
        }
        expected_auc = pytest.approx(brute_force.auc(scored[LABEL_COL], scored.score))
        assert (
            run_log[str(cutoff), "auc"].number_value
            == scored.auc.iloc[0]
            == expected_auc
        )
        artifact = ModelRegistry(spark, store.path("walk_forward_models")).load(version)
        assert artifact.target["retrained_at"] == str(cutoff)
